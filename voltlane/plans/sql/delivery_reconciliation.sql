-- Sent, received, delivered, missing and extra rows per hub test batch and event.
SELECT batch_id, event_id, sent, received, least(sent, received) AS delivered,
       sent - least(sent, received) AS missing, received - least(sent, received) AS extra
FROM (
    SELECT batch_id, event_id, count(*) FILTER (WHERE direction = 'sent') AS sent,
           count(*) FILTER (WHERE direction = 'received') AS received
    FROM delivery_log GROUP BY batch_id, event_id
)
