-- Most frequent normalised condition per region and UTC day (ties: alphabetically first), and hours seen.
WITH w AS (
    SELECT region, CAST(timezone('UTC', observed_at) AS DATE) AS date, observed_at,
           lower(trim(weather_condition, E' \t\r\n')) AS condition
    FROM weather_hourly
), votes AS (
    SELECT region, date, condition, count(*) AS n FROM w WHERE condition IS NOT NULL GROUP BY ALL
), winner AS (
    SELECT region, date, condition FROM (
        SELECT *, row_number() OVER (PARTITION BY region, date ORDER BY n DESC, condition) AS rn FROM votes
    ) WHERE rn = 1
)
SELECT h.region, h.date, winner.condition, h.hours
FROM (SELECT region, date, count(DISTINCT observed_at) AS hours FROM w GROUP BY ALL) h
LEFT JOIN winner USING (region, date)
