"""Electric freight fleet analytics on Spark DataFrames and Structured Streaming.

The library lands telemetry lines from truck and autonomous-pod feeds, reconciles
each maker's JSON dialect into one ping schema, and derives trips, charging
sessions, fault episodes, shipment history and the fleet's energy, battery,
delivery, cost and emissions metrics. Every operator is a plain
``DataFrame -> DataFrame`` function; the jobs in :mod:`voltlane.plans` wire them
to tables stored as Parquet under one folder.
"""

__version__ = "0.1.0"
