"""fleetscope: vehicle-fleet telemetry analytics on Apache Spark.

The package turns a historical sensor export and a live stream of JSON
readings into scored telemetry, threshold alerts, per-minute fleet buckets,
rolling five-minute metrics, per-vehicle serving tables and dashboard answers.
Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
