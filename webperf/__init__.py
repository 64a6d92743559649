"""webperf: web-performance analytics on Apache Spark.

Turns nested real-user histograms into monthly tables that rate eight
loading, responsiveness and layout metrics as good, average or poor;
flattens landed page-audit JSON into daily metrics and improvement
suggestion tables; counts a log of occurrences per day; and keeps those
tables current through incremental batch loads and Structured Streaming.

Everything is expressed as DataFrame transformations so Catalyst can prune,
push down and plan the work; no Python UDF is used on any hot path.
"""

__all__ = ["catalogue", "schemas", "session"]
