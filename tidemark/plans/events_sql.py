"""Reference SQL (DuckDB dialect) for the queries in :mod:`tidemark.plans.events`."""

from tidemark.plans.sql_common import naive_constants

EVENT_TYPE_WINDOW_AVG_SQL = (
    "SELECT event_type, to_timestamp(ws) AS window_start, to_timestamp(ws + 10800) AS window_end, "
    "avg(value) AS avg_value "
    "FROM (SELECT *, (epoch_us(ts) // 10800000000) * 10800 AS ws FROM events WHERE ts IS NOT NULL) "
    "GROUP BY event_type, ws")

# Timestamps come out as naive UTC wall-clock values, the form Spark returns.
naive_constants(globals())
