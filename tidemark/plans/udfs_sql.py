"""Reference SQL (DuckDB dialect) for :mod:`tidemark.plans.udfs`: the built-in results they must equal."""

from tidemark.plans import ingest_sql, purchases_sql, sensors_sql
from tidemark.plans.sql_common import naive_constants

UDF_MAP_SQL = ingest_sql.good_rows("sensor_lines") + "SELECT seq, ts, sensor_id, temperature FROM good"
UDF_FILTER_SQL = sensors_sql.FILTER_EQUALS_SQL
UDTF_FLAT_MAP_SQL = sensors_sql.EXPAND_UNIT_CONVERSION_SQL
UDAF_REDUCE_SQL = (
    "SELECT seq, first_value(ts) OVER w AS ts, car_id, sum(value) OVER w AS value FROM car_readings "
    "WINDOW w AS (PARTITION BY car_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
UDAF_AGGREGATE_SQL = sensors_sql.TUMBLING_EVENT_AVG_SQL
UDF_WINDOW_APPLY_SQL = purchases_sql.SESSION_PURCHASE_COUNT_SQL

UDAF_REDUCE_SESSION_SQL = (
    "WITH o AS (SELECT *, CASE WHEN arrival_time - lag(arrival_time) OVER w <= INTERVAL 2 SECOND THEN 0 ELSE 1 END AS brk "
    "FROM car_readings WINDOW w AS (PARTITION BY car_id ORDER BY arrival_time, seq)), "
    "s AS (SELECT *, sum(brk) OVER (PARTITION BY car_id ORDER BY arrival_time, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o) "
    "SELECT car_id, min(arrival_time) AS session_start, max(arrival_time) + INTERVAL 2 SECOND AS session_end, "
    "arg_min(ts, seq) AS ts, list_reduce(list(value ORDER BY seq), lambda a, b: CASE WHEN a IS NULL THEN b "
    "WHEN b IS NULL THEN a ELSE 0.8 * a + 0.2 * b END) AS value FROM s GROUP BY car_id, sid")
UDAF_AGGREGATE_ORDERED_SQL = (
    "WITH b AS (SELECT *, epoch_us(arrival_time) // 1000000 AS sec FROM sensor_readings WHERE temperature IS NOT NULL), "
    "x AS (SELECT *, sec AS ws FROM b UNION ALL SELECT *, sec - 1 FROM b UNION ALL SELECT *, sec - 2 FROM b) "
    "SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, arg_max(ts, seq) AS ts, "
    "arg_max(temperature, seq) - arg_min(temperature, seq) AS change FROM x GROUP BY sensor_id, ws")

# Timestamps come out as naive UTC wall-clock values, the form Spark returns.
naive_constants(globals())

UDAF_LONGEST_RISE_SQL = """
WITH marked AS (
    SELECT sensor_id, seq, temperature,
           coalesce(temperature <= lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq), true) AS breaks
    FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), numbered AS (
    SELECT *, sum(breaks::INT) OVER (PARTITION BY sensor_id ORDER BY seq) AS run FROM marked
), runs AS (
    SELECT sensor_id, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq,
           max(temperature) - min(temperature) AS change
    FROM numbered GROUP BY sensor_id, run
)
SELECT sensor_id, readings, first_seq, last_seq, change FROM runs
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY readings DESC, first_seq) = 1
"""

UDTF_RESAMPLE_SECONDS_SQL = """
WITH latest AS (
    SELECT car_id, ts, arg_max(value, seq) AS value FROM car_readings
    WHERE value IS NOT NULL AND value <> -1.0 GROUP BY car_id, ts
), spans AS (
    SELECT *, lead(ts) OVER (PARTITION BY car_id ORDER BY ts) AS later FROM latest
)
SELECT car_id, ts, value, false AS filled FROM latest
UNION ALL
SELECT car_id, unnest(range(ts + 1, later)) AS ts, value, true AS filled FROM spans WHERE later - ts <= 120
"""
