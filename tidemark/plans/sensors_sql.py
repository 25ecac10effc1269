"""Reference SQL (DuckDB dialect) for the queries in :mod:`tidemark.plans.sensors`.

Each statement states the result directly over the ``sensor_readings`` table
with plain window functions and grouping; the tests compare the Spark plans
against them.
"""

from tidemark.plans.sql_common import naive_constants

_RUN = "PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRIOR_MAX = "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _rolling(agg: str, out: str, carry: str) -> str:
    ts = "ts" if carry == "last" else f"first_value(ts) OVER ({_RUN})"
    return (f"SELECT seq, sensor_id, {ts} AS ts, {agg}(temperature) OVER ({_RUN}) AS {out} "
            f"FROM sensor_readings")


def _kept(delay: int) -> str:
    """Rows whose 3 s event-time window was still open when they arrived."""
    return (f"WITH f AS (SELECT *, {_PRIOR_MAX} AS m, (ts // 3) * 3 AS ws FROM sensor_readings) "
            f"SELECT * FROM f WHERE m IS NULL OR ws + 3 > m - {delay}")


FILTER_EQUALS_SQL = ("SELECT seq, arrival_time, ts, sensor_id, temperature FROM sensor_readings "
                     "WHERE sensor_id = 'hq/cold-room-0/th-main'")

EXPAND_UNIT_CONVERSION_SQL = (
    "SELECT seq, 0::INTEGER AS copy, ts, sensor_id, temperature AS value FROM sensor_readings "
    "UNION ALL "
    "SELECT seq, 1::INTEGER AS copy, ts, sensor_id, temperature * 9.0 / 12.0 + 32.0 AS value "
    "FROM sensor_readings")

READINGS_PER_PROBE_SQL = "SELECT sensor_id, count(*) AS n FROM sensor_readings GROUP BY sensor_id"

READINGS_PER_SITE_SQL = ("SELECT split_part(sensor_id, '/', 1) AS site, count(*) AS n "
                         "FROM sensor_readings GROUP BY site")

ROLLING_SUM_LAST_SQL = _rolling("sum", "running_sum", "last")
ROLLING_MIN_LAST_SQL = _rolling("min", "running_min", "last")
ROLLING_MAX_LAST_SQL = _rolling("max", "running_max", "last")
ROLLING_SUM_FIRST_SQL = _rolling("sum", "running_sum", "first")
ROLLING_MIN_FIRST_SQL = _rolling("min", "running_min", "first")
ROLLING_MAX_FIRST_SQL = _rolling("max", "running_max", "first")

COUNT_TRIGGER_CUMULATIVE_SQL = (
    f"WITH r AS (SELECT sensor_id, row_number() OVER ({_RUN}) AS k, "
    f"first_value(ts) OVER ({_RUN}) AS ts, sum(temperature) OVER ({_RUN}) AS total "
    f"FROM sensor_readings) SELECT sensor_id, k, ts, total FROM r WHERE k % 3 = 0")

COUNT_WINDOW_TUMBLING_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn "
    "FROM sensor_readings) "
    "SELECT sensor_id, (rn - 1) // 3 + 1 AS run, arg_min(ts, seq) AS ts, sum(temperature) AS total "
    "FROM r GROUP BY sensor_id, run HAVING count(*) = 3")

WATERMARK_BOUNDED_DELAY_SQL = (
    "WITH t AS (SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "AS max_ts FROM sensor_readings) SELECT seq, max_ts, max_ts * 1000 - 0 - 1 AS watermark_ms FROM t")

DROP_LATE_EVENTS_SQL = (
    f"SELECT seq, arrival_time, ts, sensor_id, temperature FROM ({_kept(0)})")

LATE_EVENTS_REPORT_SQL = (
    f"WITH f AS (SELECT *, {_PRIOR_MAX} AS m, (ts // 3) * 3 AS ws FROM sensor_readings) "
    "SELECT seq, sensor_id, ts, to_timestamp(ws) AS window_start, m AS prior_max_ts, m - ts AS behind_s "
    "FROM f WHERE m IS NOT NULL AND ws + 3 <= m - 0")

STREAM_LATE_EVENTS_REPORT_SQL = (
    f"WITH f AS (SELECT *, {_PRIOR_MAX} AS m, (ts // 3) * 3 AS ws FROM sensor_readings) "
    "SELECT seq, sensor_id, ts, temperature, to_timestamp(ws) AS window_start, m - ts AS behind_s "
    "FROM f WHERE m IS NOT NULL AND ws + 3 <= m")

TUMBLING_EVENT_MIN_SQL = (
    f"SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    f"arg_min(ts, seq) AS ts, min(temperature) AS min_temperature FROM ({_kept(0)}) "
    f"GROUP BY sensor_id, ws")

TUMBLING_EVENT_AVG_SQL = (
    f"SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    f"avg(temperature) AS avg_temperature FROM ({_kept(0)}) GROUP BY sensor_id, ws")

_ARRIVAL_MIN = (
    "SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    "arg_min(ts, seq) AS ts, min(temperature) AS min_temperature "
    "FROM (SELECT *, (epoch_us(arrival_time) // 3000000) * 3 AS ws FROM sensor_readings) "
    "GROUP BY sensor_id, ws")

TUMBLING_ARRIVAL_MIN_SQL = _ARRIVAL_MIN

CLOSED_WINDOWS_ONLY_SQL = (
    f"SELECT * FROM ({_ARRIVAL_MIN}) WHERE window_end <= (SELECT max(arrival_time) FROM sensor_readings)")

SLIDING_ARRIVAL_AVG_SQL = (
    "WITH b AS (SELECT *, epoch_us(arrival_time) // 1000000 AS sec FROM sensor_readings), "
    "x AS (SELECT *, sec AS ws FROM b UNION ALL SELECT *, sec - 1 FROM b UNION ALL SELECT *, sec - 2 FROM b) "
    "SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    "arg_max(ts, seq) AS ts, avg(temperature) AS avg_temperature FROM x GROUP BY sensor_id, ws")

TIMER_CUMULATIVE_AVG_SQL = (
    "WITH d AS (SELECT DISTINCT sensor_id, ts FROM sensor_readings) "
    "SELECT d.sensor_id, d.ts, d.ts + 3 AS fire_ts, avg(r.temperature) AS avg_temperature "
    "FROM d JOIN sensor_readings r ON r.sensor_id = d.sensor_id AND r.ts <= d.ts + 3 "
    "GROUP BY d.sensor_id, d.ts")

TIMER_CUMULATIVE_AVG_END_OF_INPUT_SQL = (
    "WITH d AS (SELECT DISTINCT sensor_id, ts FROM sensor_readings), "
    "a AS (SELECT sensor_id, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY sensor_id) "
    "SELECT d.sensor_id, d.ts, a.avg_temperature FROM d JOIN a USING (sensor_id)")

ROLLING_STATS_EXPORT_SQL = (
    f"SELECT seq, ts, sensor_id, sum(temperature) OVER ({_RUN}) AS running_sum, "
    f"min(temperature) OVER ({_RUN}) AS running_min, max(temperature) OVER ({_RUN}) AS running_max "
    f"FROM sensor_readings")

DEDUP_SENSOR_READINGS_SQL = (
    "SELECT min(seq) AS seq, arg_min(arrival_time, seq) AS arrival_time, ts, sensor_id, temperature "
    "FROM sensor_readings GROUP BY ts, sensor_id, temperature")

REDELIVERY_REPORT_SQL = (
    "WITH f AS (SELECT *, first_value(seq) OVER w AS first_seq, first_value(arrival_time) OVER w AS fa "
    "FROM sensor_readings WINDOW w AS (PARTITION BY ts, sensor_id, temperature ORDER BY seq)) "
    "SELECT seq, first_seq, ts, sensor_id, temperature, (epoch_us(arrival_time) - epoch_us(fa)) / 1000000.0 "
    "AS delay_s FROM f WHERE seq <> first_seq")

LATE_ROWS_PER_PROBE_SQL = (
    f"WITH f AS (SELECT *, {_PRIOR_MAX} AS m, (ts // 3) * 3 AS ws FROM sensor_readings), "
    "g AS (SELECT *, coalesce(ws + 3 <= m, false) AS late FROM f) "
    "SELECT sensor_id, count(*) AS n, sum(late::BIGINT) AS late_rows, "
    "max(CASE WHEN late THEN m - ts END) AS max_behind_s FROM g GROUP BY sensor_id")

PROBE_RESET_COUNTS_SQL = (
    "SELECT sensor_id, to_timestamp((ts // 3600) * 3600) AS hour_start, count(*) AS readings, "
    "count(*) FILTER (WHERE temperature = 85.0) AS resets, "
    "count(*) FILTER (WHERE temperature = 85.0) / count(*) AS reset_share "
    "FROM sensor_readings GROUP BY sensor_id, ts // 3600")

WATERMARK_DELAY_TRADEOFF_SQL = (
    f"WITH f AS (SELECT sensor_id, ts // 3 AS w, {_PRIOR_MAX} AS m FROM sensor_readings), "
    "d AS (SELECT unnest([0, 1, 10, 60, 600])::BIGINT AS delay_s), "
    "l AS (SELECT delay_s, sensor_id, w, coalesce(w * 3 + 3 <= m - delay_s, false) AS late FROM f, d), "
    "p AS (SELECT delay_s, count(*) AS n, count(*) FILTER (WHERE late) AS late, bool_and(late) AS lost "
    "FROM l GROUP BY delay_s, sensor_id, w) "
    "SELECT delay_s, sum(late)::BIGINT AS late_readings, sum(late) / sum(n) AS late_share, "
    "count(*) FILTER (WHERE lost) AS lost_windows FROM p GROUP BY delay_s")

# Timestamps come out as naive UTC wall-clock values, the form Spark returns.
naive_constants(globals())
