"""Reference SQL (DuckDB dialect) for the end-to-end jobs in :mod:`tidemark.plans.jobs`.

Each statement parses the landing feed with :func:`ingest_sql.good_rows` and
then states the job's result over the good rows.
"""

from tidemark.plans import cars_sql, purchases_sql
from tidemark.plans.ingest_sql import bad_fields, good_rows
from tidemark.plans.sql_common import naive_constants

_S = good_rows("sensor_lines")
_C = good_rows("car_lines")
_P = good_rows("scan_lines")
_RUN = "PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_KEPT = ("SELECT * FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
         "AND 1 PRECEDING) AS m, (ts // 3) * 3 AS ws FROM good) WHERE m IS NULL OR ws + 3 > m")


def _stats(carry_first: bool) -> str:
    ts = f"first_value(ts) OVER ({_RUN})" if carry_first else "ts"
    return (f"SELECT seq, {ts} AS ts, sensor_id, sum(temperature) OVER ({_RUN}) AS running_sum, "
            f"min(temperature) OVER ({_RUN}) AS running_min, max(temperature) OVER ({_RUN}) AS running_max "
            f"FROM good")


SENSOR_FILE_COPY_SQL = "SELECT line FROM sensor_lines"

SENSOR_PROBE_EXTRACT_JOB_SQL = _S + (
    "SELECT seq, ts, sensor_id, temperature FROM good WHERE sensor_id = 'hq/cold-room-0/th-main'")

SENSOR_UNIT_CONVERSION_JOB_SQL = _S + (
    "SELECT seq, 0::INTEGER AS copy, ts, sensor_id, temperature AS value FROM good UNION ALL "
    "SELECT seq, 1::INTEGER AS copy, ts, sensor_id, temperature * 9.0 / 12.0 + 32.0 AS value FROM good")

SENSOR_ROLLING_SUM_JOB_SQL = _S + (
    f"SELECT seq, ts, sensor_id, sum(temperature) OVER ({_RUN}) AS running_sum FROM good")

SENSOR_ROLLING_STATS_FANOUT_JOB_SQL = _S + _stats(False)
SENSOR_ROLLING_FIRST_FANOUT_JOB_SQL = _S + _stats(True)

SENSOR_COUNT_TRIGGER_JOB_SQL = _S + (
    f", r AS (SELECT sensor_id, row_number() OVER ({_RUN}) AS n, first_value(ts) OVER ({_RUN}) AS ts, "
    f"sum(temperature) OVER ({_RUN}) AS total FROM good) SELECT sensor_id, n, ts, total FROM r WHERE n % 3 = 0"
).replace(" , r AS", ", r AS")

SENSOR_COUNT_WINDOW_JOB_SQL = _S + (
    ", r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn FROM good) "
    "SELECT sensor_id, (rn - 1) // 3 + 1 AS run, arg_min(ts, seq) AS ts, sum(temperature) AS total "
    "FROM r GROUP BY sensor_id, run HAVING count(*) = 3")

SENSOR_EVENT_WINDOW_MIN_JOB_SQL = _S + (
    f"SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    f"arg_min(ts, seq) AS ts, min(temperature) AS min_temperature FROM ({_KEPT}) GROUP BY sensor_id, ws")

SENSOR_EVENT_WINDOW_AVG_JOB_SQL = _S + (
    f"SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    f"avg(temperature) AS avg_temperature FROM ({_KEPT}) GROUP BY sensor_id, ws")

SENSOR_ARRIVAL_WINDOW_MIN_JOB_SQL = _S + (
    "SELECT * FROM (SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    "arg_min(ts, seq) AS ts, min(temperature) AS min_temperature "
    "FROM (SELECT *, (epoch_us(arrival_time) // 3000000) * 3 AS ws FROM good) GROUP BY sensor_id, ws) "
    "WHERE window_end <= (SELECT max(arrival_time) FROM sensor_lines)")

SENSOR_TIMER_AVERAGE_JOB_SQL = _S + (
    ", a AS (SELECT sensor_id, avg(temperature) AS avg_temperature FROM good GROUP BY sensor_id) "
    "SELECT d.sensor_id, d.ts, a.avg_temperature FROM (SELECT DISTINCT sensor_id, ts FROM good) d "
    "JOIN a USING (sensor_id)")

SENSOR_SLIDING_ARRIVAL_AVG_JOB_SQL = _S + (
    ", b AS (SELECT *, epoch_us(arrival_time) // 1000000 AS sec FROM good), "
    "x AS (SELECT *, sec AS ws FROM b UNION ALL SELECT *, sec - 1 FROM b UNION ALL SELECT *, sec - 2 FROM b) "
    "SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    "arg_max(ts, seq) AS ts, avg(temperature) AS avg_temperature FROM x GROUP BY sensor_id, ws")

CAR_SLIDING_THREE_SUM_JOB_SQL = _C + cars_sql.sliding_three("good")
CAR_EVENT_WINDOW_SUM_JOB_SQL = _C + "SELECT * FROM (" + cars_sql.event_window_sum("good") + ")"
CAR_ARRIVAL_SESSION_SUM_JOB_SQL = _C + "SELECT * FROM (" + cars_sql.arrival_sessions("good") + ")"
PURCHASE_BULK_ALERT_JOB_SQL = _P + "SELECT * FROM (" + purchases_sql.unit_sessions(
    "good", "HAVING count(*) >= 10") + ")"

SITE_RECORD_HIGH_JOB_SQL = _S + (
    "SELECT seq, site, sensor_id, ts, temperature, previous_high FROM (SELECT *, max(temperature) OVER "
    "(PARTITION BY site ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high "
    "FROM (SELECT *, split_part(sensor_id, '/', 1) AS site FROM good WHERE NOT isnan(temperature))) "
    "WHERE previous_high IS NULL OR temperature > previous_high")

BAD_LINE_REPORT_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, * FROM ({bad_fields(feed)})" for feed in ("sensor_lines", "car_lines", "scan_lines"))

LATE_READING_RESTATEMENT_JOB_SQL = _S + (
    ", f AS (SELECT *, (ts // 3) * 3 AS ws, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "AS m FROM good), l AS (SELECT *, coalesce(ws + 3 <= m, false) AS late FROM f) "
    "SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
    "count(*) FILTER (WHERE late) AS late_readings, avg(temperature) FILTER (WHERE NOT late) AS on_time_avg, "
    "avg(temperature) AS restated_avg FROM l GROUP BY sensor_id, ws HAVING bool_or(late)")

STREAM_TENTH_UNIT_ALERT_JOB_SQL = _P + (
    ", n AS (SELECT *, row_number() OVER w AS units, first_value(seq) OVER w AS first_seq FROM good "
    "WINDOW w AS (PARTITION BY ts_ms, product_id, customer_id ORDER BY seq)) SELECT seq, arrival_time, ts_ms, "
    "product_id, customer_id, units, first_seq FROM n WHERE units % 10 = 0")

STREAM_SENSOR_ROLLING_STATS_JOB_SQL = _S + (
    f"SELECT seq, sensor_id, ts, first_value(ts) OVER ({_RUN}) AS first_ts, sum(temperature) OVER ({_RUN}) AS running_sum, "
    f"min(temperature) OVER ({_RUN}) AS running_min, max(temperature) OVER ({_RUN}) AS running_max FROM good")

BASKET_PAIRS_JOB_SQL = _P + (
    ", i AS (SELECT DISTINCT ts_ms, customer_id, product_id FROM good), "
    "n AS (SELECT product_id, count(*) AS purchases FROM i GROUP BY product_id), "
    "b AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS purchases_both FROM i x JOIN i y "
    "ON x.ts_ms = y.ts_ms AND x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY ALL) "
    "SELECT product_a, product_b, purchases_both, p.purchases AS purchases_a, q.purchases AS purchases_b, "
    "purchases_both * (SELECT count(*) FROM (SELECT DISTINCT ts_ms, customer_id FROM i))::DOUBLE / "
    "(p.purchases::DOUBLE * q.purchases) AS lift FROM b JOIN n p ON p.product_id = product_a JOIN n q ON q.product_id = product_b")

STREAM_FLEET_STATE_JOB_SQL = _C + (
    ", m AS (SELECT *, max(ts) OVER (PARTITION BY car_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM good) "
    "SELECT car_id, arg_max(seq, (ts, seq)) AS seq, max(ts) AS ts, arg_max(struct_pack(v := value), (ts, seq)).v AS value, "
    "count(*) AS readings, count(*) FILTER (WHERE ts < m) AS late_readings FROM m GROUP BY car_id")

STREAM_SILENT_CAR_ALERT_JOB_SQL = _C + (
    ", c AS (SELECT seq, max(arrival_time) OVER (ORDER BY seq) AS clock FROM car_lines), "
    "h AS (SELECT car_id, clock, lead(clock) OVER (PARTITION BY car_id ORDER BY seq) AS later FROM good JOIN c USING (seq)), "
    "s AS (SELECT *, clock + INTERVAL 120 SECOND AS due FROM h), t AS (SELECT DISTINCT clock AS alerted FROM c) "
    "SELECT car_id, clock AS silent_since, alerted AS alerted_at, later AS back_at FROM s ASOF JOIN t ON due < alerted "
    "WHERE later IS NULL OR later > due")

# Timestamps come out as naive UTC wall-clock values, the form Spark returns.
naive_constants(globals())
