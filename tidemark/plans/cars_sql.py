"""Reference SQL (DuckDB dialect) for the queries in :mod:`tidemark.plans.cars`."""

from tidemark.plans.sql_common import naive_constants


def sliding_three(table: str) -> str:
    w = "ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW"
    return (f"SELECT seq, first_value(ts) OVER ({w}) AS ts, first_value(car_id) OVER ({w}) AS car_id, "
            f"sum(value) OVER ({w}) AS value_sum FROM {table}")


def event_window_sum(table: str, delay: int = 1) -> str:
    prior = "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (f"WITH f AS (SELECT *, {prior} AS m, (ts // 3) * 3 AS ws FROM {table}), "
            f"k AS (SELECT * FROM f WHERE m IS NULL OR ws + 3 > m - {delay}) "
            f"SELECT car_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3) AS window_end, "
            f"arg_min(ts, seq) AS ts, sum(value) AS value_sum FROM k GROUP BY car_id, ws")


def arrival_sessions(table: str) -> str:
    order = "PARTITION BY car_id ORDER BY arrival_time, seq"
    return (f"WITH o AS (SELECT *, CASE WHEN arrival_time - lag(arrival_time) OVER ({order}) "
            f"<= INTERVAL 2 SECOND THEN 0 ELSE 1 END AS brk FROM {table}), "
            f"s AS (SELECT *, sum(brk) OVER ({order} ROWS UNBOUNDED PRECEDING) AS sid FROM o) "
            f"SELECT car_id, min(arrival_time) AS session_start, "
            f"max(arrival_time) + INTERVAL 2 SECOND AS session_end, arg_min(ts, seq) AS ts, "
            f"sum(value) AS value_sum FROM s GROUP BY car_id, sid")


ASSIGN_EVENT_TIME_SQL = "SELECT seq, car_id, to_timestamp(ts) AS event_time, arrival_time FROM car_readings"
COUNT_WINDOW_SLIDING_ALL_SQL = sliding_three("car_readings")
TUMBLING_EVENT_SUM_SQL = event_window_sum("car_readings")
SESSION_ARRIVAL_SUM_SQL = arrival_sessions("car_readings")

CAR_TRIP_SESSIONS_SQL = (
    "WITH f AS (SELECT *, ts - lag(ts) OVER (PARTITION BY car_id ORDER BY ts) AS gap FROM car_readings), "
    "g AS (SELECT *, sum(CASE WHEN gap <= 120 THEN 0 ELSE 1 END) "
    "OVER (PARTITION BY car_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS trip FROM f) "
    "SELECT car_id, to_timestamp(min(ts)) AS trip_start, to_timestamp(max(ts)) AS trip_end, "
    "max(ts) - min(ts) AS duration_s, count(*) AS readings, avg(value) FILTER (WHERE value <> -1.0) AS mean_speed "
    "FROM g GROUP BY car_id, trip")

# Timestamps come out as naive UTC wall-clock values, the form Spark returns.
naive_constants(globals())
