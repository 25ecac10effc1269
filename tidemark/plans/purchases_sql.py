"""Reference SQL (DuckDB dialect) for the queries in :mod:`tidemark.plans.purchases`."""

from tidemark.plans.sql_common import naive_constants

_KEY = "ts_ms, product_id, customer_id"


def unit_sessions(table: str, having: str = "") -> str:
    order = f"PARTITION BY {_KEY} ORDER BY arrival_time"
    return (f"WITH o AS (SELECT *, CASE WHEN arrival_time - lag(arrival_time) OVER ({order}) "
            f"<= INTERVAL 10 SECOND THEN 0 ELSE 1 END AS brk FROM {table}), "
            # RANGE: rows with the same arrival time always share a session id.
            f"s AS (SELECT *, sum(brk) OVER ({order} RANGE UNBOUNDED PRECEDING) AS sid FROM o) "
            f"SELECT {_KEY}, min(arrival_time) AS session_start, "
            f"max(arrival_time) + INTERVAL 10 SECOND AS session_end, count(*) AS quantity "
            f"FROM s GROUP BY {_KEY}, sid {having}")


SESSION_PURCHASE_COUNT_SQL = unit_sessions("scans")
FILTER_THRESHOLD_ALERT_SQL = unit_sessions("scans", "HAVING count(*) >= 10")
PURCHASE_LINE_QUANTITY_SQL = f"SELECT {_KEY}, count(*) AS quantity FROM scans GROUP BY {_KEY}"

# Timestamps come out as naive UTC wall-clock values, the form Spark returns.
naive_constants(globals())
