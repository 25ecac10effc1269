"""Reference SQL (DuckDB dialect) for line ingestion and the jobs built on it.

``good_rows(feed)`` is a CTE named ``good`` that holds the typed rows of a
landing feed under the strict line rules; job statements append their own
``SELECT`` over it.
"""

from tidemark.plans.sql_common import naive_constants

_INT = "[+-]?[0-9]+"
_DEC = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _integer_ok(field: str, sql_type: str) -> str:
    return f"(regexp_full_match({field}, '{_INT}') AND try_cast({field} AS {sql_type}) IS NOT NULL)"


def _decimal_value(trimmed: str) -> str:
    return (f"CASE WHEN regexp_replace({trimmed}, '^[+-]', '') = 'NaN' THEN 'NaN'::DOUBLE "
            f"WHEN {trimmed} = '-Infinity' THEN '-Infinity'::DOUBLE "
            f"WHEN regexp_replace({trimmed}, '^[+]', '') = 'Infinity' THEN 'Infinity'::DOUBLE "
            f"ELSE try_cast({trimmed} AS DOUBLE) END")


def _parsed(feed: str) -> str:
    return (f"p AS (SELECT seq, arrival_time, line, string_split(line, ',') AS f, "
            f"regexp_replace(string_split(line, ',')[3], '{_EDGE}', '', 'g') AS t3 FROM {feed})")


_FORMATS = {
    "sensor_lines": (
        lambda: f"len(f) >= 3 AND {_integer_ok('f[1]', 'BIGINT')} AND regexp_full_match(t3, '{_DEC}')",
        lambda: f"try_cast(f[1] AS BIGINT) AS ts, f[2] AS sensor_id, {_decimal_value('t3')} AS temperature"),
    "car_lines": (
        lambda: (f"len(f) >= 3 AND {_integer_ok('f[1]', 'BIGINT')} AND {_integer_ok('f[2]', 'BIGINT')} "
                 f"AND regexp_full_match(t3, '{_DEC}')"),
        lambda: f"try_cast(f[1] AS BIGINT) AS ts, try_cast(f[2] AS BIGINT) AS car_id, {_decimal_value('t3')} AS value"),
    "scan_lines": (
        lambda: (f"len(f) >= 3 AND {_integer_ok('f[1]', 'BIGINT')} AND {_integer_ok('f[2]', 'INTEGER')} "
                 f"AND {_integer_ok('f[3]', 'INTEGER')}"),
        lambda: ("try_cast(f[1] AS BIGINT) AS ts_ms, try_cast(f[2] AS INTEGER) AS product_id, "
                 "try_cast(f[3] AS INTEGER) AS customer_id")),
}


def good_rows(feed: str) -> str:
    ok, typed = _FORMATS[feed]
    return (f"WITH {_parsed(feed)}, "
            f"good AS (SELECT seq, arrival_time, {typed()} FROM p WHERE coalesce({ok()}, false)) ")


def bad_fields(feed: str) -> str:
    """Bad lines of a feed by the first field that fails."""
    checks = {
        "sensor_lines": (_integer_ok("f[1]", "BIGINT"), "f[2] IS NOT NULL", f"regexp_full_match(t3, '{_DEC}')"),
        "car_lines": (_integer_ok("f[1]", "BIGINT"), _integer_ok("f[2]", "BIGINT"), f"regexp_full_match(t3, '{_DEC}')"),
        "scan_lines": (_integer_ok("f[1]", "BIGINT"), _integer_ok("f[2]", "INTEGER"), _integer_ok("f[3]", "INTEGER")),
    }[feed]
    failed = " ".join(f"WHEN NOT coalesce({ok}, false) THEN {i}" for i, ok in enumerate(checks, 1))
    return (f"WITH {_parsed(feed)}, b AS (SELECT seq, (CASE {failed} END)::INTEGER AS bad_field FROM p) "
            f"SELECT bad_field, count(*) AS bad_lines, count(*) / (SELECT count(*) FROM b) AS bad_share, "
            f"min(seq) AS first_seq FROM b WHERE bad_field IS NOT NULL GROUP BY bad_field")


INGEST_SENSOR_LINES_SQL = good_rows("sensor_lines") + "SELECT * FROM good"
INGEST_CAR_LINES_SQL = good_rows("car_lines") + "SELECT * FROM good"
INGEST_SCAN_LINES_SQL = good_rows("scan_lines") + "SELECT * FROM good"

FEED_RELEASE_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, part, count(seq) AS rows, min(seq) AS first_seq, max(seq) AS last_seq "
    f"FROM (VALUES ('good'), ('bad')) k(part) LEFT JOIN ({good_rows(feed)} SELECT l.seq, "
    f"CASE WHEN g.seq IS NULL THEN 'bad' ELSE 'good' END AS part FROM {feed} l LEFT JOIN good g ON l.seq = g.seq) USING (part) GROUP BY part"
    for feed in _FORMATS)

# Timestamps come out as naive UTC wall-clock values, the form Spark returns.
naive_constants(globals())
