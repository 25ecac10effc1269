"""Reference SQL (DuckDB dialect) for the queries in :mod:`tidemark.plans.text`."""

from tidemark.plans.sql_common import naive_constants

_TOKENS = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim(line, ' '), ' ') END")

TOKENIZE_WORDS_SQL = (
    f"SELECT seq, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS word, 1::INTEGER AS one "
    f"FROM (SELECT seq, {_TOKENS} AS t FROM text_lines)")

WORD_COUNT_TOTAL_SQL = (
    f"SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word")

WINDOWED_WORD_COUNT_SQL = (
    f"SELECT word, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, count(*) AS count "
    f"FROM (SELECT (epoch_us(arrival_time) // 5000000) * 5 AS ws, unnest({_TOKENS}) AS word FROM text_lines) "
    f"GROUP BY word, ws")

TEXT_LINE_REDELIVERIES_SQL = (
    "SELECT seq, first_seq, line FROM (SELECT seq, min(seq) OVER (PARTITION BY line) AS first_seq, line "
    "FROM text_lines) WHERE seq > first_seq")

_FILE_LINES = (
    "SELECT modified_time AT TIME ZONE 'UTC' AS arrival_time, unnest(string_split(regexp_replace(replace(content, "
    "chr(13) || chr(10), chr(10)), '\\n\\z', ''), chr(10))) AS line FROM text_files WHERE content <> ''")

STREAM_TEXT_FILE_WORD_COUNT_SQL = (
    f"SELECT word, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end, count(*) AS count "
    f"FROM (SELECT (epoch_us(arrival_time) // 5000000) * 5 AS ws, unnest({_TOKENS}) AS word FROM ({_FILE_LINES})) "
    f"GROUP BY word, ws")

# Timestamps come out as naive UTC wall-clock values, the form Spark returns.
naive_constants(globals())
