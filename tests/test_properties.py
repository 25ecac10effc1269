"""Generated inputs: the JVM column rules agree with plain Python statements of the same rules."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.text import tokens

# Made-up line fragments, mixing valid pieces with the damage a landing feed shows.
PIECES = ["0", "1", "7", "42", "1772438401", "-", "+", ".", "e", "E", "NaN", "Infinity", "inf", ",", " ",
          "\r", "\t", "a", "x/y", "#", "9223372036854775807", "9223372036854775808", "1.0", "2.5e-3", "é"]

lines = st.lists(st.sampled_from(PIECES), min_size=0, max_size=9).map("".join)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_tokens(line):
    trimmed = line.rstrip(" ")
    if line and not trimmed:
        return []
    return trimmed.split(" ")


@SETTINGS
@given(st.lists(st.lists(st.sampled_from([" ", "a", "\t", "é", "é", ",", "ﬁ", "B"]), max_size=8)
                .map("".join), min_size=1, max_size=30))
def test_tokens_match_python(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "seq long, line string")
    got = {r["seq"]: r["t"] for r in df.select("seq", tokens("line").alias("t")).collect()}
    assert all(got[i] == _python_tokens(line) for i, line in enumerate(batch))
