"""The clock-time rule agrees with a plain statement of it on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.functions import is_clock_time, normalized_clock


def _expected(text):
    match = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2})", text) if text is not None else None
    if not match or int(match.group(1)) > 23 or int(match.group(2)) > 59:
        return None
    return f"{int(match.group(1)):02d}:{int(match.group(2)):02d}:00"


digits = st.text(alphabet="0123456789", min_size=0, max_size=3)
clockish = st.builds(
    lambda h, sep, m, tail: f"{h}{sep}{m}{tail}",
    digits,
    st.sampled_from([":", ".", " :", ":", "::"]),
    digits,
    st.sampled_from(["", "", "", "\n", " ", ":00"]),
)
texts = st.lists(st.one_of(clockish, st.text(max_size=6), st.none()), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_clock_rule_matches_plain_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(
        F.when(is_clock_time(F.col("t")), normalized_clock(F.col("t"))).alias("n")
    ).collect()
    assert [r.n for r in got] == [_expected(v) for v in values]
