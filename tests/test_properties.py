"""Property tests on generated rows (all values are made up by the generators)."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripyard.operators.relational import dedupe_first
from tripyard.streaming import messages as msg

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(-3, 3)),
              st.one_of(st.none(), st.text(alphabet="abc", max_size=2))),
    min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_strategy)
def test_dedupe_matches_sorted_first(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int, c string").repartition(3)
    got = sorted(tuple(r) for r in dedupe_first(df, ["k"], ["a", "b", "c"]).collect())
    pdf = pd.DataFrame(rows, columns=["k", "a", "b", "c"]).astype(object)
    want = []
    for k, group in pdf.groupby("k"):
        ordered = sorted(group.itertuples(index=False),
                         key=lambda r: tuple((v is None or v != v, v if v is not None and v == v else 0)
                                             for v in (r.a, r.b, r.c)))
        first = ordered[0]
        want.append(tuple(None if (v is None or v != v) else v for v in first))
    assert got == sorted(want)


@SETTINGS
@given(values=st.lists(st.text(max_size=60), min_size=1, max_size=20))
def test_delimited_decoder_never_fails(spark, values):
    rows = [(None, v.encode("utf-8"), "rides_csv", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, msg.BROKER_RECORD)
    assert msg.decode_delimited(df).count() == len(values)
