"""Property tests: skew-aware operators agree with their straightforward forms on random inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareway.operators import windows as W

BASE = dt.datetime(2023, 1, 1)
rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.integers(min_value=0, max_value=600)),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_previous_in_key_equals_lag(spark, rows):
    df = spark.createDataFrame([(z, BASE + dt.timedelta(minutes=m)) for z, m in rows], "z int, t timestamp_ntz")
    got = W.previous_in_key(df, "z", "t", F.date_trunc("hour", "t"), "prev").collect()
    want = W.win_lag_lead(df, "t", ["z"], [F.col("t")], name="prev").collect()

    def key(r):
        return (r.z if r.z is not None else -1, r.t, r.prev or dt.datetime.min)

    assert sorted(map(key, got)) == sorted(map(key, want))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), st.integers(0, 3)),
                     min_size=1, max_size=40))
def test_dedup_latest_keeps_the_maximum(spark, rows):
    df = spark.createDataFrame(rows, "k string, ts int, v int")
    got = sorted(tuple(r) for r in W.dedup_latest(df, ["k"], ["ts"]).collect())
    want = sorted(max((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])) for k in {r[0] for r in rows})
    assert got == want
