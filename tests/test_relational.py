import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareway.operators import relational as R
from fareway.operators import windows as W


def test_rank_variants_on_ties(spark):
    df = spark.createDataFrame([(s,) for s in (95, 90, 90, 85)], "score int")
    order = [F.col("score").desc()]
    out = W.win_row_number(df, [], order, "rn")
    out = W.win_rank(out, [], order, name="rk")
    out = W.win_rank(out, [], order, dense=True, name="dr")
    got = sorted((r.rn, r.rk, r.dr) for r in out.collect())
    assert got == [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 4, 3)]


def test_nth_ranked_keeps_ties_and_skips_gaps(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 9.0), ("a", 9.0), ("b", 5.0), ("b", 5.0), ("b", 1.0),
                                ("c", 3.0)], "k string, v double")
    got = sorted((r.k, r.v) for r in W.win_nth_ranked(df, ["k"], [F.col("v").desc()], 2).collect())
    assert got == [("a", 9.0), ("a", 9.0)]


def test_previous_in_key_matches_plain_lag(spark):
    rnd = random.Random(3)
    base = dt.datetime(2023, 1, 1)
    rows = []
    for _ in range(400):
        zone = rnd.choice([1, 1, 1, 2, 3, None])  # zone 1 is hot
        rows.append((zone, base + dt.timedelta(minutes=rnd.randint(0, 3000))))
    rows += [(1, base), (1, base)]  # equal pickups
    df = spark.createDataFrame(rows, "z int, t timestamp_ntz")
    got = W.previous_in_key(df, "z", "t", F.date_trunc("hour", "t"), "prev")
    want = W.win_lag_lead(df, "t", ["z"], [F.col("t")], name="prev")

    def key(r):
        return (r.z if r.z is not None else -1, r.t, r.prev or dt.datetime.min)

    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_dedup_latest_keeps_the_newest(spark):
    df = spark.createDataFrame([("k1", 1, "old"), ("k1", 3, "new"), ("k1", 2, "mid"), ("k2", 1, "only"),
                                ("k2", 1, "only")], "k string, ts int, v string")
    got = sorted(tuple(r) for r in W.dedup_latest(df, ["k"], ["ts"]).collect())
    assert got == [("k1", 3, "new"), ("k2", 1, "only")]


def test_percentile_matches_numpy(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b"]), float(rnd.randint(0, 100))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.p for r in W.win_percentile_cont(df, "x", 0.9, ["g"], "p").collect()}
    for g in ("a", "b"):
        assert got[g] == pytest.approx(np.percentile([x for k, x in rows if k == g], 90))


def test_running_and_moving(spark):
    df = spark.createDataFrame([(1, d, n) for d, n in enumerate([3, 1, 4, 1, 5, 9, 2, 6, 5])],
                               "z int, d int, n int")
    out = W.win_moving_avg(W.win_running_sum(df, "n", ["z"], [F.col("d")], "run"), "n", ["z"],
                           [F.col("d")], 7, "avg7")
    rows = sorted(out.collect(), key=lambda r: r.d)
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5]
    assert [r.run for r in rows] == list(np.cumsum(vals))
    assert rows[-1].avg7 == pytest.approx(np.mean(vals[-7:]))


def test_share_of_payment_types(spark):
    counts = {"Credit": 2666, "Cash": 97, "Dispute": 1, "No Charge": 1, "CASH": 7235}
    df = spark.createDataFrame([(k,) for k, n in counts.items() for _ in range(n)], "payment_type string")
    got = {r.payment_type: (r.trips, r.share_pct) for r in R.agg_share(df, "payment_type").collect()}
    assert got["Credit"] == (2666, 26.66)
    assert got["Cash"][0] == 97 and got["CASH"][0] == 7235


def test_union_common_columns_and_defaults(spark):
    a = spark.createDataFrame([(1, "x", 2.0)], "id int, s string, only_a double")
    b = spark.createDataFrame([("y", 2)], "s string, id int")
    u = R.union_common_columns({"a": a, "b": b}, "src")
    assert u.columns == ["id", "s", "src"]
    d = R.union_with_defaults({"a": a, "b": b}, {"b": {"only_a": F.lit(0.0)}})
    assert sorted((r.id, r.only_a) for r in d.collect()) == [(1, 2.0), (2, 0.0)]


def test_top_k_orders_and_numbers(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 1)], "k string, n int")
    got = [(r.k, r.rank) for r in R.top_k(df, [F.col("n").desc(), F.col("k").asc_nulls_last()], 3).collect()]
    assert got == [("a", 1), ("b", 2), (None, 3)]


def test_percentile_of_a_hot_group_equals_the_plain_one(spark):
    # One made-up group has nearly all rows; another has one, a third none with a value.
    rows = (spark.range(60000).selectExpr("IF(id % 50 = 0, id % 7, 99) AS g", "CAST(xxhash64(id) % 20000 AS double) / 7 AS x")
            .union(spark.sql("SELECT * FROM VALUES (1000, 5D), (2000, NULL), (NULL, 1D), (NULL, 4D) AS t(g, x)")))
    for p, margin in ((0.9, None), (0.5, None), (0.0, None), (1.0, None), (0.3, 0.0)):
        plain = {r.g: -1 if r.p is None else r.p for r in rows.groupBy("g").agg(F.percentile("x", p).alias("p")).collect()}
        got = {r.g: -1 if r.p is None else r.p for r in W.group_percentiles(rows, "x", p, ["g"], "p", accuracy=200, margin=margin).collect()}
        assert got == pytest.approx(plain, rel=1e-12)


def test_running_totals_over_a_whole_table(spark):
    rows = spark.range(5000).selectExpr("xxhash64(id) AS k", "IF(id % 9 = 0, NULL, id % 100) AS v").repartition(7)
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = rows.select("k", "v", F.row_number().over(Window.orderBy("k")).alias("n"), F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"))
    got = W.run_over_all(rows, ["k"], {"n": ("sum", F.lit(1)), "s": ("sum", F.col("v")), "m": ("max", F.col("v"))})
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    earlier = W.run_over_all(rows, ["k"], {"n": ("sum", F.lit(1))}, before=True).select(F.coalesce("n", F.lit(0)).alias("n"))
    assert sorted(r.n for r in earlier.collect()) == list(range(5000))
    assert W.run_over_all(rows.limit(0), ["k"], {"n": ("sum", F.lit(1))}).count() == 0
