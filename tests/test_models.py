import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareway.operators import retrieval as RT
from fareway.plans import trip_reports
from fareway.sources.tables import YELLOW, read_table


def _brute_force(questions, docs, k=3):
    def vec(t):
        return Counter(x for x in re.split(r"[^\w]+|_", (t or "").lower()) if x)

    out = {}
    dv = {i: vec(t) for i, t in docs}
    for qi, qt in questions:
        q = vec(qt)
        qn = math.sqrt(sum(v * v for v in q.values()))
        sims = []
        for di, d in dv.items():
            dn = math.sqrt(sum(v * v for v in d.values()))
            dot = sum(q[w] * d.get(w, 0) for w in q)
            sims.append((-(dot / (qn * dn) if qn and dn else 0.0), di))
        out[qi] = [di for _, di in sorted(sims)[:k]]
    return out


def test_context_retrieval_matches_brute_force(spark):
    # Made-up documents and questions, including empty and repeated texts.
    docs = [(1, "The cab went uptown, the cab was fast."), (2, "Uptown fares rise at night"),
            (3, "the THE the"), (4, ""), (5, None), (6, "The cab went uptown, the cab was fast."),
            (7, "Café prices: 12 dollars")]
    questions = [(10, "fast cab uptown"), (11, "café 12"), (12, "no overlap at all xyz"), (13, "")]
    d = spark.createDataFrame(docs, "doc_id bigint, text string")
    q = spark.createDataFrame(questions, "item_id bigint, text string")
    got = {}
    for r in RT.cosine_top_k(q, d, 3).collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id))
    got = {k: [doc for _, doc in sorted(v)] for k, v in got.items()}
    assert got == _brute_force(questions, docs)
    # In several blocks, with a document without an id and questions that share one or have none.
    more = q.unionByName(spark.createDataFrame([(10, "fast"), (None, "cab")], "item_id bigint, text string"))
    blocks = RT.cosine_top_k(more, d.unionByName(spark.createDataFrame([(None, "cab")], d.schema)), 3, block_terms=4).collect()
    assert {(r.item_id, r.rank) for r in blocks} == {(i, n) for i in (10, 11, 12, 13, None) for n in (1, 2, 3)}
    assert [r.doc_id for r in sorted(blocks, key=lambda r: r.rank) if r.item_id == 11] == got[11]
    assert [r.similarity for r in blocks if r.item_id is None] == [0.0] * 3
    assert RT.cosine_top_k(q, d.limit(0)).count() == 0 and RT.cosine_top_k(q.limit(0), d).count() == 0


def test_approx_distinct_routes_close_to_exact(spark, sf01):
    approx = {r.month: r.distinct_routes for r in trip_reports.approx_distinct_routes(spark, sf01).collect()}
    y = read_table(spark, sf01, YELLOW)
    exact = {r.month: r.n for r in y.groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("month"))
             .agg(F.count_distinct("PULocationID", "DOLocationID").alias("n")).collect()}
    assert set(approx) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert approx[m] == n
        else:
            assert abs(approx[m] - n) <= 0.05 * n
