"""Fill-in-the-middle texts against cutting each text by itself."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from fareway.llm.fill_in_middle import batches_of, fill_in_middle, restore_middle

PARTS = ["word", "Two", " ", "\n", "é", "中", "😀", "<", "P>", "<P", "S>", "1", ".", "\u0000"]


def cut_alone(doc, text):
    h = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    n = len(tokens)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text or ""
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_move_as_one_by_one_and_come_back(spark):
    draw = np.random.default_rng(6)
    texts = ["".join(draw.choice(PARTS, n)) for n in draw.integers(0, 14, 600)]
    texts += [None, "", "<M>", "a<S>b", "same", "same", "long text " * 30000, "P>", "ends in <"]
    rows = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, form string")
    moved = fill_in_middle(rows)
    got = {r.doc_id: tuple(r)[1:] for r in restore_middle(moved).collect()}
    assert got == {i if i else None: (*cut_alone(i if i else None, t), t or "") for i, t in enumerate(texts)}
    assert {v[1] for v in got.values()} == {"plain", "psm", "spm"}
    assert restore_middle(fill_in_middle(rows.limit(0))).count() == 0


def test_batches_are_cut_by_bytes(spark):
    batch = spark.range(9).select(F.repeat(F.lit("é"), F.col("id").cast("int")).alias("text")).toArrow().to_batches()
    sizes = [sum(len(t.encode()) for t in b["text"].to_pylist()) for b in batches_of(iter(batch), "text", limit=12)]
    assert sum(sizes) == 72 and all(s <= 12 for s in sizes[:3]) and max(sizes) == 16
