"""Near-duplicate embeddings, found through spherical caps around structured random directions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.components import connected_components, own_pairs, paired_blocks, spanning_roots
from fareway.llm.staging import staged
from fareway.sources.tables import read_table


class CapFilters:
    """Spherical caps around directions that combine short random codes, one per part of the vector.

    A vector belongs to the caps of the ``keep`` directions that it exceeds most, in
    each of several independent codes, so every vector has the same number of caps.
    Vectors at a small angle nearly always share one: of pairs with cosine 0.93, one
    in a thousand does not.
    """

    def __init__(self, dimensions: int, tables: int = 4, parts: int = 2, codes: int = 128, keep: int = 5, seed: int = 3):
        draw = np.random.Generator(np.random.PCG64(seed))
        self.edges = np.linspace(0, dimensions, min(parts, dimensions) + 1).astype(int)
        self.tables = [(np.linalg.qr(draw.normal(size=(dimensions, dimensions)))[0],
                        [draw.normal(size=(codes, b - a)) for a, b in zip(self.edges, self.edges[1:])])
                       for _ in range(tables)]
        self.keep = keep

    def caps(self, vectors: np.ndarray) -> np.ndarray:
        """Numbers of each vector's caps, one row per vector.

        Decodes part by part: the best combinations consist of the best codes of each
        part, so only ``keep`` codes and ``keep`` partial combinations are followed.
        """
        found = []
        for table, (turn, codes) in enumerate(self.tables):
            turned = vectors @ turn
            total, number = np.zeros((len(vectors), 1)), np.full((len(vectors), 1), table)
            for start, end, code in zip(self.edges, self.edges[1:], codes):
                score = turned[:, start:end] @ code.T
                best = np.argsort(-score, axis=1)[:, :self.keep]
                sums = (total[:, :, None] + np.take_along_axis(score, best, 1)[:, None, :]).reshape(len(vectors), -1)
                numbers = (number[:, :, None] * len(code) + best[:, None, :]).reshape(len(vectors), -1)
                top = np.argsort(-sums, axis=1)[:, :self.keep]
                total, number = np.take_along_axis(sums, top, 1), np.take_along_axis(numbers, top, 1)
            found.append(number)
        return np.concatenate(found, axis=1)


def link_members(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within every pair of blocks of one bin: member, a root it reaches, and copies linked."""
    units = np.frombuffer(b"".join(rows["unit"]))
    offsets = np.concatenate([[0], np.cumsum(rows["length"])])
    ids, copies, blocks, caps = (rows[c].to_numpy() for c in ("member", "copies", "block", "caps"))
    found = []
    for (_, length, cap, first, second), at in rows.groupby(["label", "length", "cap", "first", "second"]).indices.items():
        vectors = units[offsets[at][:, None] + np.arange(length)]
        linked = (vectors @ vectors.T >= cosine) & own_pairs(blocks[at], first, second)
        near = linked.any(1)
        if near.any():
            at, linked = at[near], linked[near][:, near]
            earlier = [c[c < cap] for c in caps[at]]
            seen, column = np.unique(np.concatenate(earlier), return_inverse=True)
            shared = np.zeros((len(at), len(seen)), np.float32)
            shared[np.repeat(np.arange(len(at)), [len(c) for c in earlier]), column] = 1
            counted = linked & (shared @ shared.T == 0)
            found.append(pd.DataFrame({"a": ids[at], "b": spanning_roots(linked, ids[at]), "links": counted @ copies[at]}))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")


def duplicate_embeddings(embeddings: DataFrame, vector: str = "vec_id", embedding: str = "embedding",
                         label: str = "label", cosine: float = 0.93, side: int = 512) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine`` and keep one of each component.

    Equal vectors are one member with a count.  Members that pass a common cap meet
    in blocks of about ``side``; every pair is checked in double precision and
    counted under its first common cap only.

    Result: vector, n_links (other vectors linked directly), component_id (smallest
    id reachable by links, itself included), kept (it is that one).  Vectors that are
    null, zero, hold null or non-finite numbers or have no label link with nothing.
    Vectors of different lengths do not link.  Ids are whole numbers; rows that share
    an id are copies if their vectors are equal.
    """
    rows = embeddings.select(F.col(vector).cast("bigint").alias("id"), F.col(label).alias("label"),
                             F.col(embedding).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))
    known = rows.withColumn("usable", usable)
    same = staged(known.where("usable").groupBy("label", "v")
                  .agg(F.min("id").alias("member"), F.count("*").alias("copies")), "embedding-members")

    def cap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, CapFilters] = {}
        for batch in batches:
            for length, part in batch.groupby(batch["v"].map(len)):
                vectors = np.stack(part["v"])
                unit = vectors / np.abs(vectors).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                if length not in filters:
                    filters[length] = CapFilters(length)
                caps = list(filters[length].caps(unit))
                yield pd.DataFrame({"member": part["member"], "copies": part["copies"], "label": part["label"],
                                    "length": length, "unit": [u.tobytes() for u in unit], "caps": caps})

    label_type = same.schema["label"].dataType.simpleString()
    capped = staged(same.mapInPandas(cap, f"member bigint, copies bigint, label {label_type}, length bigint, "
                                          "unit binary, caps array<bigint>"), "embedding-caps")

    meeting = paired_blocks(capped.withColumn("cap", F.explode("caps")), ["label", "length", "cap"], "member", side, rows=1000)
    links = staged(meeting.groupBy("bin")
                   .applyInPandas(lambda rows: link_members(rows, cosine), "a bigint, b bigint, links bigint"), "embedding-links")
    counts = links.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("a", "b"))
    found = (same.join(counts, F.col("member") == F.col("linked"), "left")
             .join(groups, F.col("member") == F.col("node"), "left")
             .select(F.col("label").alias("same_label"), F.col("v").alias("same_v"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "member").alias("component_id")))
    together = known.where("usable").join(found, (F.col("label") == F.col("same_label")) & (F.col("v") == F.col("same_v")))
    apart = known.where("NOT usable").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return (together.select("id", "n_links", "component_id").unionByName(apart)
            .select(F.col("id").alias(vector), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def embedding_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return duplicate_embeddings(read_table(spark, data, "embeddings"))
