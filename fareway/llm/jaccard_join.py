"""Texts that share most of their word n-grams, found by MinHash bands and checked on the full sets."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.components import connected_components, own_pairs, paired_blocks, possible_members, spanning_roots
from fareway.llm.staging import staged
from fareway.llm.words import LOWER, mixed, span_hashes, spans, text_bytes
from fareway.sources.tables import read_table


def band_plan(similarity: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band: the most selective plan that reaches ``recall`` at ``similarity``.

    A pair agrees in one band of r rows with probability similarity ** r.  More rows
    bring fewer unrelated texts together but need more bands; ``hashes`` bounds the sum.
    """
    plans = [(max(1, ceil(log(1 - recall) / log(1 - similarity**rows))), rows) for rows in range(1, 33)]
    return max((p for p in plans if p[0] * p[1] <= hashes), key=lambda p: p[1], default=plans[0])


def ngrams(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, case ignored; a shorter text is one run."""
    data = LOWER[text_bytes(text)]
    words = span_hashes(data, *spans(data))
    size = min(size, len(words))
    runs = np.zeros(max(len(words) - size + 1, 0) if size else 0, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(runs)]
    return np.unique(mixed(runs))


class Signer:
    """MinHash signatures cut into bands, each band reduced to one number."""

    def __init__(self, bands: int, rows: int, seed: int = 9):
        draw = np.random.Generator(np.random.PCG64(seed))
        self.factors = draw.integers(0, 2**31, (bands * rows, 1)).astype(np.uint32) * 2 + np.uint32(1)
        self.offsets = draw.integers(0, 2**32, (bands * rows, 1)).astype(np.uint32)
        self.shape = (bands, rows)
        self.powers = np.cumprod(np.full(rows, 0x9E3779B97F4A7C15, np.uint64))

    def bands(self, grams: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The bands, and one byte of every MinHash, enough to estimate how similar two sets are."""
        lowest = np.full(len(self.factors), 2**32 - 1, np.uint32)
        short = (grams >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 1 << 14):
            lowest = np.minimum(lowest, (short[at:at + (1 << 14)] * self.factors + self.offsets).min(1))
        joined = (lowest.astype(np.uint64).reshape(self.shape) * self.powers).sum(1)
        return mixed(joined + np.arange(self.shape[0], dtype=np.uint64)).view(np.int64), lowest.astype(np.uint8).tobytes()


def alike_sketches(rows: pd.DataFrame, agreement: float) -> pd.DataFrame:
    """Members of one bin whose sketches agree in the share ``agreement`` or more: member and a root that it reaches."""
    rows = rows.sort_values(["band", "first", "second"], kind="stable")
    ids, blocks = rows["member"].to_numpy(np.int64), rows["block"].to_numpy()
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    keys = rows[["band", "first", "second"]].to_numpy(np.int64)
    start = np.append(0, 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(1)))
    size = np.diff(np.append(start, len(rows)))
    # Most bands are shared by two members only; those are compared all at once.
    one = start[size == 2]
    same = (sketches[one] == sketches[one + 1]).mean(1) >= agreement
    found = [pd.DataFrame({"a": ids[one][same], "b": ids[one + 1][same]})]
    for at, n in zip(start[size > 2].tolist(), size[size > 2].tolist()):
        part = sketches[at:at + n]
        near = np.stack([(part == row).mean(1) >= agreement for row in part]) & own_pairs(blocks[at:at + n], *keys[at, 1:])
        linked = near.any(1)
        found.append(pd.DataFrame({"a": ids[at:at + n], "b": spanning_roots(near, ids[at:at + n])})[linked])
    return pd.concat(found)


def candidate_groups(classes: DataFrame, similarity: float, side: int) -> DataFrame:
    """Groups (node, component) of classes that may be similar.

    Members of a band meet and compare sketches first.  Texts that only share a template agree in a band
    now and then, but not in most of their sketch, so they do not chain into large groups.
    The bar lies five standard deviations below ``similarity``.
    """
    hashes = classes.select(F.max(F.octet_length("sketch"))).first()[0] or 1
    agreement = similarity - 5 * (similarity * (1 - similarity) / hashes) ** 0.5
    meeting = paired_blocks(classes.select("member", F.explode("bands").alias("band")), ["band"], "member", side, rows=20_000)
    sketches = classes.select(F.col("member").alias("sketched"), "sketch")
    edges = (meeting.join(sketches, F.col("member") == F.col("sketched")).drop("sketched").groupBy("bin")
             .applyInPandas(lambda rows: alike_sketches(rows, agreement), "a bigint, b bigint"))
    return connected_components(edges.where("a <> b").distinct())


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common members of every two sets, by matrix products over slices of the members."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    place = np.cumsum(shared) - 1
    owners, column = owners[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), 8192):
        low, high = np.searchsorted(column, [start, start + 8192])
        present = np.zeros((len(sets), 8192), np.float32)
        present[owners[low:high], column[low:high] - start] = 1
        common += present @ present.T
    return common


def verify_members(rows: pd.DataFrame, similarity: float, size: int) -> pd.DataFrame:
    """Links within every pair of blocks of one bin: member, a root it reaches, and copies linked."""
    ids, copies, blocks = (rows[c].to_numpy() for c in ("member", "copies", "block"))
    found = []
    for (_, first, second), at in rows.groupby(["group", "first", "second"]).indices.items():
        sets = [ngrams(x, size) for x in rows["text"].iloc[at]]
        common, sizes = common_counts(sets), np.array([len(s) for s in sets])
        linked = (common >= similarity * (sizes[:, None] + sizes - common) - 1e-9) & own_pairs(blocks[at], first, second)
        near = linked.any(1)
        found.append(pd.DataFrame({"a": ids[at], "b": spanning_roots(linked, ids[at]), "links": linked @ copies[at]})[near])
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")


def join_similar(documents: DataFrame, document: str = "doc_id", text: str = "text", size: int = 5,
                 similarity: float = 0.8, recall: float = 0.999, side: int = 256) -> DataFrame:
    """Link texts whose sets of ``size``-word runs have a Jaccard similarity of ``similarity`` or more.

    Texts with equal sets are one class with a count.  Classes that agree in a band, and by
    and large in their sketches, are candidates; within each group of candidates all classes meet
    in blocks of about ``side`` and are compared on their full sets.  The plan of bands finds a pair at
    the limit with probability ``recall``, closer pairs more surely.

    Result: document, class_id (smallest id reachable by links), n_links (other
    documents linked directly), kept (it is that smallest one).  Words part at white
    space, case is ignored.  Texts under ``size`` words are compared whole.  Null and
    blank texts link with nothing.  Ids are whole numbers; rows that share an id are
    copies if their texts are equal.
    """
    bands, rows_per_band = band_plan(similarity, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer = Signer(bands, rows_per_band)
        for batch in batches:
            sets = [ngrams(x, size) for x in batch["text"]]
            signed = [signer.bands(s) if len(s) else (None, None) for s in sets]
            yield pd.DataFrame({
                "doc": batch["doc"],
                # Two independent sums over the set name it; together they are as good as its members.
                "left": [int(s.sum().view(np.int64)) if len(s) else None for s in sets],
                "right": [int(mixed(s).sum().view(np.int64)) if len(s) else None for s in sets],
                "bands": [b for b, _ in signed],
                "sketch": [k for _, k in signed],
            }).astype({"left": "Int64", "right": "Int64"})

    texts = documents.select(F.col(document).cast("bigint").alias("doc"), F.col(text).alias("text"))
    signed = staged(texts.mapInPandas(sign, "doc bigint, left bigint, right bigint, bands array<bigint>, sketch binary"), "ngram-bands")
    classes = staged(signed.where("left IS NOT NULL").groupBy("left", "right").agg(
        F.min("doc").alias("member"), F.count("*").alias("copies"), F.min_by("bands", "doc").alias("bands"),
        F.min_by("sketch", "doc").alias("sketch")), "ngram-classes")

    groups = staged(candidate_groups(classes, similarity, side).select("node", F.col("component").alias("group"))
                    .join(classes.select("member", "copies"), F.col("node") == F.col("member")).drop("node"), "ngram-groups")

    meeting = paired_blocks(groups, ["group"], "member", side, rows=500)
    candidates = possible_members(texts, "doc", groups, "member")
    compared = (meeting.join(candidates, F.col("member") == F.col("doc")).drop("doc")
                .groupBy("bin")
                .applyInPandas(lambda rows: verify_members(rows, similarity, size), "a bigint, b bigint, links bigint"))
    links = staged(compared, "ngram-links")
    counts = links.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    found = (classes.join(counts, F.col("member") == F.col("linked"), "left")
             .join(connected_components(links.select("a", "b")), F.col("member") == F.col("node"), "left")
             .select(F.col("left").alias("l"), F.col("right").alias("r"), F.coalesce("component", "member").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (signed.join(found, (F.col("left") == F.col("l")) & (F.col("right") == F.col("r")), "left")
            .select(F.col("doc").alias(document), F.coalesce("class_id", "doc").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.coalesce("class_id", "doc") == F.col("doc")).alias("kept")))


def similar_documents(spark: SparkSession, data: str) -> DataFrame:
    """Classes of near-duplicate documents among all stored ones."""
    return join_similar(read_table(spark, data, "documents"))
