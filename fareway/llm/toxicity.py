"""Toxic passages: maximum-scoring segments over word log-odds, with extreme-value calibration."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.components import possible_members
from fareway.llm.jaccard_join import join_similar
from fareway.llm.staging import staged
from fareway.llm.words import LOWER, span_hashes, spans, text_bytes
from fareway.sources.tables import read_table

#: Word weights live in a table of fixed size; its index is the top of the word's hash.
BUCKET_BITS = 20
#: Words are runs of letters and digits; bytes of other scripts count as letters.
_PARTS = np.ones(256, bool)
_PARTS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def word_buckets(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, start and end byte of every word, case ignored."""
    data = LOWER[text_bytes(text)]
    starts, ends = spans(data, _PARTS)
    return (span_hashes(data, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), starts, ends


def word_scores(weights: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Weight of each word; a word that only repeats the one before it adds nothing."""
    scores = weights[words]
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    scores[again] = np.minimum(scores[again], 0)
    return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score) in one linear scan.

    Keeps a stack of disjoint candidates with the sums before and after each.  A new
    positive score is joined to the nearest earlier candidate that starts lower and
    ends lower than it; what lies between becomes part of it.
    """
    stack: list[tuple[int, int, float, float]] = []
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    for at in np.flatnonzero(scores > 0):
        first, low, high = int(at), sums[at], sums[at + 1]
        kept = len(stack)
        while kept:
            kept -= 1
            if stack[kept][2] < low:
                if stack[kept][3] < high:
                    first, low = stack[kept][0], stack[kept][2]
                    del stack[kept:]
                    kept = len(stack)
                    continue
                break
        stack.append((first, int(at) + 1, low, high))
    return [(first, end, float(high - low)) for first, end, low, high in stack]


def segment_evidence(scores: np.ndarray, words: int, decay: float, size: float) -> np.ndarray:
    """How far each segment's expected number among chance words lies below one, in natural logarithms.

    By extreme-value theory, n chance words hold about size * n * exp(-decay * s)
    segments that score s or more.
    """
    return decay * np.asarray(scores, float) - np.log(size * max(words, 2))


class ToxicityModel(NamedTuple):
    """Word weights, the decay and size constants of chance segments, and the output curve."""

    weights: np.ndarray
    decay: float
    size: float
    slope: float
    offset: float

    def passages(self, text: str | None) -> tuple[list[tuple[int, int, float]], float]:
        """Significant passages (first and end byte, evidence) and their summed evidence."""
        buckets, starts, ends = word_buckets(text)
        segments = maximal_segments(word_scores(self.weights, buckets))
        evidence = segment_evidence([s for _, _, s in segments], len(buckets), self.decay, self.size)
        found = [(int(starts[a]), int(ends[b - 1]), float(e)) for (a, b, _), e in zip(segments, evidence) if e > 0]
        return found, sum(f[2] for f in found)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.asarray(evidence, float) + self.offset, -30, 30)))


def chance_decay(weights: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(root * weight)) = 1, by bisection."""
    low, high = 1e-6, 1.0
    excess = lambda x: float(share @ np.exp(np.minimum(x * weights, 600))) - 1
    while excess(high) < 0 and high < 50:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def fit_toxicity(labelled: DataFrame, prior: float = 10.0, drift: float = 0.7, examples: int = 20_000) -> ToxicityModel:
    """Learn from stored (row, text, toxic) rows, where ``row`` is a whole number of its own for each.

    Every labelled text adds to the counts of its distinct words; a few numbers for
    each bucket reach the driver.  A word's weight is the log ratio of its rates
    under the two labels, with a Dirichlet prior of ``prior`` texts at the common
    rate, less ``drift``, which makes chance segments end.  Copies and near copies
    are one text: under each label they count once, and so does each of their words.
    The size constant and the output curve are fitted on about ``examples`` texts
    drawn by hash.
    """
    rows = labelled.where("toxic IN (0, 1)").select("row", "text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros((2, 1 << BUCKET_BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic, np.unique(word_buckets(text)[0])] += 1
                texts[toxic] += 1
        used = np.flatnonzero(seen.any(0))
        yield pd.DataFrame({"bucket": np.append(used, -1), "clean": np.append(seen[0, used], texts[0]),
                            "toxic": np.append(seen[1, used], texts[1])})

    def repeat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [np.append(np.unique(word_buckets(x)[0]), -1) for x in batch.pop("text")]
            held = batch.loc[batch.index.repeat([len(w) for w in words])].assign(bucket=np.concatenate(words))
            yield held.groupby(["class_id", "toxic", "bucket"]).size().reset_index(name="texts")

    copies = staged(join_similar(rows, "row").where("n_links > 0").select(F.col("row").alias("copy"), "class_id"), "labelled-copies")
    repeated = (possible_members(rows, "row", copies, "copy").join(copies, F.col("row") == F.col("copy"))
                .select("class_id", "toxic", "text")
                .mapInPandas(repeat, "class_id bigint, toxic int, bucket bigint, texts bigint")
                .groupBy("class_id", "toxic", "bucket").agg((F.sum("texts") - 1).alias("more")).where("more > 0"))
    # All texts are counted where they lie; what copies repeat is then taken off again.
    surplus = repeated.select("bucket", *[F.when(F.col("toxic") == t, -F.col("more")).otherwise(0).alias(name)
                                          for t, name in enumerate(("clean", "toxic"))])
    counts = (rows.select("text", "toxic").mapInPandas(count, "bucket bigint, clean bigint, toxic bigint").unionByName(surplus)
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().to_pandas())
    totals = counts[counts["bucket"] < 0]
    clean_texts, toxic_texts = float(totals["clean"].sum()), float(totals["toxic"].sum())
    weights = np.full(1 << BUCKET_BITS, -drift)
    if not clean_texts or not toxic_texts:
        return ToxicityModel(weights, 1.0, 1.0, 0.0, 5.0 if toxic_texts else -5.0)
    words = counts[counts["bucket"] >= 0]
    odds = toxic_texts / clean_texts
    weights[words["bucket"]] += np.log((words["toxic"] + prior * odds / (1 + odds))
                                       / (words["clean"] + prior / (1 + odds)) / odds)
    decay = chance_decay(weights[words["bucket"]], (words["clean"] / words["clean"].sum()).to_numpy())

    part = min(1.0, examples / rows.count())
    drawn = rows.select("text", "toxic").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(part * (1 << 20)))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_buckets(x)[0] for x in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [len(w) for w in words],
                                "scores": [[s for _, _, s in maximal_segments(word_scores(weights, w))] for w in words]})

    known = drawn.mapInPandas(segments, "toxic int, words bigint, scores array<double>").toArrow().to_pandas()
    # The best segments of clean texts follow a Gumbel law, whose mean is 0.5772 above its location.
    best = [decay * max(s, default=0.0) - np.log(max(n, 2))
            for t, n, s in zip(known["toxic"], known["words"], known["scores"]) if not t]
    size = float(np.exp(np.mean(best) - 0.5772)) if best else 1.0
    evidence = [np.maximum(segment_evidence(s, n, decay, size), 0).sum() for n, s in zip(known["words"], known["scores"])]
    slope, offset = fit_curve(np.array(evidence), known["toxic"].to_numpy(float))
    return ToxicityModel(weights, decay, size, slope, offset)


def fit_curve(evidence: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Logistic curve by Newton steps with a light ridge, so that separable labels stay finite."""
    given, curve = np.stack([evidence, np.ones(len(evidence))], 1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(given @ curve, -30, 30)))
        slope = given.T @ (chance - truth) + 0.01 * curve
        bend = (given * (chance * (1 - chance))[:, None]).T @ given + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve -= step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
    return max(float(curve[0]), 0.0), float(curve[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, document: str = "doc_id", text: str = "text",
                   label: str = "toxic", folds: int = 3) -> DataFrame:
    """Score every whole text for toxicity and list its toxic passages.

    Learns from labelled texts outside the held-out fold.  Result: document,
    held_out, score (0 to 1), predicted (1 from 0.7 on), passages (first and end
    byte, evidence).  Null and empty texts have no evidence and the lowest score.
    Labels that are neither 0 nor 1 are ignored; without both labels nothing is
    learned and all texts score alike.  Repeated rows get the same answer each.
    """
    held_out = F.crc32(F.col(document).cast("string").cast("binary")) % folds == 1
    known = labels.select(F.col(document).alias("labelled"), F.col(label).alias("toxic"))
    known = known.where("toxic IN (0, 1)")
    texts = documents.where(~held_out).select(F.col(document).alias("doc"), F.col(text).alias("text"))
    # Labels grow with the corpus, so both sides are shuffled; texts without a label stay where they are.
    learn = staged(possible_members(texts, "doc", known, "labelled")
                   .join(known.hint("merge"), F.col("doc") == F.col("labelled"))
                   .select(F.monotonically_increasing_id().alias("row"), "text", "toxic"), "labelled-texts")
    model = fit_toxicity(learn)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.passages(x) for x in batch.pop("text")]
            scores = model.score([e for _, e in found])
            yield batch.assign(score=scores, predicted=(scores >= 0.7).astype(np.int32), passages=[
                [{"start": a, "end": b, "evidence": e} for a, b, e in f] for f, _ in found])

    rows = documents.select(F.col(document).alias("doc"), held_out.alias("held_out"), F.col(text).alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()
    return rows.mapInPandas(score, f"doc {doc_type}, held_out boolean, score double, predicted int, "
                                   "passages array<struct<start: bigint, end: bigint, evidence: double>>"
                            ).withColumnRenamed("doc", document)


def document_toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Toxicity of every stored document, learned from the stored labels."""
    return score_toxicity(read_table(spark, data, "documents"), read_table(spark, data, "labels"))
