"""Context-tree weighting over bytes: how well a corpus predicts each of its texts.

Every byte is eight binary decisions.  Each context, from none to the last
``DEPTH`` bytes, keeps its own Krichevsky-Trofimov estimate of each decision, and the
tree weighs all depths by how well they coded the training texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.staging import staged
from fareway.llm.words import LOWER, span_hashes, spans, text_bytes
from fareway.sources.tables import read_table

DEPTH = 5
#: Word keys are negative and gram keys are not; the end of a text is a word of its own.
END = -1
_WORD = np.uint64(1 << 63)
_SLICE = 1 << 21


def gram_keys(text: str | None) -> np.ndarray:
    """Each byte of the lower-cased text and its end (a zero byte), with the bytes before it.

    The nearest context byte stands highest, so sorted keys follow the context tree.
    """
    data = np.concatenate([np.zeros(DEPTH, np.int64), LOWER[text_bytes(text)], [0]])
    size = len(data) - DEPTH
    keys = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back:DEPTH - back + size] << (8 * (DEPTH + 1 - back))
    return keys


def word_keys(text: str | None) -> np.ndarray:
    """One negative key per word of the lower-cased text, then the end."""
    data = LOWER[text_bytes(text)]
    return np.append((span_hashes(data, *spans(data)) | _WORD).view(np.int64), END)


def distinct_counts(texts: Iterable[str | None], counted: Iterable[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all texts, and how often each occurs in the counted ones.

    Works through slices of bounded size, whatever the number and length of texts.
    """
    merged, waiting, size = [], [], 0

    def merge() -> None:
        for chosen in (True, False):
            parts = [k for k, c in waiting if c == chosen]
            if parts:
                keys, n = np.unique(np.concatenate(parts), return_counts=True)
                merged.append((keys, n if chosen else np.zeros(len(keys), np.int64)))
        waiting.clear()

    for text, chosen in zip(texts, counted):
        waiting += [(gram_keys(text), chosen), (word_keys(text), chosen)]
        size += len(waiting[-2][0])
        if size > _SLICE:
            merge()
            size = 0
    merge()
    keys, at = np.unique(np.concatenate([k for k, _ in merged]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in merged]), len(keys)).astype(np.int64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive x, by Stirling's series at x + 8."""
    shift = sum(np.log(x + k) for k in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def decisions(keys: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Node and bit of the eight decisions of each key at one depth, one row per decision.

    A node is a context of ``depth`` bytes with the bits of the byte decided so far.
    """
    context = (keys >> (8 * (DEPTH - depth + 1))) << 8
    byte = keys & 255
    nodes = np.stack([context | (1 << k) | (byte >> (8 - k)) for k in range(8)])
    return nodes, np.stack([(byte >> (7 - k)) & 1 for k in range(8)])


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


class ContextTree:
    """Counts and weights of all nodes from ``top`` to ``DEPTH`` bytes of context."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, top: int = 0):
        self.top = top
        self.levels: dict[int, tuple[np.ndarray, ...]] = {}
        keys, n = keys[n > 0], n[n > 0]
        for depth in range(DEPTH, top - 1, -1):
            nodes, bits = decisions(keys, depth)
            ids, at = np.unique(nodes, return_inverse=True)
            at = at.ravel()
            times = np.tile(n, 8)
            ones = np.bincount(at, times * bits.ravel(), len(ids))
            zeros = np.bincount(at, times, len(ids)) - ones
            alone = estimate(zeros, ones)
            if depth == DEPTH:
                whole, stop = alone, np.ones(len(ids))
            else:
                below, _, _, _, deeper = self.levels[depth + 1]
                parent = ((below >> 16) << 8) | (below & 255)
                split = np.bincount(np.searchsorted(ids, parent), deeper, len(ids))
                whole = np.logaddexp(alone, split) + np.log(0.5)
                stop = np.exp(alone + np.log(0.5) - whole)
            self.levels[depth] = (ids, zeros, ones, stop, whole)

    def chances(self, keys: np.ndarray) -> np.ndarray:
        """Probability of each decision of each key, eight rows; not a number where no context was seen.

        A context that training never saw leaves the decision to the shorter one.
        """
        chance = np.full((8, len(keys)), np.nan)
        for depth in range(DEPTH, self.top - 1, -1):
            ids, zeros, ones, stop, _ = self.levels[depth]
            if not len(ids):
                continue
            nodes, bits = decisions(keys, depth)
            at = np.minimum(np.searchsorted(ids, nodes), len(ids) - 1)
            own = (np.where(bits, ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1)
            mixed = np.where(np.isnan(chance), own, stop[at] * own + (1 - stop[at]) * chance)
            chance = np.where(ids[at] == nodes, mixed, chance)
        return chance


def gram_scores(grams: DataFrame, rows: int = 1 << 18) -> DataFrame:
    """log10 probability of each gram's last byte: (key, value) from counts (key, n).

    Trees below the contexts of two bytes are built in parallel, in bins of about ``rows`` grams.
    Their totals, at most 65,536 rows, give the weights of the shorter contexts.
    """
    nearest = F.xxhash64(F.shiftright("key", 8 * (DEPTH - 1)))
    by_context = grams.withColumn("bin", F.pmod(nearest, F.lit(1 + grams.count() // rows))).groupBy("bin")

    def summary(part: pd.DataFrame) -> pd.DataFrame:
        ids, zeros, ones, _, whole = ContextTree(part["key"].to_numpy(), part["n"].to_numpy(), 2).levels[2]
        node, at = np.unique(((ids >> 16) << 8) | (ids & 255), return_inverse=True)
        return pd.DataFrame({"node": node, **{name: np.bincount(at, values, len(node))
                                              for name, values in (("zeros", zeros), ("ones", ones), ("whole", whole))}})

    sums = (by_context.applyInPandas(summary, "node bigint, zeros double, ones double, whole double")
            .groupBy("node").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("whole").alias("whole"))
            .toPandas().set_index("node").reindex(range(1 << 16), fill_value=0.0))
    short = []
    zeros, ones, below = (sums[c].to_numpy() for c in ("zeros", "ones", "whole"))
    for _ in range(2):
        alone = estimate(zeros, ones)
        both = np.logaddexp(alone, below)
        short.append((zeros, ones, np.exp(alone - both)))
        # One byte of context less: the nodes of all nearest bytes are added up.
        zeros, ones, below = (x.reshape(-1, 256).sum(0) for x in (zeros, ones, both + np.log(0.5)))

    def score(part: pd.DataFrame) -> pd.DataFrame:
        keys = part["key"].to_numpy()
        chance = ContextTree(keys, part["n"].to_numpy(), 2).chances(keys)
        for depth, (zeros, ones, stop) in zip((1, 0), short):
            nodes, bits = decisions(keys, depth)
            times = zeros[nodes] + ones[nodes]
            own = (np.where(bits, ones[nodes], zeros[nodes]) + 0.5) / (times + 1)
            mixed = np.where(np.isnan(chance), own, stop[nodes] * own + (1 - stop[nodes]) * chance)
            chance = np.where((times > 0) | (depth == 0), mixed, chance)
        return pd.DataFrame({"key": keys, "value": np.log10(chance).sum(0)})

    return by_context.applyInPandas(score, "key bigint, value double")


class Lookup:
    """Values by key, looked up for whole arrays at once; 0 for an unknown key.

    Keys are spread over a table four times their number.  Those whose place is
    taken go to a smaller table of the same kind.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, factor: int = 0x9E3779B97F4A7C15):
        bits = max(4, int(len(keys)).bit_length() + 2)
        self.factor, self.shift = np.uint64(factor), np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, np.iinfo(np.int64).max), np.zeros(1 << bits)
        place = self._place(keys)
        self.keys[place], self.values[place] = keys, values
        left = self.keys[place] != keys
        self.rest = Lookup(keys[left], values[left], factor * 0xD6E8FEB86659FD93 % 2**64 | 1) if left.any() else None

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * self.factor) >> self.shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        place = self._place(keys)
        found = self.values[place]
        other = np.flatnonzero(self.keys[place] != keys)
        if len(other):
            found[other] = self.rest[keys[other]] if self.rest else 0.0
        return found


def score_texts(documents: DataFrame, document: str = "doc_id", text: str = "text", folds: int = 10,
                block_words: int = 2_500_000) -> DataFrame:
    """Score every whole text by the corpus without the held-out fold.

    Counts of all bytes in context and of all words come from all training texts and
    stay distributed.  Texts are dealt into blocks of about ``block_words`` words; each
    block asks for the distinct words and contexts it holds and is scored with the
    answers, so no task ever needs the whole model.

    Result: document, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under smoothed word
    frequencies), score (log10 probability under the context tree), bits_per_byte.
    Letters A-Z are lower-cased first.  A null text is scored like an empty one, whose
    only event is its end.  Repeated rows each count and get the same scores.
    """
    held_out = F.crc32(F.col(document).cast("string").cast("binary")) % folds == 0
    texts = documents.select(F.col(document).alias("doc"), held_out.alias("held_out"), F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys, n = distinct_counts(batch["text"], ~batch["held_out"])
                yield pd.DataFrame({"key": keys, "n": n})

    counts = staged(texts.select("held_out", "text").mapInPandas(count, "key bigint, n bigint")
                    .groupBy("key").agg(F.sum("n").alias("n")), "model-counts")
    seen = counts.where("key < 0 AND n > 0")
    tokens, distinct = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = seen.select("key", F.col("n").cast("double").alias("value"))
    values = staged(gram_scores(counts.where("key >= 0")).unionByName(words), "model-values")

    blocks = 1 + tokens // block_words
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc"), F.lit(blocks)))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        keys, _ = distinct_counts(rows["text"], [False] * len(rows))
        return pd.DataFrame({"block": rows["block"].iloc[0], "key": keys})

    total = np.log10(tokens + 0.1 * (distinct + 1))

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        value = Lookup(answers["key"].to_numpy(), answers["value"].to_numpy())
        found = []
        for text in rows["text"]:
            n, grams = value[word_keys(text)], value[gram_keys(text)]
            model = grams.sum()
            found.append((len(n), int((n > 0).sum()), tokens, np.log10(n + 0.1).sum() - len(n) * total,
                          model, -model / np.log10(2) / len(grams)))
        columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
        return pd.concat([rows[["doc", "held_out"]].reset_index(drop=True), pd.DataFrame(found, columns=columns)], axis=1)

    asked = dealt.groupBy("block").applyInPandas(ask, "block bigint, key bigint")
    answers = asked.join(values, "key")
    doc_type = texts.schema["doc"].dataType.simpleString()
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInPandas(score, f"doc {doc_type}, held_out boolean, n_tokens bigint, n_known bigint, "
                                  "train_tokens bigint, base_score double, score double, bits_per_byte double")
            .withColumnRenamed("doc", document))


def document_scores(spark: SparkSession, data: str) -> DataFrame:
    """Language-model scores of every stored document."""
    return score_texts(read_table(spark, data, "documents"))
