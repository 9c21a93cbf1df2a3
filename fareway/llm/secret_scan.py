"""Secrets in whole texts: fixed patterns, and a small character network for the rest.

The patterns find the usual forms.  Every other run of characters that could be a
key is judged by a convolutional network that sees the run and the text around
it.  The network is trained on the findings of the patterns.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.batches import answered
from fareway.llm.staging import staged
from fareway.sources.tables import read_table

#: Pattern, least length, and the group whose length counts, in the order that ties are listed.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 8, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 16, 0),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 32, 0),
}
LEARNED = "learned"
#: Any long run of key characters may be a key, long plain words included.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
BEFORE, WIDTH = 24, 72

FOUND = "array<struct<kind: string, start: bigint, end: bigint>>"

#: Classes of characters: other, space, punctuation by code, digits, upper and lower case by letter.
_CODES = np.zeros(128, np.int64)
_CODES[32:127] = np.arange(1, 96)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Findings of the fixed patterns by start, then in the order of ``KINDS``."""
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, least, group)) in enumerate(KINDS.items())
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def windows_over(text: str, start: int, end: int) -> list[str]:
    """Overlapping windows over a whole run and the text around it; any 48 characters stand together in one."""
    stop = max(end + BEFORE, start + WIDTH - BEFORE)
    return [" " * -min(0, at) + text[max(0, at):min(at + WIDTH, stop)] for at in range(start - BEFORE, end - BEFORE, BEFORE)]


def candidates(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int, list[str], bool]]:
    """Every possible key with the windows that show it; true where a pattern found it.

    What the patterns found is blanked out first, so that a key joined to it is a run
    of its own and is not judged by its neighbour.
    """
    parts, at = [], 0
    for _, start, end in found:
        parts += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    rest = "".join([*parts, text[at:]])
    known = [(start + m.start(), start + m.end()) for _, start, end in found for m in CANDIDATE.finditer(text[start:end])]
    return ([(*run, windows_over(text, *run), True) for run in known]
            + [(*m.span(), windows_over(rest, *m.span()), False) for m in CANDIDATE.finditer(rest)])


def encoded(windows: list[str]) -> np.ndarray:
    """Character codes of the windows, one row each."""
    points = [np.frombuffer(w.ljust(WIDTH)[:WIDTH].encode("ascii", "replace"), np.uint8) for w in windows]
    return _CODES[np.array(points, np.int64).reshape(-1, WIDTH)]


class KeyNetwork(NamedTuple):
    """Embedding, one convolution with maximum pooling, a logistic output and its threshold."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    threshold: float

    SPAN = 5

    def hidden(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = self.embed[codes]
        windows = np.concatenate([seen[:, k:WIDTH - self.SPAN + 1 + k] for k in range(self.SPAN)], axis=2)
        activity = windows @ self.filters + self.bias
        return windows, activity.argmax(1), np.maximum(activity.max(1), 0)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return self.hidden(codes)[2] @ self.output[:-1] + self.output[-1]

    def secret(self, keys: list[list[str]]) -> np.ndarray:
        """Which keys are secrets, each by the highest score among its windows."""
        if not keys:
            return np.zeros(0, bool)
        shown = [w for windows in keys for w in windows]
        scores = np.concatenate([self.logits(encoded(shown[at:at + 4096])) for at in range(0, len(shown), 4096)])
        return np.maximum.reduceat(scores, np.cumsum([0, *map(len, keys[:-1])])) >= self.threshold


def shuffled(n: int, seed: int) -> tuple[np.random.Generator, np.ndarray, np.ndarray]:
    """A generator, the order that it gives ``n`` examples, and which places in it are held back: every fifth."""
    draw = np.random.Generator(np.random.PCG64(seed))
    return draw, draw.permutation(n), np.arange(n) % 5 == 0


def fit_network(windows: list[str], secret: np.ndarray, start: KeyNetwork | None = None, channels: int = 24,
                rounds: int = 30, rate: float = 0.01, seed: int = 5) -> KeyNetwork | None:
    """Train on labelled windows, from the weights of ``start`` if given; held-back ones are left out.

    None if either label has under ten examples.
    """
    if min(secret.sum(), (~secret).sum()) < 10:
        return None
    draw, order, held = shuffled(len(windows), seed)
    codes, truth = encoded(windows)[order], secret[order].astype(float)
    single = np.float32
    net = KeyNetwork(draw.normal(0, 0.3, (96, 8)).astype(single),
                     draw.normal(0, 0.2, (KeyNetwork.SPAN * 8, channels)).astype(single),
                     np.zeros(channels, single), np.zeros(channels + 1, single), 0.0)
    if start:
        net = KeyNetwork(*(w.copy() for w in start[:4]), 0.0)
    weights = [net.embed, net.filters, net.bias, net.output]
    means, squares, steps = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    balance = np.where(truth > 0, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    learn = np.flatnonzero(~held)
    places = np.arange(channels * KeyNetwork.SPAN).reshape(channels, -1)
    for _ in range(rounds):
        for batch in np.array_split(draw.permutation(learn), max(1, len(learn) // 64)):
            part, rows = codes[batch], np.arange(len(batch))[:, None]
            seen, at, hidden = net.hidden(part)
            odds = hidden @ net.output[:-1] + net.output[-1]
            error = (1 / (1 + np.exp(-odds)) - truth[batch]) * balance[batch] / len(batch)
            back = error[:, None] * net.output[:-1] * (hidden > 0)
            peak = seen[rows, at]
            characters = part[rows[:, :, None], at[:, :, None] + np.arange(KeyNetwork.SPAN)]
            cells = characters * places.size + places
            pull = np.bincount(cells.ravel(), np.repeat(back, KeyNetwork.SPAN), len(net.embed) * places.size)
            embed = pull.reshape(len(net.embed), -1) @ net.filters.T.reshape(places.size, -1)
            slopes = [embed, np.einsum("nc,ncf->fc", back, peak), back.sum(0), np.append(hidden.T @ error, error.sum())]
            steps += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                w -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.99**steps)) + 1e-8)
    return net


def clear_labels(windows: np.ndarray, secret: np.ndarray) -> np.ndarray:
    """Which examples to learn from: all but unfound keys that a network from the other half takes for secrets."""
    half, keep = np.arange(len(windows)) % 2 == 0, np.ones(len(windows), bool)
    for part in (half, ~half):
        judge = fit_network(list(windows[~part]), secret[~part], rounds=10)
        if judge:
            keep[part] = secret[part] | (judge.logits(encoded(list(windows[part]))) < 0)
    return keep


def in_shares(keys: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Deal keys by hash into shares of about ``size``; returns them and the number of shares, 0 with too few keys.

    Keys of a rare label go into several shares, so that each has an eighth of ``size`` of them, or all.
    """
    n = dict(keys.groupBy("secret").count().collect())
    if min(n.get(True, 0), n.get(False, 0)) < 10:
        return keys, 0
    shares = -(-sum(n.values()) // size)
    copies = {real: min(shares, -(-shares * size // (8 * n[real]))) for real in n}
    turn = F.explode(F.sequence(F.lit(0), F.when(F.col("secret"), copies[True]).otherwise(copies[False]) - 1))
    return (keys.select("*", turn.alias("turn"))
            .select("window", "secret", F.pmod(F.xxhash64("window") + F.col("turn"), F.lit(shares)).alias("share")), shares)


def learn_keys(keys: DataFrame, recall: float, size: int, passes: int = 4) -> KeyNetwork | None:
    """A network trained on all of ``keys`` (window, secret), a share of them in each task.

    The first share gives the weights to start from.  Then, in each pass, every share
    trains on from the same weights and the results are averaged.  The threshold finds at
    least the share ``recall`` of all held-back secrets; where all other strings score lower,
    it lies midway between the two.  None if either label has under ten examples.
    """
    dealt, shares = in_shares(keys, size)
    if not shares:
        return None

    def examples(share: pa.Table) -> tuple[list[str], np.ndarray]:
        return share["window"].to_pylist(), np.array(share["secret"].to_pylist(), bool)

    def cleared(share: pa.Table) -> pa.Table:
        # Each is shown once more without what stands before it, so that a bare key is known by its own form.
        shown, secret = examples(share.sort_by([("secret", "descending"), ("place", "ascending"), ("window", "ascending")]))
        shown, bare = np.array(shown, object), np.array([" " * BEFORE + w[BEFORE:] for w in shown], object)
        clear = clear_labels(bare, secret)
        windows = [*shown[clear], *bare[clear]]
        return pa.table({"share": pa.array([share["share"][0].as_py()] * len(windows), pa.int64()), "turn": pa.array(range(len(windows)), pa.int64()),
                         "window": windows, "secret": np.tile(secret[clear], 2)})

    clear = staged(dealt.withColumn("place", F.xxhash64("window")).groupBy("share")
                   .applyInArrow(cleared, "share bigint, turn bigint, window string, secret boolean"), "clear-keys")

    def trained(part: DataFrame, start: KeyNetwork | None, **how) -> KeyNetwork | None:
        def train(share: pa.Table) -> pa.Table:
            net = fit_network(*examples(share.sort_by("turn")), start, **how)
            flat = np.concatenate([w.ravel() for w in net[:4]]) if net else np.zeros(0)
            return pa.table({"place": pa.array(range(len(flat)), pa.int32()), "weight": flat.astype(float)})

        # Decimals add up to the same sum in any order.
        means = (part.groupBy("share").applyInArrow(train, "place int, weight double")
                 .groupBy("place").agg(F.avg(F.col("weight").cast("decimal(24,14)")).cast("double").alias("weight")))
        flat = np.array([r["weight"] for r in means.orderBy("place").collect()], np.float32)
        if not len(flat):
            return start
        channels = (len(flat) - 96 * 8 - 1) // (KeyNetwork.SPAN * 8 + 2)
        embed, filters, bias, output = np.split(flat, np.cumsum([96 * 8, KeyNetwork.SPAN * 8 * channels, channels]))
        return KeyNetwork(embed.reshape(96, 8), filters.reshape(-1, channels), bias, output, 0.0)

    network = trained(clear.where("share = 0"), None)
    for _ in range(passes if shares > 1 else 0):
        network = trained(clear, network, rounds=1, rate=0.003)
    if not network:
        return None

    def held_scores(share: pa.Table) -> pa.Table:
        windows, secret = examples(share.sort_by("turn"))
        _, order, held = shuffled(len(windows), 5)
        kept = order[held]
        return pa.table({"score": network.logits(encoded([windows[i] for i in kept])).astype(float), "secret": secret[kept]})

    # Scores are rounded, so that their distinct values stay few.
    scores = clear.groupBy("share").applyInArrow(held_scores, "score double, secret boolean").withColumn("score", F.round("score", 4))
    real, other = scores.agg(F.percentile(F.when(F.col("secret"), F.col("score")), F.lit(1 - recall)),
                             F.max(F.when(~F.col("secret"), F.col("score")))).first()
    if real is None:
        return network
    return network._replace(threshold=real if other is None else (real + min(real, other)) / 2)


def scan_secrets(documents: DataFrame, document: str = "doc_id", text: str = "text",
                 recall: float = 0.98, share: int = 8000) -> DataFrame:
    """Spans of secrets in every whole text.

    A first pass finds the possible keys of each text, a second one judges them; only
    the keys are stored between the two.  The network learns from all different keys, about ``share`` of
    them in a task, then judges every key that no pattern covers.  Real secrets among the unfound ones are
    set aside before training.

    Result: document, spans (kind, start, end in characters, end exclusive, by start;
    kind ``learned`` for the network's).  Every row is answered; null and empty texts
    have no spans.  Repeated rows get the same answer each.  With under ten examples of
    found or of other keys nothing is learned, and only pattern spans are reported.
    ``document`` may be a column of any type, such as a struct of the whole row.
    """
    def possible(texts: list) -> dict[str, list]:
        runs = [candidates(x or "", pattern_spans(x or "")) for x in texts]
        return {"keys": [[{"window": windows[0], "secret": secret} for _, _, windows, secret in run] for run in runs]}

    texts = documents.select(F.col(text).alias("text"))
    keys = staged(answered(texts, ["text"], possible, "keys array<struct<window: string, secret: boolean>>")
                  .select(F.inline("keys")).distinct(), "secret-keys")
    network = learn_keys(keys, recall, share)

    def judge(texts: list) -> dict[str, list]:
        spans = []
        for x in texts:
            found = pattern_spans(x or "")
            open_keys = [c for c in candidates(x or "", found) if not c[3]]
            secret = network.secret([c[2] for c in open_keys]) if network else np.zeros(len(open_keys), bool)
            learned = [(LEARNED, c[0], c[1]) for c, s in zip(open_keys, secret) if s]
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in sorted([*found, *learned], key=lambda s: s[1])])
        return {"spans": spans}

    rows = documents.select(F.col(document).alias("doc"), F.col(text).alias("text"))
    return answered(rows, ["text"], judge, f"spans {FOUND}").withColumnRenamed("doc", document)


def span_text(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data: str) -> DataFrame:
    """Secrets of every stored document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = scan_secrets(read_table(spark, data, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != LEARNED)
    return found.select("doc_id", *[(F.size(kinds) - n).cast("bigint").alias(f"n_{k}") for k, n in zip(KINDS, counts)],
                        F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
