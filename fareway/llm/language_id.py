"""Language identification by error-correcting output codes over character n-grams.

Every language has a codeword.  One binary classifier per codeword bit tells
which side of the bit a text's n-grams speak for, and the codeword with the least
weighted loss wins.  All counts come from all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.batches import answered
from fareway.llm.words import text_bytes
from fareway.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 13
LETTER = regex.compile(r"\p{L}")

#: ASCII letters in lower case and bytes of other scripts as they are; anything else separates.
_LETTERS = np.where(np.arange(256) >= 128, np.arange(256), 32).astype(np.uint32)
_LETTERS[97:123] = np.arange(97, 123)


def gram_counts(text: str) -> np.ndarray:
    """Counts of the text's 2-, 3- and 4-byte grams in ``BUCKETS`` hash buckets."""
    data = _LETTERS[text_bytes(f" {text.lower()} ")]
    gram, hashed = data, []
    for size in (2, 3, 4):
        gram = (gram[:-1] << np.uint32(8)) | data[size - 1:]
        hashed.append((gram * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(19))
        gram = gram & np.uint32(0xFFFFFF) if size == 3 else gram
        if len(gram) < 2:
            break
    return np.bincount(np.concatenate(hashed), minlength=BUCKETS).astype(np.float64)


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language; every column splits the languages differently.

    Up to five languages use every possible split.  More use the most distant
    rows among repeated fixed draws.
    """
    if languages <= 5:
        others = range(1, languages)
        splits = [set(c) for n in range(1, languages) for c in combinations(others, n)]
        return np.array([[1 if i in s else -1 for s in splits] for i in range(languages)]).reshape(languages, len(splits))
    draw = np.random.Generator(np.random.PCG64(11))
    bits = 10 + 5 * int(np.ceil(np.log2(languages)))
    best, distance = None, -1
    for _ in range(200):
        code = draw.permuted(np.where(np.arange(languages)[:, None] % 2, 1, -1).repeat(bits, 1), axis=0)
        apart = (bits - code @ code.T) / 2 + bits * np.eye(languages)
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray
    evidence: np.ndarray
    scale: np.ndarray
    weight: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether two codewords fit about equally."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        grams = gram_counts(text)
        margin = grams @ self.evidence / grams.sum() / self.scale
        loss = np.logaddexp(0, -4 * margin * self.code) @ self.weight
        share = np.exp(-(loss - loss.min()))
        best = int(loss.argmin())
        score = float(share[best] / share.sum())
        return self.languages[best], score, score < 0.5


def fit_languages(texts: DataFrame) -> LanguageModel:
    """Learn from (lang, text) rows.

    Each task adds up its texts' grams by language.  What reaches the driver is
    one count per language and bucket.  A bit's classifier is the log ratio of the
    two sides' gram shares, every language counting alike; bits whose sides lie
    further apart weigh more.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams = gram_counts(text)
                sums[lang] = sums[lang] + grams if lang in sums else grams
        for lang, grams in sums.items():
            used = np.flatnonzero(grams)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": grams[used]})

    known = texts.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = (known.select("lang", "text").mapInPandas(count, "lang string, bucket bigint, n double")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    share = np.full((len(languages), BUCKETS), 0.5)
    share[[languages.index(x) for x in counts["lang"]], counts["bucket"]] += counts["n"]
    share /= share.sum(1, keepdims=True) if len(share) else 1
    code = codewords(len(languages))
    sides = [np.log(share[code[:, b] > 0].mean(0) / share[code[:, b] < 0].mean(0)) for b in range(code.shape[1])]
    evidence = np.array(sides).reshape(-1, BUCKETS).T
    expected = np.abs(share @ evidence)
    scale = expected.mean(0) if len(languages) else np.ones(0)
    weight = scale / scale.mean() if len(scale) else scale
    return LanguageModel(languages, code, evidence, scale, weight)


def training_fold(document: str, folds: int = 5) -> Column:
    """True for the documents that are held out: one in ``folds``, by checksum of the id."""
    return F.crc32(F.col(document).cast("string").cast("binary")) % folds == 0


def identify_languages(documents: DataFrame, document: str = "doc_id", text: str = "text",
                       lang: str = "lang", folds: int = 5) -> DataFrame:
    """Predict the language of every whole text.

    Learns from texts with a known language outside the held-out fold.  Result:
    document, held_out, lang_pred, score (0 to 1), ambiguous (two codewords fit
    about equally, or there was nothing to decode).  Null texts and texts without
    a letter are ``und`` with score 0, as is everything if nothing could be learned.
    Repeated rows get the same answer each.  ``document`` may be a column of any type, such as
    a struct of the whole row.
    """
    held_out = training_fold(document, folds)
    learn = documents.where(~held_out).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    model = fit_languages(learn)

    def predict(texts: list) -> dict[str, list]:
        return dict(zip(("lang_pred", "score", "ambiguous"), zip(*map(model.predict, texts)))) if texts else {
            "lang_pred": [], "score": [], "ambiguous": []}

    rows = documents.select(F.col(document).alias("doc"), held_out.alias("held_out"), F.col(text).alias("text"))
    return (answered(rows, ["text"], predict, "lang_pred string, score double, ambiguous boolean")
            .withColumnRenamed("doc", document))


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predicted language of every stored document."""
    return identify_languages(read_table(spark, data, "documents"))
