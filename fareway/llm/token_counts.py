"""Tokens per text under a SentencePiece vocabulary, without encoding most words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fareway.sources.tables import read_table

#: How the vocabulary writes a space.
SPACE = "▁"

#: Spaces with the run of letters, or of other characters, that follows them.
PRE_TOKEN = regex.compile(r" *(?:\p{L}+|[^\p{L} ]+)| +")


def merged_tokens(model: SentencePieceProcessor, word: str) -> int:
    """Tokens of one pre-token, by the model's own merges.

    The model puts a space before whatever it encodes.  That is the pre-token's first space if
    it has one; otherwise, and for a lone space, a character of the other kind stands before it.
    """
    if word.startswith(" ") and word != " ":
        return len(model.encode(word[1:]))
    before = "." if word[0].isalpha() else "a"
    return len(model.encode(before + word)) - len(model.encode(before))


def whole_tokens(model: SentencePieceProcessor) -> list[str]:
    """The pre-tokens that encode as exactly one token, each tried once.

    Also proves that texts may be cut into pre-tokens: the model must leave characters as they
    are, and every vocabulary string must lie within one pre-token, since merging
    only ever builds vocabulary strings.
    """
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    words = [model.id_to_piece(i).replace(SPACE, " ") for i in range(model.vocab_size()) if not any(s(i) for s in special)]
    if model.normalize(" ﬁ  A ") != f"{SPACE * 2}ﬁ{SPACE * 2}A{SPACE}" or not all(map(PRE_TOKEN.fullmatch, words)):
        raise ValueError("texts cannot be cut into words under this vocabulary")
    return [word for word in words if merged_tokens(model, word) == 1]


class TokenCosts(dict):
    """Tokens of each word that follows a space.

    A word's whole tokens are looked up and the model merges only its other parts.  Up to
    ``room`` words and as many parts are remembered.
    """

    def __init__(self, model: SentencePieceProcessor, whole: list[str], room: int = 1 << 19):
        super().__init__()
        self.room, known = room, frozenset(whole)
        self.part = lru_cache(room)(lambda part: 1 if part in known else merged_tokens(model, part))

    def __missing__(self, word: str) -> int:
        cost = sum(map(self.part, PRE_TOKEN.findall(" " + word)))
        if len(word) <= 32:
            if len(self) >= self.room:
                self.clear()
            self[word] = cost
        return cost

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:
            return sum(map(self.part, PRE_TOKEN.findall(" " + text)))
        return sum(map(self.__getitem__, words))


def count_batches(batches: Iterator[pd.DataFrame], vocabulary: bytes, whole: list[str]) -> Iterator[pd.DataFrame]:
    costs = TokenCosts(SentencePieceProcessor(model_proto=vocabulary), whole)
    for batch in batches:
        yield batch[["doc", "bytes"]].assign(tokens=[costs.count(x) for x in batch["text"]])


def count_tokens(documents: DataFrame, vocabulary: str, document: str = "doc_id", text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Count the tokens of every text as the SentencePiece model in file ``vocabulary`` encodes it.

    The model's whole tokens are found once, up front; tasks count words among them by
    lookup and let the model merge only the rest.  The file is read where the job
    is started and handed to the tasks, so executors need no copy of it.

    Result: document, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens), one
    row per input row.  No begin or end tokens are counted, and strings that look like
    special tokens are ordinary text.  Null and empty texts have none.  Other columns are
    ignored.  Raises ValueError for a model whose tokens span words.
    """
    content = Path(vocabulary).read_bytes()
    whole = whole_tokens(SentencePieceProcessor(model_proto=content))
    texts = documents.select(F.col(document).alias("doc"), F.col(text).alias("text"),
                             F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("bytes"))
    schema = texts.select("doc", "bytes", F.lit(0).cast("bigint").alias("tokens")).schema
    return (texts.mapInPandas(partial(count_batches, vocabulary=content, whole=whole), schema)
            .select(F.col("doc").alias(document), F.col("bytes").alias("n_bytes"), F.col("tokens").alias("n_tokens"),
                    (F.col("tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Token counts of all stored documents under the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, data, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
