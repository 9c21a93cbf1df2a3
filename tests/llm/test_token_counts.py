"""Token counts against the tokenizer library itself."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fareway.llm.token_counts import TokenCosts, count_tokens, merged_tokens, whole_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
PARTS = ["a", "the", " the", "The.", " ", "  ", "▁", "\n", "\t", "é", "中", "ﬁ", "²", "　", "😀", "\u0000", "12", "<s>", "<0x41>", "#", "//"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=VOCABULARY)


def test_counts_equal_those_of_the_library(model):
    draw = np.random.default_rng(5)
    texts = ["".join(draw.choice(PARTS, n)) for n in draw.integers(0, 12, 5000)]
    costs = TokenCosts(model, whole_tokens(model), room=50)
    assert [costs.count(x) for x in texts] == [len(ids) for ids in model.encode(texts)]
    assert len(costs) <= 50


def test_whole_tokens_are_single_and_common_words_are_among_them(model):
    whole = whole_tokens(model)
    assert {" the", " and", ",", "ing"} <= set(whole) and all(merged_tokens(model, w) == 1 for w in whole[::50])


def test_every_row_is_answered(spark, model):
    long = "Some words, and 12 more. " * 20000
    texts = [None, "", " ", "two words", "two words", long, "x" * 50000]
    rows = spark.createDataFrame([(i if i else None, t, -1) for i, t in enumerate(texts)], "doc_id bigint, text string, tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(rows, VOCABULARY).collect()}
    expected = {i if i else None: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}
    assert got == {i: (size, n, n > 4096) for i, (size, n) in expected.items()}
    assert count_tokens(rows.limit(0), VOCABULARY).count() == 0
