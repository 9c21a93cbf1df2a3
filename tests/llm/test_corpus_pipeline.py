"""The corpus pipeline, stage by stage, on made-up documents."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline

WORDS = {
    "en": "the house stands near a river and we walk there with our friends every morning before work".split(),
    "de": "das haus steht nahe am fluss und wir gehen dort jeden morgen mit unseren freunden vor der arbeit".split(),
}
# A made-up credential.
KEY = "password = Zx81kQp04Lm7"


@pytest.fixture(scope="module")
def docs(spark):
    draw = np.random.default_rng(8)
    rows = [(i, " ".join(draw.choice(WORDS[lang], 60)), lang, "ab"[i % 2], "s", 1)
            for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, rows[3][1], "de", "b", "s", 1), (101, f"{rows[4][1]} {KEY} and {' '.join(draw.choice(WORDS['en'], 40))}", None, "a", None, 2),
             (102, None, "en", "a", "s", 1), (103, "12 34 56", None, None, "s", 1), (None, rows[5][1], "de", "a", "s", 1)]
    # Two more texts under ids that are taken or missing, and a very long one.
    rows += [(7, " ".join(draw.choice(WORDS["en"], 60)), "en", "a", "s", 1), (None, " ".join(draw.choice(WORDS["de"], 60)), "de", "b", "s", 1),
             (104, " ".join(draw.choice(WORDS["en"], 30000)), "en", "b", "s", 1)]
    # The last two columns carry names that the stages use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, spans string, copies int")


def ids(frame):
    return sorted(-1 if r.doc_id is None else r.doc_id for r in frame.select("doc_id").collect())


def test_each_stage_changes_only_what_it_decides(spark, docs):
    told = pipeline.known_language(spark, docs, "").cache()
    assert ids(told) == sorted([-1, -1, *range(80), 7, 100, 101, 104]) and told.columns == docs.columns
    single = pipeline.one_of_each(spark, told, "").cache()
    assert ids(single) == sorted([-1, *range(80), 7, 101, 104]) and single.where("doc_id = 7").select("text").distinct().count() == 2
    masked = pipeline.without_secrets(spark, single, "").cache()
    before, after = ({(r.doc_id, r.text[:20]): r for r in f.collect()} for f in (single, masked))
    assert masked.columns == docs.columns and before.keys() == after.keys()
    changed = [k for k in before if before[k] != after[k]]
    assert [k[0] for k in changed] == [101] and after[changed[0]].text == before[changed[0]].text.replace(KEY, "*" * len(KEY))
    mixed = pipeline.mixed(spark, masked, "")
    times = Counter((r.doc_id, r.text[:20]) for r in mixed.collect())
    assert mixed.columns == docs.columns and set(times) <= set(after) and max(times.values()) <= 3
    sequences = pipeline.packed(spark, mixed, "").collect()
    assert {r.doc_id for r in sequences} == {doc for doc, _ in times}


def test_stages_answer_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
