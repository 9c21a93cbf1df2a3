"""Document retrieval: term vectors, an embedding store, and exact cosine top-k context.

Similarity is computed where the documents are: questions go to them in blocks of bounded
size, and only each task's best documents per question come back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.session import work_dir

# Maximal runs of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[^\p{L}\p{Nd}]+"

#: Stands for a missing question id.
NO_ID = -(2**63)


def tokens(text: F.Column) -> F.Column:
    """Lower-cased tokens of a text (empty array for NULL or no tokens)."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_PATTERN)
    return F.array_remove(parts, "")


def term_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, n): how often each term occurs in each text."""
    return (df.select(id_col, F.explode(tokens(F.col(text_col))).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("n")))


def embed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    dims: int = 256) -> DataFrame:
    """Encode each text as an L2-normalised hashed term-count vector of ``dims`` floats.

    A stand-in encoder that needs no model files; any encoder producing
    ``array<float>`` can take its place (for example a ``mapInPandas`` over a
    local model).
    """
    toks = docs.select(id_col, tokens(F.col(text_col)).alias("_tokens"))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dims).transform(toks)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return unit.select(id_col, vector_to_array("_unit", "float32").alias("embedding"))


class Questions:
    """One block of questions as posting lists: per term, the questions that use it and how often."""

    def __init__(self, ids: list, counts: pd.DataFrame):
        self.ids = ids
        code, terms = pd.factorize(counts["term"])
        order = np.argsort(code, kind="stable")
        self.terms = {t: i for i, t in enumerate(terms)}
        self.first = np.searchsorted(code[order], np.arange(len(terms) + 1))
        self.question = np.searchsorted(ids, counts["question"].to_numpy(np.int64)[order])
        self.count = counts["n"].to_numpy(np.int64)[order]
        self.norm2 = np.bincount(self.question, self.count**2, len(ids))

    def dot_products(self, row: np.ndarray, term: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
        """Documents by questions, from the documents' (row, term, count) triples."""
        uses = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        cell = np.repeat(row, uses) * len(self.ids) + self.question[at]
        return np.bincount(cell, np.repeat(count, uses) * self.count[at], rows * len(self.ids)).reshape(rows, -1)


class Leaders:
    """The ``k`` best documents so far of every question, ties by smaller id."""

    def __init__(self, questions: int, k: int):
        self.k, self.bar = k, np.full(questions, -1.0)
        self.question, self.document, self.similarity = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, documents: np.ndarray, similarity: np.ndarray) -> None:
        enters = similarity >= self.bar
        row, question = np.nonzero(enters)
        question = np.append(self.question, question)
        document = np.append(self.document, documents[row])
        score = np.append(self.similarity, similarity[enters])
        order = np.lexsort((document, -score, question))
        question, document, score = question[order], document[order], score[order]
        rank = np.arange(len(question)) - np.searchsorted(question, question)
        self.bar[question[rank == self.k - 1]] = score[rank == self.k - 1]
        best = rank < self.k
        self.question, self.document, self.similarity = question[best], document[best], score[best]


def best_documents(batches: Iterator[pd.DataFrame], questions: Questions, k: int,
                   cells: int = 1 << 21) -> Iterator[pd.DataFrame]:
    """Compare a task's documents with a block of questions and keep each question's ``k`` best.

    A document's terms are weighed only if it can still enter some question's list: its
    similarity is at most the share of its norm that lies on terms of the questions.
    """
    leaders = Leaders(len(questions.ids), k)
    step = max(1, cells // max(1, len(questions.ids)))
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.iloc[at:at + step]
            row, term, count, norm2 = [], [], [], np.zeros(len(part))
            for i, words in enumerate(part["words"]):
                used = Counter(words.split())
                norm2[i] = sum(n * n for n in used.values())
                known = [(questions.terms[w], used[w]) for w in used.keys() & questions.terms.keys()]
                if sum(n * n for _, n in known) * (1 + 1e-9) >= max(leaders.bar.min(), 0) ** 2 * norm2[i]:
                    row += [i] * len(known)
                    term += [t for t, _ in known]
                    count += [n for _, n in known]
            dots = questions.dot_products(*(np.array(x, np.int64) for x in (row, term, count)), len(part))
            scale = np.sqrt(norm2[:, None] * questions.norm2)
            leaders.add(part["document"].to_numpy(np.int64), np.divide(dots, scale, out=np.zeros(dots.shape), where=scale > 0))
    yield pd.DataFrame({"question": np.array(questions.ids, np.int64)[leaders.question], "document": leaders.document,
                        "similarity": leaders.similarity})


def cosine_top_k(questions: DataFrame, docs: DataFrame, k: int = 3,
                 q_id: str = "item_id", q_text: str = "text",
                 d_id: str = "doc_id", d_text: str = "text", block_terms: int = 1 << 20) -> DataFrame:
    """For each question, the ``k`` documents with the highest cosine similarity of term
    counts (0 when either vector is empty), ties by smaller document id.

    Questions are dealt into blocks of about ``block_terms`` terms, whose posting lists every task can
    hold.  Each task scores its documents against a block and passes on only its own
    ``k`` best per question, so neither documents nor (question, document) pairs are shuffled.
    Dot products and norms are whole numbers, so equal documents get exactly equal scores.

    Rows that share a question id are one question.  Questions without an id match nothing.
    Documents without an id are left out; ids are whole numbers.
    """
    spark = docs.sparkSession
    stored = f"{work_dir(spark, 'question-terms')}/terms"
    asked = questions.select(F.coalesce(F.col(q_id).cast("bigint"), F.lit(NO_ID)).alias("question"), F.col(q_text).alias("text"))
    # Every question also has an empty term, so that those without words are listed too.
    (term_counts(asked.where(F.col("question") != NO_ID), "question", "text")
     .unionByName(asked.select("question", F.lit("").alias("term"), F.lit(0).cast("bigint").alias("n")).distinct())
     .write.parquet(stored))
    terms = spark.read.parquet(stored)
    blocks = 1 + terms.count() // block_terms
    words = F.array_join(tokens(F.col(d_text)), " ")
    cores = spark.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        # A small table may be one block of one file; dealt out, its texts are split by all cores.
        docs = docs.select(d_id, d_text).repartition(cores)
    texts = docs.where(F.col(d_id).isNotNull()).select(F.col(d_id).cast("bigint").alias("document"), words.alias("words"))
    found = None
    for n in range(blocks):
        counts = terms.where(F.pmod(F.xxhash64("question"), F.lit(blocks)) == n).toPandas()
        if len(counts):
            block = Questions(sorted(counts["question"].unique().tolist()), counts)
            best = texts.mapInPandas(partial(best_documents, questions=block, k=k),
                                     "question bigint, document bigint, similarity double")
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], "question bigint, document bigint, similarity double")
    order = Window.partitionBy("question").orderBy(F.col("similarity").desc(), "document")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.nullif("question", F.lit(NO_ID)).alias(q_id), "rank", F.col("document").alias(d_id), "similarity"))
