"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept and is written out before
the next begins, so a lost executor never repeats earlier stages.  Each row is a document of its
own, whatever its id: two texts may share an id, and a row may have none.
Columns beside ``doc_id``, ``text``, ``lang`` and ``source`` are carried along under any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.jaccard_join import join_similar
from fareway.llm.language_id import UNDETERMINED, identify_languages
from fareway.llm.mixing import mix_sources
from fareway.llm.packing import pack_documents
from fareway.llm.secret_scan import scan_secrets
from fareway.llm.staging import staged
from fareway.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """The rows as ``doc`` with a number of their own, written down so that it stays."""
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "corpus-rows")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters or with two equal candidates go."""
    told = identify_languages(docs.select(F.struct("*").alias("doc"), "text", "lang"), "doc")
    return told.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of copies and near copies."""
    rows = numbered(docs)
    kept = join_similar(rows.select("row", "doc.text"), "row").where("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret overwritten by as many asterisks."""
    def overwritten(text, span):
        length = (span["end"] - span["start"]).cast("int")
        return F.overlay(text, F.repeat(F.lit("*"), length), (span["start"] + 1).cast("int"), length)

    return (scan_secrets(docs.select(F.struct("*").alias("doc"), "text"), "doc")
            .select(F.col("doc").withField("text", F.aggregate("spans", F.col("doc.text"), overwritten)).alias("doc"))
            .select("doc.*"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, which may be never."""
    rows = numbered(docs)
    taken = mix_sources(rows.select("row", "doc.source", "doc.text"), "row").where("copies > 0").select("row", "copies")
    return (rows.join(taken, "row")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("doc.*"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's words stand in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
