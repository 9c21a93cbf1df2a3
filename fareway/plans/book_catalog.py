"""A catalog of books kept up to date by successive loads of search pages."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators import loads as L
from fareway.operators.normalize import add_row_ids, identify_rows, normalize_child_tables, write_tables_tracked
from fareway.session import work_dir
from fareway.sources.tables import BOOK_PAGES, read_table

#: What places a row below its book, outermost first.
PLACE = ["book_id", "doc_index", "edition_index", "list_index"]
VERSION = ["fetched_at", "request_id", "position"]


def newest_books(pages: DataFrame) -> DataFrame:
    """The newest version of every book on the pages: key, version (when, page, place) and the book as found."""
    found = pages.select("fetched_at", "request_id", F.posexplode("docs").alias("position", "doc")).where("doc.key IS NOT NULL")
    version = F.struct(*VERSION)
    return (found.groupBy(F.col("doc.key").alias("key")).agg(F.max(version).alias("version"), F.max_by("doc", version).alias("doc")))


def merge_books(spark: SparkSession, pages: DataFrame, root: str) -> None:
    """Bring the pages' books into the catalog under ``root``, each in its newest version.

    Table ``books`` has a row per book, and every nested list is a child table.  Each row has a row id, its
    parent's, and the id of the load that brought it; rows of replaced versions go.  Books are written last:
    if a load fails, the next one finds the same books to bring and replaces what was left behind.
    """
    load = uuid.uuid4().hex
    books = L.VersionedTable(spark, f"{root}/books")
    incoming = newest_books(pages)
    if books.exists():
        held = books.read().select(F.col("key").alias("held"), F.struct(*VERSION).alias("held_version"), F.col("book_id").alias("replaced"))
        incoming = (incoming.join(held, F.col("key") == F.col("held"), "left")
                    .where("held IS NULL OR version > held_version"))
    else:
        incoming = incoming.withColumn("replaced", F.lit(None).cast("string"))
    staged = f"{work_dir(spark, 'incoming-books')}/table"
    add_row_ids(incoming.select("key", "version.*", "replaced", F.array("doc").alias("docs")), ["key", *VERSION], "book_id").write.parquet(staged)
    brought = spark.read.parquet(staged)

    tables = identify_rows(normalize_child_tables(brought, "docs", ["book_id", *VERSION], "books",
                                                  {"books": "doc_index", "books__editions__docs": "edition_index"}), "books", PLACE, load)
    gone = brought.select(F.explode(F.array("book_id", "replaced")).alias("gone")).where("gone IS NOT NULL")
    store, merged = {}, {}
    for name in sorted(tables, reverse=True):
        rows = tables[name] if name == "books" else tables[name].drop(*VERSION)
        store[name] = L.VersionedTable(spark, f"{root}/{name}")
        if store[name].exists():
            rows = store[name].read().join(gone, F.col("book_id") == F.col("gone"), "left_anti").unionByName(rows)
        merged[name] = rows
    write_tables_tracked(merged, store, load, f"{root}/_loads")


def book_catalog_sync(spark: SparkSession, data_dir: str, loads: int = 2, root: str | None = None) -> DataFrame:
    """Bring all search pages into one catalog, in several loads, and count each book's child rows."""
    base = root or work_dir(spark, "book_catalog")
    pages = read_table(spark, data_dir, BOOK_PAGES)
    for n in range(loads):
        merge_books(spark, pages.where(F.pmod("request_id", F.lit(loads)) == n), base)
    children = {"author_rows": "author_name", "language_rows": "language", "edition_rows": "editions__docs",
                "edition_language_rows": "editions__docs__language"}
    counts = [L.VersionedTable(spark, f"{base}/books__{table}").read().select(F.col("book_id").alias("of_book"), F.lit(name).alias("child"))
              for name, table in children.items()]
    per_book = (reduce(DataFrame.unionByName, counts).groupBy("of_book")
                .agg(*[F.count_if(F.col("child") == name).alias(name) for name in children]))
    return (L.VersionedTable(spark, f"{base}/books").read().join(per_book, F.col("book_id") == F.col("of_book"), "left")
            .select("key", "request_id", "title", "first_publish_year", "edition_count",
                    *[F.coalesce(name, F.lit(0)).alias(name) for name in children]))


BOOK_CATALOG_SQL = """
WITH d AS (SELECT request_id, fetched_at, unnest(docs) AS doc, generate_subscripts(docs, 1) AS place FROM book_search_pages),
n AS (SELECT * FROM d WHERE doc.key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY doc.key ORDER BY fetched_at DESC, request_id DESC, place DESC) = 1)
SELECT doc.key AS key, request_id, doc.title AS title, doc.first_publish_year AS first_publish_year,
       doc.edition_count AS edition_count, coalesce(len(doc.author_name), 0) AS author_rows,
       coalesce(len(doc.language), 0) AS language_rows, coalesce(len(doc.editions.docs), 0) AS edition_rows,
       coalesce(list_sum(list_transform(doc.editions.docs, lambda e: coalesce(len(e.language), 0))), 0) AS edition_language_rows
FROM n
"""
