"""Loads and reports over captured web-API pages: book search results, the legacy
trip API, a product catalog and player profiles.

Each page capture is one row with a nested list of records.  Loads flatten
those lists into relational tables with Spark (explode, struct flattening) and
replace the stored tables on every run; reports aggregate the flattened rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions import scalar as S
from fareway.operators import loads as L
from fareway.operators import quality as Q
from fareway.operators import relational as R
from fareway.operators.normalize import (add_row_ids, normalize_child_tables, normalize_names, record_loads,
                                         write_tables_tracked)
from fareway.session import work_dir
from fareway.sources.files import scan_json_records
from fareway.sources.rest import scan_rest_pages
from fareway.sources.tables import BOOK_PAGES, PLAYERS, PRODUCTS, TRIP_API_PAGES, read_table

# Names of the language codes shown in catalog statistics.
LANGUAGE_NAMES = {"eng": "English", "ger": "German", "fre": "French", "spa": "Spanish",
                  "ita": "Italian", "chi": "Chinese", "por": "Portuguese", "rus": "Russian",
                  "kor": "Korean", "pol": "Polish"}


# ------------------------------------------------------------- book search

BOOK_COLUMNS = ["request_id", "doc_index", "key", "title", "first_publish_year", "edition_count",
                "editions__num_found", "editions__start"]


def book_tables(pages: DataFrame) -> dict[str, DataFrame]:
    """Parent table ``books`` (one row per search result) and a child table per nested list."""
    return normalize_child_tables(pages, "docs", ["request_id"], "books",
                                  {"books": "doc_index", "books__editions__docs": "edition_index"})


def book_search_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Normalize every book-search page into ``books`` and its child tables, replace them,
    and record the load (id, status, per-table row counts).  Returns ``books``."""
    base = root or work_dir(spark, "book_search_load")
    tables = book_tables(read_table(spark, data_dir, BOOK_PAGES))
    store = {name: L.VersionedTable(spark, f"{base}/{name}") for name in tables}
    write_tables_tracked(tables, store, uuid.uuid4().hex, f"{base}/_loads")
    return store["books"].read().select(*BOOK_COLUMNS)


def describe_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of every stored table under ``root``, in order; load records are left out."""
    fs, folder = L._fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    rows = [(name, place, column.name, column.dataType.simpleString())
            for name in sorted(names) if not name.startswith("_")
            for place, column in enumerate(L.VersionedTable(spark, f"{root}/{name}").read().schema, 1)]
    return spark.createDataFrame(rows, "table_name string, ordinal_position int, column_name string, data_type string")


def dataset_table_describe(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the book-search pages and describe the tables that the load wrote."""
    base = root or work_dir(spark, "dataset_table_describe")
    book_search_load(spark, data_dir, base)
    return describe_dataset(spark, base)


BOOK_SEARCH_LOAD_SQL = """
SELECT p.request_id, CAST(d.pos - 1 AS INTEGER) AS doc_index, d.doc.key AS key, d.doc.title AS title,
       d.doc.first_publish_year AS first_publish_year, d.doc.edition_count AS edition_count,
       d.doc.editions.numFound AS editions__num_found, d.doc.editions.start AS editions__start
FROM book_search_pages p,
     LATERAL (SELECT unnest(generate_series(1, len(p.docs))) AS pos, unnest(p.docs) AS doc) d
"""


def distinct_books(pages: DataFrame) -> DataFrame:
    """One row per work key with one occurrence's fields (they agree across pages).

    ``any_value`` combines inside each task, so a book repeated on many pages
    is shipped once per task, not once per page.
    """
    docs = pages.select(F.explode("docs").alias("d")).select("d.*")
    return docs.groupBy("key").agg(
        F.any_value(F.struct("first_publish_year", "author_name", "language")).alias("b")
    ).select("key", "b.first_publish_year", "b.author_name", "b.language")


def book_top_authors(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` authors (names exactly as stored) with the most distinct books."""
    books = distinct_books(read_table(spark, data_dir, BOOK_PAGES))
    per_author = (books.select("key", F.explode("author_name").alias("author"))
                  .groupBy("author").agg(F.count_distinct("key").alias("book_count")))
    return R.top_k(per_author, [F.col("book_count").desc(), F.col("author").asc()], k)


BOOK_TOP_AUTHORS_SQL = """
WITH docs AS (SELECT unnest(docs) AS d FROM book_search_pages),
books AS (SELECT d.key AS key, any_value(d.author_name) AS author_name FROM docs GROUP BY 1),
a AS (SELECT unnest(author_name) AS author, key FROM books),
c AS (SELECT author, count(DISTINCT key) AS book_count FROM a GROUP BY 1)
SELECT author, book_count,
       CAST(row_number() OVER (ORDER BY book_count DESC, author COLLATE "C") AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 15
"""


def book_catalog_stats(spark: SparkSession, data_dir: str, first_year: int = 1997,
                       last_year: int = 2025, top_languages: int = 10) -> DataFrame:
    """Books per first-publication year, the most common languages (with names), and totals,
    all over distinct work keys.  Columns: kind, label, count."""
    books = distinct_books(read_table(spark, data_dir, BOOK_PAGES))
    years = (books.filter(F.col("first_publish_year").between(first_year, last_year))
             .groupBy("first_publish_year").agg(F.count(F.lit(1)).alias("count"))
             .select(F.lit("year").alias("kind"), F.col("first_publish_year").cast("string").alias("label"),
                     "count"))
    langs = (books.select("key", F.explode("language").alias("code"))
             .groupBy("code").agg(F.count_distinct("key").alias("count")))
    top = R.top_k(langs, [F.col("count").desc(), F.col("code").asc()], top_languages, None).select(
        F.lit("language").alias("kind"), S.decode("code", LANGUAGE_NAMES, F.col("code")).alias("label"),
        "count")
    n_authors = books.select(F.explode("author_name").alias("a")).agg(F.count_distinct("a")).scalar()
    n_langs = books.select(F.explode("language").alias("c")).agg(F.count_distinct("c")).scalar()
    total_rows = books.agg(F.count(F.lit(1)).alias("b")).select(F.inline(F.array(
        F.struct(F.lit("total").alias("kind"), F.lit("books").alias("label"), F.col("b").alias("count")),
        F.struct(F.lit("total").alias("kind"), F.lit("authors").alias("label"), n_authors.alias("count")),
        F.struct(F.lit("total").alias("kind"), F.lit("languages").alias("label"), n_langs.alias("count")))))
    return years.unionByName(top).unionByName(total_rows)


# ---------------------------------------------------------------- trip API

TRIP_API_COLUMNS = ["page", "vendor_name", "trip_pickup_date_time", "trip_dropoff_date_time",
                    "passenger_count", "trip_distance", "payment_type", "fare_amt", "tip_amt", "total_amt"]


def trip_api_records(pages: DataFrame) -> DataFrame:
    """One row per record of every page, fields as given, with the page number."""
    return pages.select("page", F.explode("records").alias("r")).select("page", "r.*")


def flatten_trip_api(pages: DataFrame) -> DataFrame:
    """Records with snake_case names (failing on a collision) and typed pickup/dropoff times."""
    flat = normalize_names(trip_api_records(pages))
    return flat.withColumns({c: S.parse_wall_clock(c) for c in flat.columns if c.endswith("date_time")})


def trip_api_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flatten the page-numbered trip API into one row per record and replace the stored table."""
    base = root or work_dir(spark, "trip_api_load")
    table = L.VersionedTable(spark, f"{base}/trips")
    table.replace(flatten_trip_api(read_table(spark, data_dir, TRIP_API_PAGES)))
    return table.read().select(*TRIP_API_COLUMNS)


TRIP_API_LOAD_SQL = """
WITH r AS (SELECT page, unnest(records) AS r FROM trip_api_pages)
SELECT page, r.vendor_name AS vendor_name,
       strptime(r.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_pickup_date_time,
       strptime(r.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S') AS trip_dropoff_date_time,
       r.Passenger_Count AS passenger_count, r.Trip_Distance AS trip_distance,
       r.Payment_Type AS payment_type, r.Fare_Amt AS fare_amt, r.Tip_Amt AS tip_amt, r.Total_Amt AS total_amt
FROM r
"""


TRIP_API_RECORD = ("vendor_name string, Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Passenger_Count bigint, "
                   "Trip_Distance double, Start_Lon double, Start_Lat double, Rate_Code string, store_and_forward string, "
                   "End_Lon double, End_Lat double, Payment_Type string, Fare_Amt double, surcharge double, mta_tax double, "
                   "Tip_Amt double, Tolls_Amt double, Total_Amt double")


def ingest_trip_api(spark: SparkSession, url: str, root: str) -> DataFrame:
    """Fetch the page-numbered trip API (``{page}`` in ``url``) and replace the stored table of its records.

    Every row tells its page, its place there, its load (``load_id``) and itself (``row_id``).  Each
    load is recorded with its status and row count.  If a request fails for good, the load is
    recorded as failed and the table stays as it was.
    """
    load = uuid.uuid4().hex
    table, log = L.VersionedTable(spark, f"{root}/trips"), f"{root}/_loads"
    try:
        records = scan_rest_pages(spark, url)
    except Exception:
        record_loads(spark, [(load, "trips", None, "failed")], log)
        raise
    place = records.select(F.col("page").alias("page_number"), F.col("position").alias("record_index"),
                           F.from_json("record", TRIP_API_RECORD).alias("r")).select("page_number", "record_index", "r.*")
    rows = add_row_ids(normalize_names(place).withColumn("load_id", F.lit(load)), ["load_id", "page_number", "record_index"])
    write_tables_tracked({"trips": rows}, {"trips": table}, load, log)
    return table.read()


def trip_api_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment type's (case kept) count and percentage of all API trip records."""
    recs = trip_api_records(read_table(spark, data_dir, TRIP_API_PAGES))
    return R.agg_share(recs.select(F.col("Payment_Type").alias("payment_type")), "payment_type")


TRIP_API_PAYMENT_SHARE_SQL = """
WITH r AS (SELECT unnest(records) AS r FROM trip_api_pages),
c AS (SELECT r.Payment_Type AS payment_type, count(*) AS trips FROM r GROUP BY 1)
SELECT payment_type, trips, round(100.0 * trips / (SELECT sum(trips) FROM c), 2) AS share_pct FROM c
"""


def trip_api_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, record count and total tips of the API trip records."""
    recs = trip_api_records(read_table(spark, data_dir, TRIP_API_PAGES))
    return recs.agg(F.min(S.parse_wall_clock("Trip_Pickup_DateTime")).alias("first_pickup"),
                    F.max(S.parse_wall_clock("Trip_Dropoff_DateTime")).alias("last_dropoff"),
                    F.count(F.lit(1)).alias("records"), F.sum("Tip_Amt").alias("total_tips"))


TRIP_API_SUMMARY_SQL = """
WITH r AS (SELECT unnest(records) AS r FROM trip_api_pages)
SELECT min(strptime(r.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S')) AS first_pickup,
       max(strptime(r.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S')) AS last_dropoff,
       count(*) AS records, sum(r.Tip_Amt) AS total_tips
FROM r
"""


def append_with_schema_evolution(df: DataFrame, root: str) -> DataFrame:
    """Append a load whose records may bring new fields, widening the stored schema.

    Each load is stored as its own schema version folder (``schema_v<n>``) when
    its columns differ from the newest one; reads union every version by name,
    filling fields absent from older loads with NULL.  Returns the widened table.
    """
    spark = df.sparkSession
    versions = sorted(_schema_versions(spark, root))
    same = None
    for n in reversed(versions):
        cur = spark.read.parquet(f"{root}/schema_v{n}")
        if cur.dtypes == df.dtypes:
            same = n
        break
    target = same if same is not None else ((versions[-1] + 1) if versions else 1)
    df.write.mode("append").parquet(f"{root}/schema_v{target}")
    return read_evolved(spark, root)


def _schema_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = L._fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("schema_v") and name[8:].isdigit():
            out.append(int(name[8:]))
    return out


def read_evolved(spark: SparkSession, root: str) -> DataFrame:
    """All loads under ``root`` with the widened schema (newer fields NULL on older rows).

    A column whose type differs between loads is text if it is text in any of them; numbers widen.
    """
    parts = [spark.read.parquet(f"{root}/schema_v{n}").withColumn("_schema_version", F.lit(n))
             for n in sorted(_schema_versions(spark, root))]
    texts = {name for part in parts for name, kind in part.dtypes if kind == "string"}
    out = None
    for part in parts:
        part = part.select(*[F.col(c).cast("string").alias(c) if c in texts else F.col(c) for c in part.columns])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


# --------------------------------------------------------- products, players

PRODUCT_DOCUMENT = ("products array<struct<product_id: bigint, title: string, description: string, category: string, "
                    "brand: string, price: double, discount_percentage: double, rating: double, stock: int, "
                    "tags: array<string>>>")


def load_product_documents(spark: SparkSession, path: str) -> DataFrame:
    """One typed row per product of the JSON documents at ``path``, one document a line.

    Text that a product lacks is 'N/A'; other missing values are NULL.
    """
    products = scan_json_records(spark, path, "products", T.StructType.fromDDL(PRODUCT_DOCUMENT), whole_files=False)
    return products.select(*[F.coalesce(c, F.lit("N/A")).alias(c) if kind == "string" else c for c, kind in products.dtypes])


def brand_average_prices(spark: SparkSession, data_dir: str,
                         fields: tuple[str, ...] = ("brand", "price")) -> DataFrame:
    """Average price per brand as given (missing brand 'N/A'), rounded to 2, highest first."""
    products = R.project_with_default(read_table(spark, data_dir, PRODUCTS), list(fields))
    return (products.groupBy("brand").agg(F.round(F.avg("price"), 2).alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand")))


BRAND_AVERAGE_PRICES_SQL = """
SELECT coalesce(brand, 'N/A') AS brand, round(avg(price), 2) AS avg_price
FROM product_feed GROUP BY 1 ORDER BY avg_price DESC NULLS LAST
"""


def player_name_checks() -> list[Q.Check]:
    return [Q.not_null("name"), Q.unique("name"), Q.not_null("player_count"),
            Q.positive("player_count"), Q.row_count_at_least(2)]


def player_name_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Players per display name as stored (NULL names form one row), fully replaced each
    run, with the declared checks recorded beside the table."""
    base = root or work_dir(spark, "player_name_counts")
    counts = (read_table(spark, data_dir, PLAYERS).groupBy("name")
              .agg(F.count(F.lit(1)).alias("player_count")))
    table = L.VersionedTable(spark, f"{base}/player_stats")
    table.replace(counts)
    result = table.read()
    Q.check_suite(result, player_name_checks()).write.mode("overwrite").parquet(f"{base}/player_stats_checks")
    return result


PLAYER_NAME_COUNTS_SQL = "SELECT name, count(*) AS player_count FROM player_profiles GROUP BY 1"


BOOK_CATALOG_STATS_SQL = """
WITH docs AS (SELECT unnest(docs) AS d FROM book_search_pages),
books AS (SELECT d.key AS key, any_value(d.first_publish_year) AS y, any_value(d.author_name) AS authors,
                 any_value(d.language) AS langs FROM docs GROUP BY 1),
l AS (SELECT code, count(DISTINCT key) AS n FROM (SELECT key, unnest(langs) AS code FROM books) GROUP BY 1),
tl AS (SELECT code, n FROM l ORDER BY n DESC, code COLLATE "C" LIMIT 10)
SELECT 'year' AS kind, CAST(y AS VARCHAR) AS label, count(*) AS count FROM books
WHERE y BETWEEN 1997 AND 2025 GROUP BY y
UNION ALL
SELECT 'language', CASE code WHEN 'eng' THEN 'English' WHEN 'ger' THEN 'German' WHEN 'fre' THEN 'French'
  WHEN 'spa' THEN 'Spanish' WHEN 'ita' THEN 'Italian' WHEN 'chi' THEN 'Chinese' WHEN 'por' THEN 'Portuguese'
  WHEN 'rus' THEN 'Russian' WHEN 'kor' THEN 'Korean' WHEN 'pol' THEN 'Polish' ELSE code END, n FROM tl
UNION ALL SELECT 'total', 'books', count(*) FROM books
UNION ALL SELECT 'total', 'authors', count(DISTINCT a) FROM (SELECT unnest(authors) AS a FROM books)
UNION ALL SELECT 'total', 'languages', count(DISTINCT c) FROM (SELECT unnest(langs) AS c FROM books)
"""
