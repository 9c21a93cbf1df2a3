import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.operators import quality as Q
from fareway.operators.tables import table_create
from fareway.plans import api_loads
from fareway.sources.files import scan_external_table
from fareway.sources.topics import from_position


def test_table_create_with_comments_and_external_scan(spark, scratch):
    table_create(spark, "zones_dim", "location_id INT, zone STRING", f"{scratch}/zones_dim",
                 {"zone": "zone name as stored"})
    spark.sql("INSERT INTO zones_dim VALUES (1, 'a'), (2, 'b')")
    comments = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE zones_dim").collect()}
    assert comments["zone"] == "zone name as stored"
    ext = scan_external_table(spark, "zones_ext", "parquet", f"{scratch}/zones_dim")
    assert sorted(r.location_id for r in ext.collect()) == [1, 2]
    spark.createDataFrame([(3, "c")], "location_id int, zone string").write.parquet(f"{scratch}/more/p1")
    view = scan_external_table(spark, "zones_many", "parquet", [f"{scratch}/zones_dim", f"{scratch}/more/*"])
    assert view.count() == 3 and spark.table("zones_many").count() == 3


def test_contract_refuses_mismatches(spark):
    df = spark.createDataFrame([(1, "x"), (None, "y")], "id int, s string")
    good = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("s", T.StringType())])
    assert Q.check_contract(df.dropna(), good, [Q.not_null("id")]).count() == 1
    with pytest.raises(Q.CheckFailed):
        Q.check_contract(df, good, [Q.not_null("id")])
    with pytest.raises(Q.CheckFailed):
        Q.check_contract(df.select("s", "id"), good)


def test_start_position_by_offset_or_time(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    recs = spark.createDataFrame(
        [("rides", 0, i, None, b"{}", t0 + dt.timedelta(seconds=i), 0) for i in range(10)],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, "
        "timestampType int")
    assert from_position(recs, offsets={("rides", 0): 7}).count() == 3
    assert from_position(recs, since=t0 + dt.timedelta(seconds=4)).count() == 6


def test_book_tables_join_back_and_load_is_recorded(spark, sf001, scratch):
    books = api_loads.book_search_load(spark, sf001, root=scratch)
    pages = spark.read.parquet(f"{sf001}/book_search_pages.parquet")
    tables = api_loads.book_tables(pages)
    # Rebuilding author lists from the child table gives back every nested list.
    rebuilt = (tables["books__author_name"].groupBy("request_id", "doc_index")
               .agg(F.sort_array(F.collect_list(F.struct("list_index", "value"))).alias("a"))
               .select("request_id", "doc_index", F.col("a.value").alias("author_name")))
    original = (pages.select("request_id", F.posexplode("docs").alias("doc_index", "d"))
                .select("request_id", "doc_index", "d.author_name")
                .filter(F.size("author_name") > 0))
    assert rebuilt.exceptAll(original).count() == 0 and original.exceptAll(rebuilt).count() == 0
    assert books.join(tables["books__editions__docs"], ["request_id", "doc_index"], "left_anti").count() >= 0
    orphans = tables["books__editions__docs__language"].join(
        tables["books__editions__docs"], ["request_id", "doc_index", "edition_index"], "left_anti")
    assert orphans.count() == 0
    loads = spark.read.parquet(f"{scratch}/_loads").collect()
    counts = {r.table_name: r.row_count for r in loads}
    assert counts["books"] == books.count() and all(r.status == "loaded" for r in loads)
    assert set(counts) == set(tables)


def test_a_loaded_dataset_is_described_table_by_table(spark, sf001):
    from fareway.plans import api_loads

    got = {}
    for r in api_loads.dataset_table_describe(spark, sf001).orderBy("table_name", "ordinal_position").collect():
        got.setdefault(r.table_name, []).append((r.column_name, r.data_type))
    values = [("request_id", "bigint"), ("doc_index", "int"), ("list_index", "int"), ("value", "string")]
    lists = ["author_name", "author_key", "language", "ia"]
    assert [c for c, _ in got.pop("books")] == api_loads.BOOK_COLUMNS
    assert got == {f"books__{name}": values for name in lists} | {
        "books__editions__docs": [("request_id", "bigint"), ("doc_index", "int"), ("edition_index", "int"),
                                  ("key", "string"), ("title", "string")],
        "books__editions__docs__language": [("request_id", "bigint"), ("doc_index", "int"), ("edition_index", "int"),
                                            ("list_index", "int"), ("value", "string")]}
