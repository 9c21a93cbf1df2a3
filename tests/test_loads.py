import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareway.operators import loads as L
from fareway.operators.normalize import write_tables_tracked

SCHEMA = "k string, v int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_only_merge_keeps_batch_repeats_and_is_rerunnable(spark, scratch):
    target = f"{scratch}/t"
    spark.createDataFrame([("A", 0)], SCHEMA).write.parquet(target)
    batch = spark.createDataFrame([("A", 1), ("B", 2), ("B", 2)], SCHEMA)
    for _ in range(2):
        L.load_merge_insert(batch, target, "k")
        assert _rows(spark.read.parquet(target)) == [("A", 0), ("B", 2), ("B", 2)]


def test_upsert_updates_inserts_and_rejects_repeated_keys(spark, scratch):
    t = L.VersionedTable(spark, f"{scratch}/u")
    t.replace(spark.createDataFrame([("A", 1), ("B", 2)], SCHEMA))
    L.load_merge_upsert(spark.createDataFrame([("B", 20), ("C", 30)], SCHEMA), t, ["k"])
    assert _rows(t.read()) == [("A", 1), ("B", 20), ("C", 30)]
    with pytest.raises(L.DuplicateKeys):
        L.load_merge_upsert(spark.createDataFrame([("A", 5), ("A", 6)], SCHEMA), t, ["k"])
    assert _rows(t.read()) == [("A", 1), ("B", 20), ("C", 30)]


def test_failed_rewrite_leaves_live_version(spark, scratch):
    t = L.VersionedTable(spark, f"{scratch}/f")
    t.replace(spark.createDataFrame([("A", 1)], SCHEMA))
    bad = spark.createDataFrame([("B", 0)], SCHEMA).select("k", (F.lit(1) / F.col("v")).cast("int").alias("v"))
    with pytest.raises(Exception):
        t.replace(bad)  # division by zero fails the write (ANSI mode)
    assert _rows(t.read()) == [("A", 1)]
    t.replace(spark.createDataFrame([("C", 3)], SCHEMA))
    assert _rows(t.read()) == [("C", 3)]


def test_delete_insert_replaces_every_row_of_a_key(spark, scratch):
    t = L.VersionedTable(spark, f"{scratch}/d")
    t.replace(spark.createDataFrame([("f1", 1), ("f1", 1), ("f2", 2)], SCHEMA))
    L.load_delete_insert(spark.createDataFrame([("f1", 9)], SCHEMA), t, "k")
    assert _rows(t.read()) == [("f1", 9), ("f2", 2)]


def test_incremental_loads_only_newer_records(spark, scratch):
    path = f"{scratch}/c"
    full = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c2"), (4, "d")], "n int, s string")
    L.load_incremental(full.filter("n <= 3 AND s != 'c2'"), path, "n", full_refresh=True)
    L.load_incremental(full, path, "n")
    L.load_incremental(full, path, "n")
    assert _rows(spark.read.parquet(path)) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_history_snapshot_opens_and_closes_versions(spark, scratch):
    h = L.VersionedTable(spark, f"{scratch}/h")
    s1 = spark.createDataFrame([(1, "x", None), (2, "y", "p"), (3, "z", "q")], "id int, a string, b string")
    s2 = spark.createDataFrame([(1, "x", None), (2, "y", "CHANGED")], "id int, a string, b string")
    L.load_snapshot_scd2(s1, h, "id", ["a", "b"], "2024-01-01 00:00:00")
    L.load_snapshot_scd2(s2, h, "id", ["a", "b"], "2024-02-01 00:00:00")
    L.load_snapshot_scd2(s2, h, "id", ["a", "b"], "2024-03-01 00:00:00")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    got = {(r.id, r.valid_from): r.valid_to for r in h.read().collect()}
    assert got == {(1, t1): None, (2, t1): t2, (2, t2): None, (3, t1): t2}


def test_monthly_backfill_in_batches_equals_all_at_once(spark, sf001, scratch):
    from fareway.plans import elt
    a, b = f"{scratch}/a", f"{scratch}/b"
    elt.monthly_backfill(spark, sf001, a, f"{scratch}/sa")
    elt.monthly_backfill(spark, sf001, b, f"{scratch}/sb", files_per_batch=5)
    elt.monthly_backfill(spark, sf001, b, f"{scratch}/sb", files_per_batch=7)
    ra, rb = spark.read.parquet(a), spark.read.parquet(b)
    assert ra.count() == rb.count() and ra.exceptAll(rb).count() == 0


def test_day_partitioned_interval_replace_rewrites_only_its_days(spark, scratch):
    d = dt.datetime
    schema = "ts timestamp_ntz, v int"
    t = L.DayPartitionedTable(spark, f"{scratch}/days")
    base = spark.createDataFrame([(d(2022, 1, 5, 1), 1), (d(2022, 2, 5), 2), (d(2022, 3, 1), 3)], schema)
    L.load_time_interval_by_day(base, t, "ts", "2022-01-01 00:00:00", "2022-04-01 00:00:00")
    batch = spark.createDataFrame([(d(2022, 2, 7), 20), (d(2022, 4, 1), 99)], schema)
    for _ in range(2):
        L.load_time_interval_by_day(batch, t, "ts", "2022-02-01 00:00:00", "2022-03-01 00:00:00")
        assert _rows(t.read()) == [(d(2022, 1, 5, 1), 1), (d(2022, 2, 7), 20), (d(2022, 3, 1), 3)]
    L.load_time_interval_by_day(spark.createDataFrame([], schema), t, "ts",
                                "2022-02-01 00:00:00", "2022-03-01 00:00:00")
    assert _rows(t.read()) == [(d(2022, 1, 5, 1), 1), (d(2022, 3, 1), 3)]
    L.load_time_interval_by_day(spark.createDataFrame([(d(2022, 1, 5, 3), 7)], schema), t, "ts",
                                "2022-01-05 02:00:00", "2022-01-05 04:00:00")
    assert _rows(t.read()) == [(d(2022, 1, 5, 1), 1), (d(2022, 1, 5, 3), 7), (d(2022, 3, 1), 3)]
    assert _rows(t.read(days=[dt.date(2022, 3, 1)])) == [(d(2022, 3, 1), 3)]


def test_incremental_load_continues_after_an_empty_first_load(spark, scratch):
    rows = spark.createDataFrame([(1, 10), (2, 20)], "id int, at int")
    L.load_incremental(rows.limit(0), f"{scratch}/cursor", "at")
    L.load_incremental(rows, f"{scratch}/cursor", "at")
    L.load_incremental(rows, f"{scratch}/cursor", "at")
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/cursor").collect()) == [1, 2]


def test_a_failed_table_is_logged_before_its_error_is_raised(spark, scratch):
    good = spark.createDataFrame([("A", 0), ("B", 1)], SCHEMA)
    bad = good.select("k", (F.lit(1) / F.col("v")).cast("int").alias("v"))
    tables = {"good": good, "bad": bad}
    store = {name: L.VersionedTable(spark, f"{scratch}/{name}") for name in tables}
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_tables_tracked(tables, store, "load-1", f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log").select("table_name", "row_count", "status")
    assert {tuple(r) for r in log.collect()} == {("good", 2, "loaded"), ("bad", None, "failed")}


def test_a_failed_afternoon_keeps_the_morning(spark, scratch, monkeypatch):
    d, schema = dt.datetime, "ts timestamp_ntz, v int"
    day = spark.createDataFrame([(d(2022, 1, 5, 9), 1), (d(2022, 1, 5, 15), 2)], schema)
    morning, afternoon = ("2022-01-05 00:00:00", "2022-01-05 12:00:00"), ("2022-01-05 12:00:00", "2022-01-06 00:00:00")
    table = L.DayPartitionedTable(spark, f"{scratch}/halves")
    L.load_time_interval_by_day(day, table, "ts", *morning)
    whole = L.DayPartitionedTable.replace_days

    def fails_midway(self, rows, days):
        # The day is replaced by half of its rows before the commit breaks off.
        whole(self, rows.where("v = 2"), days)
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(L.DayPartitionedTable, "replace_days", fails_midway)
        with pytest.raises(OSError):
            L.load_time_interval_by_day(day, table, "ts", *afternoon)
    assert _rows(table.read()) == [(d(2022, 1, 5, 15), 2)]
    L.load_time_interval_by_day(day, table, "ts", *afternoon)
    assert _rows(table.read()) == [(d(2022, 1, 5, 9), 1), (d(2022, 1, 5, 15), 2)]
    L.load_time_interval_by_day(day.where("v = 2"), table, "ts", "2022-01-06 00:00:00", "2022-01-07 00:00:00")
    assert _rows(table.read()) == [(d(2022, 1, 5, 9), 1), (d(2022, 1, 5, 15), 2)]


def test_insert_without_new_keys_leaves_the_target_untouched(spark, scratch):
    batch = spark.createDataFrame([("0a", 1), ("0a", 2), ("0b", 3)], "k string, v int")
    files = lambda: sorted(r[0] for r in spark.read.format("binaryFile").load(f"{scratch}/t/*.parquet").select("path").collect())
    L.load_merge_insert(batch, f"{scratch}/t", "k", packed=F.unhex)
    before = files()
    L.load_merge_insert(batch, f"{scratch}/t", "k", packed=F.unhex)
    assert files() == before
    L.load_merge_insert(batch.union(spark.createDataFrame([("0c", 4), ("0c", 4)], batch.schema)), f"{scratch}/t", "k", packed=F.unhex)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect())) == [("0a", 1), ("0a", 2), ("0b", 3), ("0c", 4), ("0c", 4)]
