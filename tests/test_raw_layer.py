"""Seed tables and live external tables, on small files that the tests write."""

import pytest
from pyspark.sql.types import StructType

from fareway.plans.raw_layer import set_up_raw_layer
from fareway.sources.files import scan_external_table, scan_seed

TRIPS = StructType().add("id", "integer").add("name", "string")


def write(spark, path, *lines, mode="append"):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode(mode).text(path)


def test_files_added_and_removed_count_at_the_next_read(spark, scratch):
    folder = f"{scratch}/trips"
    write(spark, f"{folder}/a", "id,name", "1,one", '2,""')
    read = lambda: sorted(r.id for r in scan_external_table(spark, "live_trips", "csv", folder, TRIPS).collect())
    assert read() == [1, 2]
    write(spark, f"{folder}/b", "id,name", "3,three")
    assert read() == [1, 2, 3]
    write(spark, f"{folder}/a", "id,name", mode="overwrite")
    assert read() == [3]


def test_seed_keeps_texts_apart_from_missing_values(spark, scratch):
    write(spark, f"{scratch}/zones", "id,name", "1,NA", "2,N/A", '3,""', "4,")
    got = {r.id: r.name for r in scan_seed(spark, f"{scratch}/zones", TRIPS, f"{scratch}/table").collect()}
    assert got == {1: "NA", 2: "N/A", 3: "", 4: None}
    write(spark, f"{scratch}/other", "name,id", "x,1")
    with pytest.raises(Exception):
        scan_seed(spark, f"{scratch}/other", TRIPS, f"{scratch}/table").collect()


def test_reruns_change_nothing(spark, scratch):
    write(spark, f"{scratch}/zones", "id,name", "1,", "2,x")
    write(spark, f"{scratch}/trips", "id,name", "1,", ",", "5,y", "5,y")
    for _ in range(2):
        got = set_up_raw_layer(spark, f"{scratch}/store", {"zones": (f"{scratch}/zones", TRIPS)},
                               {"trips": ("csv", f"{scratch}/trips", TRIPS)}, prefix="again_").collect()
        assert [tuple(r) for r in got] == [("zones", "seed", 2, 1), ("trips", "external", 4, 3)]
