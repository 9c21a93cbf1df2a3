import datetime as dt
import gzip
import io
import json
import os
import urllib.error

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway import schemas
from fareway.sources import files as FS
from fareway.sources import rest
from fareway.sources.tables import YELLOW, read_table


def test_month_expansion_snaps_start_and_includes_end():
    got = FS.month_starts(dt.date(2022, 1, 15), dt.date(2022, 3, 1))
    assert got == [dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1)]


def _write_month(spark, df, folder, name, gz=False):
    pdf = df.toPandas()
    for f in df.schema.fields:
        if isinstance(f.dataType, T.IntegerType):
            pdf[f.name] = pdf[f.name].astype("Int64")
    path = os.path.join(folder, name)
    text = pdf.to_csv(index=False, date_format="%Y-%m-%d %H:%M:%S")
    if gz:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)
    return path


def test_monthly_csv_files_round_trip(spark, sf001, scratch):
    y = read_table(spark, sf001, YELLOW).drop("source_file")
    folder = scratch.removeprefix("file:")
    jan = y.filter(F.col("tpep_pickup_datetime").between("2022-01-01", "2022-01-31 23:59:59"))
    mar = y.filter(F.col("tpep_pickup_datetime").between("2022-03-01", "2022-03-31 23:59:59"))
    _write_month(spark, jan, folder, "yellow_tripdata_2022-01.csv.gz", gz=True)
    _write_month(spark, mar, folder, "yellow_tripdata_2022-03.csv.gz", gz=True)
    template = os.path.join(folder, "{service}_tripdata_{year}-{month:02d}.csv.gz")
    got = FS.scan_monthly_files(spark, template, {"yellow": schemas.YELLOW_TRIPS},
                                dt.date(2022, 1, 10), dt.date(2022, 3, 1))
    assert got.count() == jan.count() + mar.count()
    assert sorted(r.source_file for r in got.select("source_file").distinct().collect()) == [
        "yellow_tripdata_2022-01.csv.gz", "yellow_tripdata_2022-03.csv.gz"]
    back = got.drop("service_type", "source_file")
    assert back.exceptAll(jan.unionByName(mar)).count() == 0
    none = FS.scan_monthly_files(spark, template, {"yellow": schemas.YELLOW_TRIPS},
                                 dt.date(2019, 1, 1), dt.date(2019, 2, 1))
    assert none.count() == 0 and "service_type" in none.columns


def test_inferred_and_tolerant_csv(spark, scratch):
    folder = scratch.removeprefix("file:")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as f:
        # Made-up rows; the last line has an extra trailing value.
        f.write("id,amount,when,name\n1,2.5,2024-01-01 00:00:00,a\n2,3,2024-01-02 10:00:00,b\n3,4.0,,c,EXTRA\n")
    inferred = FS.scan_csv_inferred(spark, path)
    assert [f.dataType for f in inferred.schema.fields] == [
        T.IntegerType(), T.DoubleType(), T.TimestampNTZType(), T.StringType()]
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("amount", T.DoubleType()),
                           T.StructField("when", T.TimestampNTZType()), T.StructField("name", T.StringType())])
    tolerant = FS.scan_csv_tolerant(spark, path, schema)
    assert tolerant.count() == 3 and tolerant.filter("name = 'c'").first().amount == 4.0


def test_parquet_with_drifting_types(spark, scratch):
    a, b = f"{scratch}/a", f"{scratch}/b"
    spark.createDataFrame([(1, 2)], "k int, v int").write.parquet(a)
    spark.createDataFrame([(2, 2.5, "x")], "k int, v double, extra string").write.parquet(b)
    got = FS.scan_parquet_drift(spark, [a, b])
    assert sorted((r.k, r.v, r.extra) for r in got.collect()) == [(1, 2.0, None), (2, 2.5, "x")]


def test_json_records(spark, scratch):
    folder = scratch.removeprefix("file:")
    with open(os.path.join(folder, "p.json"), "w") as f:
        json.dump({"products": [{"brand": "A", "price": 1.0}, {"price": 2.0}]}, f)
    got = FS.scan_json_records(spark, os.path.join(folder, "p.json"), "products")
    assert sorted((r.price, r.brand) for r in got.collect()) == [(1.0, "A"), (2.0, None)]


def _pages(folder, n_pages, per_page):
    # Made-up API pages served from files.
    for p in range(1, 4 * n_pages + 4):
        recs = [] if p > n_pages else [{"id": (p - 1) * per_page + i} for i in range(per_page)]
        with open(os.path.join(folder, f"page_{p}.json"), "w") as f:
            json.dump({"data": recs}, f)


@pytest.mark.parametrize("n_pages", [1, 5, 13])
def test_numbered_pages_until_first_empty(spark, scratch, n_pages):
    folder = scratch.removeprefix("file:")
    _pages(folder, n_pages, 3)
    df = rest.scan_rest_pages(spark, "file://" + os.path.join(folder, "page_{page}.json"), selector="data")
    ids = sorted(r.id for r in df.select(F.get_json_object("record", "$.id").cast("int").alias("id")).collect())
    assert ids == list(range(n_pages * 3))


def test_offset_pages_until_total(spark, scratch):
    folder = scratch.removeprefix("file:")
    for off in range(0, 25, 10):
        with open(os.path.join(folder, f"o_{off}.json"), "w") as f:
            json.dump({"numFound": 25, "docs": [{"n": i} for i in range(off, min(off + 10, 25))]}, f)
    df = rest.scan_rest_offset(spark, "file://" + os.path.join(folder, "o_{offset}.json"), "docs", limit=10)
    assert df.count() == 25


def test_pages_behind_an_empty_one_do_not_count(spark, scratch):
    folder = scratch.removeprefix("file:")
    _pages(folder, 9, 2)
    with open(os.path.join(folder, "page_6.json"), "w") as f:
        json.dump({"data": []}, f)
    got = rest.scan_rest_pages(spark, "file://" + os.path.join(folder, "page_{page}.json"), selector="data").collect()
    assert sorted((r.page, r.position) for r in got) == [(p, i) for p in range(1, 6) for i in range(2)]


def test_requests_are_repeated_on_passing_errors_only(monkeypatch):
    # A made-up service that is busy twice, then answers; another that refuses.
    answers = [429, 503, b"[1]"]

    def service(request, timeout):
        answer = answers.pop(0)
        if isinstance(answer, int):
            raise urllib.error.HTTPError(request.full_url, answer, "", None, None)
        return io.BytesIO(answer)

    monkeypatch.setattr(rest.urllib.request, "urlopen", service)
    assert rest.fetch_json("http://api/1", backoff=0) == [1]
    answers[:] = [404, b"[1]"]
    with pytest.raises(urllib.error.HTTPError):
        rest.fetch_json("http://api/1", backoff=0)


def test_types_are_those_that_all_values_are_written_in(spark):
    # Made-up columns: each has one value that rules the narrower type out.
    columns = {"whole": ["1", "-20", None], "long": ["1", "3000000000", None], "number": ["1", "2.50", "-0.5"], "zeros": ["7", "007", None],
               "plus": ["1", "+1", None], "power": ["1", "1e3", None], "space": ["1", " 12", None], "blank": ["1", "", None],
               "time": ["2024-01-01 00:00:00", "2024-01-01 00:00:00.5", None], "day": ["2024-01-01", "2024-01-02", None],
               "no_time": ["2024-13-01 00:00:00", None, None], "nothing": [None, None, None]}
    strings = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    kinds = {f.name: f.dataType.simpleString() for f in FS.infer_types(strings)}
    assert kinds == {**dict.fromkeys(columns, "string"), "whole": "int", "long": "bigint", "number": "double", "time": "timestamp_ntz"}
