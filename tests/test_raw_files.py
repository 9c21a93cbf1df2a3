"""Raw trip files with changing columns, on lines made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from fareway import schemas
from fareway.plans import raw_files

PICKUP = "2022-01-02 16:33:32"


def trip_lines(spark, files):
    rows = [(i, name, n, line) for i, (name, lines) in enumerate(files, 1) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, line_number bigint, line string")


def test_files_with_different_columns_become_one_table(spark, scratch):
    lines = trip_lines(spark, [
        ("yellow_tripdata_2022-01.csv", [
            "VendorID,tpep_pickup_datetime,fare_amount,store_and_fwd_flag", f"2,{PICKUP},11.5,N", "", f'"1","{PICKUP}",,"a, ""b"""\r',
            "VendorID,tpep_pickup_datetime,fare_amount,store_and_fwd_flag", "2,yesterday,1,N", f"2,{PICKUP},3", f"2.0,{PICKUP},4,N,extra"]),
        ("green_tripdata_2022-01.csv", [" ehail_fee , VENDORID,lpep_pickup_datetime", f"0.5,7,{PICKUP}", f",1.5,{PICKUP}"])])
    got = {(r.file_id, r.line_number): r for r in raw_files.load_trip_files(lines, scratch).collect()}
    assert set(got) == {(1, 2), (1, 4), (1, 8), (2, 2)}
    quoted, green = got[1, 4], got[2, 2]
    assert (quoted.VendorID, quoted.fare_amount, quoted.store_and_fwd_flag) == (1, None, 'a, "b"')
    assert (green.VendorID, green.ehail_fee, green.fare_amount, green.service_type) == (7, 0.5, None, "green")
    assert green.pickup_datetime == dt.datetime(2022, 1, 2, 16, 33, 32)
    kept_back = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {(r.file_id, r.line_number) for r in kept_back} == {(1, 6), (1, 7), (2, 3)}


def test_contract_names_what_differs(spark):
    names = [f.name for f in schemas.YELLOW_TRIPS.fields]
    values = {n: PICKUP if "datetime" in n else "1" for n in names}
    other = values | {"fare_amount": "cheap", "VendorID": "1.5"}
    lines = trip_lines(spark, [
        ("yellow_a.csv", [",".join(names), ",".join(values.values())]),
        ("yellow_b.csv", [",".join(names[:-1] + ["Airport_Fee"]), ",".join(other.values()), "1,2"])])
    got = {(r.file_id, r.column_name): (r.declared_type, r.found_type, r.conforms) for r in raw_files.file_contracts(lines).collect()}
    assert all(v[2] for (file, _), v in got.items() if file == 1) and len(got) == 2 * len(names) + 1
    assert {c: v for (file, c), v in got.items() if file == 2 and not v[2]} == {
        "fare_amount": ("double", "string", False), "vendorid": ("int", "double", False),
        "airport_fee": (None, "int", False), "congestion_surcharge": ("double", None, False)}


def test_stored_files_load_whole(spark, sf001, scratch):
    loaded = raw_files.raw_trip_file_load(spark, sf001, scratch)
    lines = spark.read.parquet(f"{sf001}/trip_file_lines.parquet")
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    headers = lines.where("lower(line) LIKE '%vendorid%'").count()
    blank = lines.where(~F.col("line").rlike(r"\S")).count()
    assert loaded.count() + quarantined + headers + blank == lines.count() and quarantined < loaded.count() / 10
    report = raw_files.trip_file_contract_check(spark, sf001, f"{scratch}/contract")
    refused = {r.file_id for r in report.where("NOT conforms").collect()}
    accepted = {r.file_id for r in spark.read.parquet(f"{scratch}/contract/accepted").select("file_id").distinct().collect()}
    assert accepted and not accepted & refused
