import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway import schemas
from fareway.functions import json as J
from fareway.functions import scalar as S


def test_base_code_labels(spark):
    df = spark.createDataFrame([("B02884",), ("B00009",), ("B00010",), ("B05000",), (" b00021 ",),
                                (None,), ("Bxyz",)], "code string")
    got = {r.code: r.label for r in df.select("code", S.base_code_label("code").alias("label")).collect()}
    assert got == {"B02884": "s/b44", "B00009": "a/009", "B00010": "e/00a", "B05000": "e/1388",
                   " b00021 ": "s/015", None: None, "Bxyz": None}


@pytest.mark.parametrize("name,expected", [
    ("Trip_Pickup_DateTime", "trip_pickup_date_time"), ("PULocationID", "pu_location_id"),
    ("Tip_Amt", "tip_amt"), ("vendor_name", "vendor_name"), ("RatecodeID", "ratecode_id"),
    ("numFound", "num_found"), ("Start_Lon", "start_lon"),
])
def test_snake_case(name, expected):
    assert S.snake_case(name) == expected


def test_plain_text_forms_and_row_hash(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2022, 1, 2, 3, 4, 5), 12.5, 10.0, 1e7, None)],
        "v int, t timestamp_ntz, a double, b double, c double, n double")
    r = df.select(S.plain_text("t", T.TimestampNTZType()).alias("t"),
                  S.plain_text("a", T.DoubleType()).alias("a"), S.plain_text("b", T.DoubleType()).alias("b"),
                  S.plain_text("c", T.DoubleType()).alias("c"),
                  S.row_hash([("v", T.IntegerType()), ("n", T.DoubleType()), ("a", T.DoubleType())]).alias("h")
                  ).first()
    assert (r.t, r.a, r.b, r.c) == ("2022-01-02 03:04:05", "12.5", "10", "10000000")
    assert r.h == hashlib.md5(b"112.5").hexdigest()


def test_row_hash_has_no_separator(spark):
    # Without a separator, zones (1, 23) and (12, 3) hash alike; the surrogate key keeps them apart.
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    h = df.select(S.row_hash([("a", T.IntegerType()), ("b", T.IntegerType())]).alias("h"),
                  S.surrogate_key("a", "b").alias("k")).collect()
    assert h[0].h == h[1].h and h[0].k != h[1].k


def test_decode_payment_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (5,), (None,)], "p int")
    got = [r.d for r in df.select(S.decode("p", {1: "Credit card", 2: "Cash", 3: "No charge"},
                                           "Unknown").alias("d")).collect()]
    assert got == ["Credit card", "Cash", "Unknown", "Unknown"]


def test_durations_are_exact_and_signed(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 0, 0, 0, 900000), dt.datetime(2023, 1, 1, 0, 0, 2, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(S.duration("a", "b").alias("s"), S.duration("b", "a", "minutes").alias("m")).first()
    assert r.s == pytest.approx(1.2)
    assert r.m == pytest.approx(-1.2 / 60)


def test_epoch_conversions_ignore_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 11, 1, 2, 55, 2),)], "t timestamp_ntz")
        r = df.select(S.wall_clock_epoch_millis("t").alias("ms"),
                      S.instant_from_utc_text(F.lit("2024-11-01 02:55:02")).alias("i")).first()
        assert r.ms == 1730429702000
        ms_back = df.select(F.unix_millis(S.instant_from_utc_text(F.lit("2024-11-01 02:55:02")))).first()[0]
        assert ms_back == 1730429702000
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_message_decoding(spark):
    msgs = spark.createDataFrame([
        ('{"PULocationID": 186, "DOLocationID": 79, "trip_distance": 1.72, "total_amount": 17.31, '
         '"tpep_pickup_datetime": 1730429702000}',),
        ('{"PULocationID": "186", "DOLocationID": 79}',),   # a number sent as a string
        ('{"PULocationID": 1, "DOLocat',),                  # truncated, made up for the test
        ("[1, 2]",),
    ], "v string")
    out = msgs.select(J.is_json_object(F.col("v")).alias("ok"),
                      J.decode_json(F.col("v"), schemas.RIDE_EVENT).alias("e")).collect()
    assert [r.ok for r in out] == [True, True, False, False]
    first = out[0].e
    assert (first.PULocationID, first.DOLocationID, first.trip_distance, first.total_amount,
            first.tpep_pickup_datetime) == (186, 79, 1.72, 17.31, 1730429702000)
    assert out[1].e.PULocationID is None and out[1].e.DOLocationID == 79


def test_json_encode_keeps_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, float("nan"), None)], "a int, b double, c double")
    text = df.select(J.encode_json({"a": F.col("a"), "b": J.nan_to_null(F.col("b")),
                                    "c": F.col("c")}).alias("j")).first().j
    assert json.loads(text) == {"a": 1, "b": None, "c": None}


def test_hour_start_keeps_wall_clock_in_any_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York (clocks jump to 03:00).
        df = spark.createDataFrame([(dt.datetime(2022, 3, 13, 2, 30, 15),)], "t timestamp_ntz")
        assert df.select(S.hour_start("t")).first()[0] == dt.datetime(2022, 3, 13, 2, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_long_and_tiny_numbers_keep_every_digit(spark):
    values = [0.30000000000000004, 0.3, 1e-13, -1.5e-9, 1.25e7, 123456789012.5, 1e22, -0.0, 10.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r.t for r in df.orderBy("i").select(S.plain_text("v", T.DoubleType()).alias("t")).collect()]
    assert got == ["0.30000000000000004", "0.3", "0.0000000000001", "-0.0000000015", "12500000",
                   "123456789012.5", "1" + "0" * 22, "0", "10"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York has no 02:30 on this day.
        row = spark.sql("SELECT timestamp_ntz'2022-03-13 02:30:00' a, timestamp_ntz'2022-03-13 04:00:00' b").select(
            S.duration("a", "b", "minutes").alias("minutes"), S.plain_text("a", T.TimestampNTZType()).alias("text"),
            S.wall_clock_epoch_millis("a").alias("millis"),
            S.parse_wall_clock(F.lit("2022-03-13 02:30:00")).cast("string").alias("parsed")).first()
        assert tuple(row) == (90.0, "2022-03-13 02:30:00", 1647138600000, "2022-03-13 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
