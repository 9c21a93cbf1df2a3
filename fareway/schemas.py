"""Declared schemas of the trip workload's inputs and outputs.

Trip files bind columns by position, so the field order below is the file order.
Wall-clock pickup and dropoff times are ``timestamp_ntz``; ride events carry UTC
instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


YELLOW_TRIPS = _struct([
    ("VendorID", _I), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _I), ("trip_distance", _D), ("RatecodeID", _I),
    ("store_and_fwd_flag", _S), ("PULocationID", _I), ("DOLocationID", _I),
    ("payment_type", _I), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("congestion_surcharge", _D),
])

GREEN_TRIPS = _struct([
    ("VendorID", _I), ("lpep_pickup_datetime", _TS), ("lpep_dropoff_datetime", _TS),
    ("store_and_fwd_flag", _S), ("RatecodeID", _I), ("PULocationID", _I),
    ("DOLocationID", _I), ("passenger_count", _I), ("trip_distance", _D),
    ("fare_amount", _D), ("extra", _D), ("mta_tax", _D), ("tip_amount", _D),
    ("tolls_amount", _D), ("ehail_fee", _D), ("improvement_surcharge", _D),
    ("total_amount", _D), ("payment_type", _I), ("trip_type", _I),
    ("congestion_surcharge", _D),
])

FHV_TRIPS = _struct([
    ("hvfhs_license_num", _S), ("dispatching_base_num", _S), ("pickup_datetime", _TS),
    ("dropoff_datetime", _TS), ("PULocationID", _I), ("DOLocationID", _I),
    ("SR_Flag", _S),
])

TAXI_ZONES = _struct([
    ("LocationID", _I), ("Borough", _S), ("Zone", _S), ("service_zone", _S),
])

PAYMENT_TYPES = _struct([("payment_type_id", _I), ("payment_type_name", _S)])

# Message schema of the 'rides' topic; the pickup is epoch milliseconds (UTC).
RIDE_EVENT = _struct([
    ("PULocationID", _I), ("DOLocationID", _I), ("trip_distance", _D),
    ("total_amount", _D), ("tpep_pickup_datetime", _L),
])

# Message schema of the 'green-trips' topic; times are 'yyyy-MM-dd HH:mm:ss' text.
GREEN_RIDE_EVENT = _struct([
    ("lpep_pickup_datetime", _S), ("lpep_dropoff_datetime", _S),
    ("PULocationID", _I), ("DOLocationID", _I), ("passenger_count", _D),
    ("trip_distance", _D), ("tip_amount", _D), ("total_amount", _D),
])

# Columns of a topic record as a topic reader returns them.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", _S), T.StructField("partition", _I),
    T.StructField("offset", _L), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", _I),
])

# Pickup and dropoff column names per service.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
                 "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime",
                  "fhv": "dropoff_datetime"}
