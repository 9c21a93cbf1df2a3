"""Modelled trip tables: per-service staging views, the trip fact with dimensions,
typed columnar conversions and day-partitioned layouts, plus the trip-table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway import schemas
from fareway.functions import scalar as S
from fareway.operators import loads as L
from fareway.operators import quality as Q
from fareway.operators import relational as R
from fareway.operators.tables import read_partition_range, table_partition_stats, write_partitioned
from fareway.session import work_dir
from fareway.sources.tables import FHV, GREEN, PAYMENTS, YELLOW, ZONES, read_table, table_path

# Payment code labels of the staging models (any other code, and NULL, is 'Unknown').
PAYMENT_DESCRIPTIONS = {1: "Credit card", 2: "Cash", 3: "No charge"}


def _shared_names(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed({f"{prefix}_pickup_datetime": "pickup_datetime",
                                  f"{prefix}_dropoff_datetime": "dropoff_datetime"})


# ------------------------------------------------------------------ staging

def stg_trips(raw: DataFrame, service: str) -> DataFrame:
    """One service's staging model: trips with a vendor, snake_case names, money as
    decimal(18,2), and the payment code's description."""
    money = "decimal(18,2)"
    return raw.filter(F.col("VendorID").isNotNull()).select(
        F.lit(service).alias("service_type"),
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("pickup_datetime"), F.col("dropoff_datetime"),
        F.col("RatecodeID").cast("int").alias("ratecode_id"),
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
        F.col("passenger_count").cast("int"), F.col("trip_distance").cast("double"),
        F.col("store_and_fwd_flag"), F.col("payment_type").cast("int"),
        S.decode("payment_type", PAYMENT_DESCRIPTIONS, "Unknown").alias("payment_type_description"),
        F.col("fare_amount").cast(money), F.col("tip_amount").cast(money),
        F.col("total_amount").cast(money))


def staging_trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-service staging views of yellow and green trips, unioned by name."""
    y = stg_trips(_shared_names(read_table(spark, data_dir, YELLOW), "tpep"), "yellow")
    g = stg_trips(_shared_names(read_table(spark, data_dir, GREEN), "lpep"), "green")
    return y.unionByName(g)


STAGING_TRIPS_BY_SERVICE_SQL = """
WITH u AS (
  SELECT 'yellow' AS service_type, VendorID, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, RatecodeID, PULocationID, DOLocationID, passenger_count,
         trip_distance, store_and_fwd_flag, payment_type, fare_amount, tip_amount, total_amount
  FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, RatecodeID, PULocationID,
         DOLocationID, passenger_count, trip_distance, store_and_fwd_flag, payment_type, fare_amount,
         tip_amount, total_amount
  FROM green_trips)
SELECT service_type, VendorID AS vendor_id, pickup_datetime, dropoff_datetime, RatecodeID AS ratecode_id,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, passenger_count,
       trip_distance, store_and_fwd_flag, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            ELSE 'Unknown' END AS payment_type_description,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount
FROM u WHERE VendorID IS NOT NULL
"""


# --------------------------------------------------------------- trip fact

FACT_COLUMNS = ["trip_id", "service_type", "vendor_id", "pickup_datetime", "dropoff_datetime",
                "pickup_location_id", "pickup_borough", "pickup_zone", "dropoff_location_id",
                "dropoff_borough", "dropoff_zone", "passenger_count", "trip_distance", "fare_amount",
                "tip_amount", "total_amount", "payment_type", "payment_type_description", "trip_type",
                "ehail_fee"]


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame, payments: DataFrame,
               copies: bool = False) -> DataFrame:
    """One row per distinct trip across both services with a stable ``trip_id``.

    Yellow rows get the street-hail trip type and no e-hail fee; trips without a
    vendor are dropped; rows equal in every column except their file are one
    trip (``dropDuplicates`` combines copies inside each task before the
    shuffle).  Trips with a pickup or dropoff zone missing from the lookup, or
    in the 'Unknown' borough, are removed.  With ``copies`` every copy of a trip
    stays, under the same id: enough to list the ids without a shuffle of whole rows.
    """
    trips = R.union_with_defaults(
        {"Green": _shared_names(green, "lpep"), "Yellow": _shared_names(yellow, "tpep")},
        {"Yellow": {"trip_type": F.lit(1), "ehail_fee": F.lit(0.0)}}, tag_col="service_type")
    trips = trips.filter(F.col("VendorID").isNotNull())
    # -0.0 (refund rows) and 0.0 are one value for deduplication; make them one
    # value for the id as well, wherever the optimizer evaluates it.
    doubles = [f.name for f in trips.schema.fields if f.dataType.typeName() == "double"]
    trips = trips.withColumns({c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in doubles})
    identity = [c for c in trips.columns if c != "source_file"]
    trips = (trips if copies else trips.dropDuplicates(identity)).withColumn("trip_id", S.surrogate_key(*identity))
    known = zones.filter(F.col("Borough") != "Unknown").select("LocationID", "Borough", "Zone")
    j = R.join_role_playing(trips, known, "LocationID",
                            {"PULocationID": "pickup_", "DOLocationID": "dropoff_"}, "inner")
    pay = payments.select(F.col("payment_type_id").alias("payment_type"),
                          F.col("payment_type_name").alias("payment_type_description"))
    j = j.join(pay, "payment_type", "left")
    return j.select(
        "trip_id", "service_type", F.col("VendorID").alias("vendor_id"), "pickup_datetime",
        "dropoff_datetime", F.col("PULocationID").alias("pickup_location_id"),
        F.col("pickup_Borough").alias("pickup_borough"), F.col("pickup_Zone").alias("pickup_zone"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        F.col("dropoff_Borough").alias("dropoff_borough"), F.col("dropoff_Zone").alias("dropoff_zone"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
        "payment_type", "payment_type_description", "trip_type", "ehail_fee")


def fact_trips_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the trip fact incrementally: the first run inserts every trip, a rerun only
    trips whose id is new (none here).  ``trip_id`` is then tested unique and not null."""
    base = root or work_dir(spark, "fact_trips_model")
    path = f"{base}/fct_trips"
    for _ in range(2):
        tables = [read_table(spark, data_dir, name) for name in (GREEN, YELLOW, ZONES, PAYMENTS)]
        L.load_merge_insert(fact_trips(*tables), path, "trip_id", fact_trips(*tables, copies=True), F.unhex)
    fact = spark.read.parquet(path).select(*FACT_COLUMNS)
    ids = fact.select(F.unhex("trip_id").alias("trip_id"))
    Q.require_passed(Q.check_suite(ids, [Q.not_null("trip_id"), Q.unique("trip_id")]), "fct_trips")
    return fact


#: The fact without its ids.
FACT_TRIPS_SQL = """
WITH y AS (SELECT DISTINCT * EXCLUDE (source_file) FROM yellow_trips WHERE VendorID IS NOT NULL),
g AS (SELECT DISTINCT * EXCLUDE (source_file) FROM green_trips WHERE VendorID IS NOT NULL),
t AS (SELECT 'Yellow' AS service_type, VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
             PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type,
             1 AS trip_type, 0.0 AS ehail_fee FROM y
      UNION ALL
      SELECT 'Green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
             trip_distance, fare_amount, tip_amount, total_amount, payment_type, trip_type, ehail_fee FROM g)
SELECT service_type, VendorID AS vendor_id, pickup_datetime, dropoff_datetime, PULocationID AS pickup_location_id,
       p.Borough AS pickup_borough, p.Zone AS pickup_zone, DOLocationID AS dropoff_location_id, d.Borough AS dropoff_borough,
       d.Zone AS dropoff_zone, passenger_count, trip_distance + 0 AS trip_distance, fare_amount + 0 AS fare_amount,
       tip_amount + 0 AS tip_amount, total_amount + 0 AS total_amount, payment_type,
       payment_type_name AS payment_type_description, trip_type, ehail_fee + 0 AS ehail_fee
FROM t JOIN taxi_zones p ON PULocationID = p.LocationID AND p.Borough <> 'Unknown'
JOIN taxi_zones d ON DOLocationID = d.LocationID AND d.Borough <> 'Unknown'
LEFT JOIN payment_types ON payment_type = payment_type_id
"""


# ------------------------------------------------------ columnar conversion

CONVERTED_COLUMNS = ["service_type", "file_year", "file_month", "source_file", "VendorID",
                     "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                     "passenger_count", "trip_distance", "payment_type", "fare_amount", "total_amount",
                     "trip_type", "ehail_fee"]


def typed_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green monthly files read against their declared schemas, in one shape,
    with service and the file's year and month (from the file name, not the pickup)."""
    parts = {}
    for service, table, schema, prefix in (("yellow", YELLOW, schemas.YELLOW_TRIPS, "tpep"),
                                           ("green", GREEN, schemas.GREEN_TRIPS, "lpep")):
        declared = T.StructType(schema.fields + [T.StructField("source_file", T.StringType())])
        df = spark.read.schema(declared).parquet(table_path(data_dir, table))
        parts[service] = _shared_names(df, prefix)
    both = R.union_with_defaults(parts, tag_col="service_type")
    year, month = S.file_period("source_file")
    return both.withColumns({"file_year": year, "file_month": month})


def convert_trip_files_to_parquet(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write all monthly yellow and green rows as one typed Parquet table laid out by
    service, year and month (overwriting), and return it read back."""
    path = output or f"{work_dir(spark, 'convert_trip_files')}/trips"
    write_partitioned(typed_trip_files(spark, data_dir), path,
                      ["service_type", "file_year", "file_month"], spread_cols=["pickup_datetime"])
    return spark.read.parquet(path).select(*CONVERTED_COLUMNS)


CONVERT_TRIP_FILES_SQL = """
SELECT 'yellow' AS service_type,
       CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) AS file_year,
       CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER) AS file_month,
       source_file, VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       PULocationID, DOLocationID, passenger_count, trip_distance, payment_type, fare_amount, total_amount,
       CAST(NULL AS INTEGER) AS trip_type, CAST(NULL AS DOUBLE) AS ehail_fee
FROM yellow_trips
UNION ALL
SELECT 'green', CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER),
       CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER),
       source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, payment_type, fare_amount, total_amount, trip_type, ehail_fee
FROM green_trips
"""


# ---------------------------------------------------- day-partitioned table

def write_day_partitioned_trips(spark: SparkSession, data_dir: str, path: str) -> None:
    """All yellow rows partitioned by pickup date, sorted by vendor within each day's files."""
    y = read_table(spark, data_dir, YELLOW).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    write_partitioned(y, path, ["pickup_date"], ["VendorID"], spread_cols=["tpep_pickup_datetime"])


def partitioned_trip_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store yellow trips by pickup day (sorted by vendor) and report rows per partition,
    largest first.  The count reads only Parquet row-group metadata and the partition paths."""
    path = output or f"{work_dir(spark, 'partitioned_trip_table')}/yellow_by_day"
    write_day_partitioned_trips(spark, data_dir, path)
    return table_partition_stats(spark.read.parquet(path), "pickup_date")


PARTITIONED_TRIP_TABLE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS rows
FROM yellow_trips GROUP BY 1 ORDER BY rows DESC, pickup_date
"""


def vendors_in_date_range(spark: SparkSession, data_dir: str, lo: str = "2022-03-01",
                          hi: str = "2022-03-15", table: str | None = None) -> DataFrame:
    """Distinct vendors with trips on days ``lo``..``hi`` (inclusive), reading only those
    days' partitions of the day-partitioned table (built first when not given)."""
    path = table
    if path is None:
        path = f"{work_dir(spark, 'vendors_in_date_range')}/yellow_by_day"
        write_day_partitioned_trips(spark, data_dir, path)
    days = read_partition_range(spark, path, "pickup_date", F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return days.select("VendorID").filter(F.col("VendorID").isNotNull()).distinct()


VENDORS_IN_DATE_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2022-03-15'
  AND VendorID IS NOT NULL
"""


# ------------------------------------------------------------------ checks

def yellow_trip_checks(zones: DataFrame, payments: DataFrame) -> list[Q.Check]:
    return [
        Q.not_null("VendorID"), Q.not_null("passenger_count"), Q.positive("fare_amount"),
        Q.non_negative("trip_distance"), Q.accepted_values("payment_type", [1, 2, 3, 4, 5, 6]),
        Q.relationships("PULocationID", zones, "LocationID"),
        Q.relationships("DOLocationID", zones, "LocationID"),
        Q.relationships("payment_type", payments, "payment_type_id"),
        Q.custom_rows("custom",
                      F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"),
                      "tpep_dropoff_datetime"),
    ]


def publish_checked(trips: DataFrame, checks: list[Q.Check], root: str) -> DataFrame:
    """Store the results of ``checks`` and publish the trips as ``<root>/checked_trips`` only if all passed.

    A failed check leaves what was published before as it is.
    """
    results = L.VersionedTable(trips.sparkSession, f"{root}/check_results")
    results.replace(Q.check_suite(trips, checks), n_files=1)
    if results.read().where("NOT passed").isEmpty():
        L.VersionedTable(trips.sparkSession, f"{root}/checked_trips").replace(trips)
    return results.read()


def trip_quality_checks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the yellow trip-table checks, publish the table if they pass, and report each
    check (check_name, column_name, violations, passed)."""
    checks = yellow_trip_checks(read_table(spark, data_dir, ZONES), read_table(spark, data_dir, PAYMENTS))
    return publish_checked(read_table(spark, data_dir, YELLOW), checks, root or work_dir(spark, "trip_quality_checks"))


TRIP_QUALITY_CHECKS_SQL = """
SELECT * FROM (VALUES
 ('not_null', 'VendorID', (SELECT count(*) FROM yellow_trips WHERE VendorID IS NULL)),
 ('not_null', 'passenger_count', (SELECT count(*) FROM yellow_trips WHERE passenger_count IS NULL)),
 ('positive', 'fare_amount', (SELECT count(*) FROM yellow_trips WHERE fare_amount <= 0)),
 ('non_negative', 'trip_distance', (SELECT count(*) FROM yellow_trips WHERE trip_distance < 0)),
 ('accepted_values', 'payment_type', (SELECT count(*) FROM yellow_trips WHERE payment_type NOT IN (1,2,3,4,5,6))),
 ('relationships', 'PULocationID', (SELECT count(*) FROM yellow_trips WHERE PULocationID IS NOT NULL
     AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones))),
 ('relationships', 'DOLocationID', (SELECT count(*) FROM yellow_trips WHERE DOLocationID IS NOT NULL
     AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones))),
 ('relationships', 'payment_type', (SELECT count(*) FROM yellow_trips WHERE payment_type IS NOT NULL
     AND payment_type NOT IN (SELECT payment_type_id FROM payment_types))),
 ('custom', 'tpep_dropoff_datetime',
     (SELECT count(*) FROM yellow_trips WHERE tpep_dropoff_datetime < tpep_pickup_datetime))
) t(check_name, column_name, violations)
SELECT check_name, column_name, violations, violations = 0 AS passed FROM t
""".replace("SELECT * FROM (VALUES", "WITH t(check_name, column_name, violations) AS (VALUES", 1).replace(
    ") t(check_name, column_name, violations)\n", ")\n", 1)


def base_code_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules on dispatching base codes: format ('B' and five digits), consistent casing,
    and a non-empty table.  Columns: rule, violations, passed."""
    fhv = read_table(spark, data_dir, FHV)
    return Q.check_expectations(fhv, [
        ("format", Q.expect_regex("dispatching_base_num", r"B[0-9]{5}")),
        ("casing", Q.expect_consistent_casing("dispatching_base_num")),
        ("row_count", Q.expect_row_count_between(1)),
    ])


BASE_CODE_EXPECTATIONS_SQL = """
WITH t(rule, violations) AS (VALUES
 ('format', (SELECT count(*) FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
             AND NOT regexp_full_match(dispatching_base_num, 'B[0-9]{5}'))),
 ('casing', (SELECT count(DISTINCT dispatching_base_num) - count(DISTINCT lower(trim(dispatching_base_num)))
             FROM fhv_trips)),
 ('row_count', (SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM fhv_trips)))
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM t
"""
