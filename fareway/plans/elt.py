"""Interval ELT of the trip files: raw extracts -> cleaned staging -> daily report -> checks,
plus the table loads built on the same steps (upserts, backfills, reloads, cursors).

Every load is idempotent: rerunning a run with the same parameters leaves the
tables as they were.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway import schemas
from fareway.functions import scalar as S
from fareway.llm.staging import staged
from fareway.operators import loads as L
from fareway.operators import quality as Q
from fareway.operators import relational as R
from fareway.operators.tables import write_partitioned
from fareway.operators.windows import dedup_latest
from fareway.session import work_dir
from fareway.sources.tables import FHV, GREEN, PAYMENTS, YELLOW, read_table

# Default run interval: the whole period the monthly files cover.
DEFAULT_START = "2022-01-01 00:00:00"
DEFAULT_END = "2024-01-01 00:00:00"

STAGING_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
                   "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
                   "payment_type_name", "taxi_type", "source_file"]
STAGING_KEY = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
               "fare_amount", "taxi_type"]
STAGING_SCHEMA = T.StructType([
    T.StructField("pickup_datetime", T.TimestampNTZType()), T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("pu_location_id", T.IntegerType()), T.StructField("do_location_id", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()), T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()), T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("payment_type_name", T.StringType()),
    T.StructField("taxi_type", T.StringType()), T.StructField("source_file", T.StringType()),
])
REPORT_KEY = ["trip_date", "taxi_type", "payment_type_name"]


# ------------------------------------------------------------------ extract

def raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow and green rows in one shape, tagged with service and extraction time.

    The extraction time is the month of the file a row came from, so a trip
    reported again in a later file is the later extract.
    """
    parts = []
    for service, table, prefix in (("yellow", YELLOW, "tpep"), ("green", GREEN, "lpep")):
        df = read_table(spark, data_dir, table)
        parts.append(df.select(
            F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
            F.col(f"{prefix}_dropoff_datetime").alias("dropoff_datetime"),
            F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"),
            "passenger_count", "trip_distance", "payment_type", "fare_amount", "tip_amount",
            "total_amount", F.lit(service).alias("taxi_type"), "source_file",
            S.file_month_start("source_file").cast("timestamp_ntz").alias("extracted_at")))
    return parts[0].unionByName(parts[1])


def clean_trips(raw: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Trips picked up in ``[start, end)`` with ``fare_amount >= 0``, payment names attached,
    one row per trip key from the latest extract."""
    inside = R.filter_time_range(raw, "pickup_datetime", F.lit(start).cast("timestamp_ntz"),
                                 F.lit(end).cast("timestamp_ntz")).filter(F.col("fare_amount") >= 0)
    pay = payments.select(F.col("payment_type_id").alias("payment_type"), "payment_type_name")
    named = inside.join(pay, "payment_type", "left")
    cols = STAGING_COLUMNS + ["extracted_at"]
    best = dedup_latest(named.select(*cols), STAGING_KEY, ["extracted_at"])
    return best.select(*STAGING_COLUMNS)


STAGED_TRIPS_SQL_TEMPLATE = """
WITH raw AS (
  SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, passenger_count, trip_distance,
         payment_type, fare_amount, tip_amount, total_amount, 'yellow' AS taxi_type, source_file
  FROM yellow_trips
  UNION ALL
  SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
         trip_distance, payment_type, fare_amount, tip_amount, total_amount, 'green', source_file
  FROM green_trips),
f AS (
  SELECT r.*, p.payment_type_name, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month
  FROM raw r LEFT JOIN payment_types p ON r.payment_type = p.payment_type_id
  WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
    AND fare_amount >= 0),
d AS (
  SELECT *, row_number() OVER (
      PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type
      ORDER BY file_month DESC NULLS LAST, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
               tip_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
               payment_type_name DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM f)
SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, passenger_count, trip_distance,
       fare_amount, tip_amount, total_amount, payment_type_name, taxi_type, source_file
FROM d WHERE rn = 1
"""


def staged_trips_sql(start: str, end: str) -> str:
    """DuckDB SQL of the staged trips of one interval."""
    return STAGED_TRIPS_SQL_TEMPLATE.replace("{start}", start).replace("{end}", end)


STAGED_TRIPS_SQL = staged_trips_sql(DEFAULT_START, DEFAULT_END)


# ------------------------------------------------------------------ report

def _money(c: str, scale: int) -> F.Column:
    return F.round(F.sum(F.col(c).cast("decimal(38,10)")), scale).cast("double")


def daily_report(clean: DataFrame) -> DataFrame:
    """Per pickup date, service and payment name ('Unknown' when NULL): counts, sums to
    2 places and averages to 4, rounded half away from zero on exact decimal sums."""
    return (clean.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                          F.coalesce("payment_type_name", F.lit("Unknown")).alias("payment_type_name"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("passenger_count").cast("bigint").alias("total_passengers"),
                 _money("trip_distance", 2).alias("total_distance"),
                 _money("fare_amount", 2).alias("total_fare"),
                 _money("tip_amount", 2).alias("total_tips"),
                 _money("total_amount", 2).alias("total_revenue"),
                 F.round(F.avg(F.col("fare_amount").cast("decimal(38,10)")), 4).cast("double").alias("avg_fare"),
                 F.round(F.avg(F.col("trip_distance").cast("decimal(38,10)")), 4).cast("double")
                 .alias("avg_trip_distance"),
                 F.round(F.avg(F.col("passenger_count").cast("decimal(20,0)")), 4).cast("double")
                 .alias("avg_passengers")))


def report_checks() -> list[Q.Check]:
    """The six column checks of the daily report."""
    return [Q.positive("trip_count"), Q.non_negative("total_passengers"),
            Q.non_negative("total_distance"), Q.non_negative("total_fare"),
            Q.non_negative("total_tips"), Q.non_negative("total_revenue")]

DAILY_TRIP_REPORT_SQL_TEMPLATE = """
WITH s AS ({staged})
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type,
       coalesce(payment_type_name, 'Unknown') AS payment_type_name,
       count(*) AS trip_count, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       CAST(round(sum(CAST(trip_distance AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_distance,
       CAST(round(sum(CAST(fare_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_fare,
       CAST(round(sum(CAST(tip_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_tips,
       CAST(round(sum(CAST(total_amount AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue,
       round(sum(CAST(fare_amount AS DECIMAL(38,10))) * 10000 / count(fare_amount)) / 10000 AS avg_fare,
       round(sum(CAST(trip_distance AS DECIMAL(38,10))) * 10000 / count(trip_distance)) / 10000
         AS avg_trip_distance,
       round(sum(passenger_count) * 10000 / count(passenger_count)) / 10000 AS avg_passengers
FROM s GROUP BY 1, 2, 3
"""


def daily_report_sql(start: str, end: str) -> str:
    """DuckDB SQL of the daily report of one interval."""
    return DAILY_TRIP_REPORT_SQL_TEMPLATE.replace("{staged}", staged_trips_sql(start, end))


DAILY_TRIP_REPORT_SQL = daily_report_sql(DEFAULT_START, DEFAULT_END)


# --------------------------------------------------------- the interval run

class IntervalRun:
    """Tables of one ELT deployment under a root folder: raw, lookup, staging, report."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw_path = f"{root}/raw_trips"
        self.lookup = L.VersionedTable(spark, f"{root}/payment_lookup")
        self.staging = L.DayPartitionedTable(spark, f"{root}/staging_trips")
        self.report = L.VersionedTable(spark, f"{root}/trips_report")

    def ingest(self, data_dir: str, start: str, end: str) -> None:
        """Append the raw extracts of ``[start, end)`` (each rerun appends again; staging dedups).

        The time filter reaches the source scan.  A run's files hold its interval only, so
        later runs skip them by their column statistics.
        """
        L.load_append(R.filter_time_range(raw_extracts(self.spark, data_dir), "pickup_datetime",
                                          F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")),
                      self.raw_path)

    def load_lookup(self, data_dir: str) -> None:
        """Replace the payment lookup on every run."""
        self.lookup.replace(read_table(self.spark, data_dir, PAYMENTS), n_files=1)

    def lookup_checks(self) -> DataFrame:
        return Q.check_suite(self.lookup.read(), [
            Q.not_null("payment_type_id"), Q.unique("payment_type_id"),
            Q.not_null("payment_type_name")])

    def stage(self, start: str, end: str) -> None:
        """Replace ``[start, end)`` of the staging table with the cleaned raw rows."""
        raw = self.spark.read.parquet(self.raw_path)
        clean = clean_trips(raw, self.lookup.read(), start, end)
        L.load_time_interval_by_day(clean, self.staging, "pickup_datetime", start, end, STAGING_SCHEMA)

    def staging_checks(self) -> DataFrame:
        return Q.check_suite(self.staging.read(STAGING_SCHEMA), [Q.row_count_at_least(1, "row_count_positive")])

    def build_report(self, start: str, end: str) -> None:
        """Replace the report rows of every pickup date the interval touches.

        A date is always built from all of its staged trips, so two half-day runs
        give the same report as one run over the day.
        """
        lo, hi = interval_dates(start, end)
        days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days)]
        report = daily_report(self.staging.read(STAGING_SCHEMA, days=days))
        inside = (F.col("trip_date") >= F.lit(lo)) & (F.col("trip_date") < F.lit(hi))
        current = self.report.read(report.schema)
        self.report.replace(current.filter(~inside).unionByName(report.filter(inside)))

    def report_checks(self) -> DataFrame:
        return Q.check_suite(self.report.read(), report_checks())


def interval_dates(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Dates touched by the half-open interval ``[start, end)``, as ``[first, after_last)``."""
    lo = dt.datetime.fromisoformat(start)
    hi = dt.datetime.fromisoformat(end) - dt.timedelta(microseconds=1)
    return lo.date(), hi.date() + dt.timedelta(days=1)


def _run_root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or work_dir(spark, name)


def staged_trips_interval_load(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END, root: str | None = None) -> DataFrame:
    """Clean, enrich and deduplicate yellow and green trips of ``[start, end)`` and
    replace that interval in the staging table; returns the staging table.

    Runs ingest and lookup load concurrently, then staging, then the staging
    row-count check (raising if the table is empty).
    """
    run = IntervalRun(spark, _run_root(spark, "staged_trips", root))
    with ThreadPoolExecutor(2) as pool:
        for f in [pool.submit(run.ingest, data_dir, start, end), pool.submit(run.load_lookup, data_dir)]:
            f.result()
    run.stage(start, end)
    Q.require_passed(run.staging_checks(), "staging")
    return run.staging.read(STAGING_SCHEMA).select(*STAGING_COLUMNS)


def daily_trip_report(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END, root: str | None = None) -> DataFrame:
    """Daily trips, passengers, money and averages per service and payment name for
    ``[start, end)``; replaces only the interval's dates in the report table and
    stores the results of the report's checks beside it."""
    base = _run_root(spark, "daily_trip_report", root)
    run = IntervalRun(spark, base)
    with ThreadPoolExecutor(2) as pool:
        for f in [pool.submit(run.ingest, data_dir, start, end), pool.submit(run.load_lookup, data_dir)]:
            f.result()
    run.stage(start, end)
    run.build_report(start, end)
    run.report_checks().write.mode("overwrite").parquet(f"{base}/trips_report_checks")
    return run.report.read()


def elt_interval_run(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                     end: str = DEFAULT_END, root: str | None = None) -> DataFrame:
    """Run ingest and lookup load (concurrently), staging and report for ``[start, end)``
    with every declared check, skipping dependents of a failed check.

    Returns one row per check: asset, check_name, column_name, violations, status.
    """
    run = IntervalRun(spark, _run_root(spark, "elt_interval_run", root))
    with ThreadPoolExecutor(2) as pool:
        for f in [pool.submit(run.ingest, data_dir, start, end), pool.submit(run.load_lookup, data_dir)]:
            f.result()
    results: list[tuple] = []

    def record(asset: str, rows) -> bool:
        ok = True
        for r in rows:
            status = "passed" if r["passed"] else "failed"
            ok = ok and bool(r["passed"])
            results.append((asset, r["check_name"], r["column_name"], r["violations"], status))
        return ok

    def skip(asset: str, checks) -> None:
        for c in checks:
            results.append((asset, c.kind, c.column, None, "skipped"))

    lookup_ok = record("ingestion.payment_lookup", run.lookup_checks().collect())
    if lookup_ok:
        run.stage(start, end)
        staging_ok = record("staging.trips", run.staging_checks().collect())
    else:
        staging_ok = False
        skip("staging.trips", [Q.row_count_at_least(1, "row_count_positive")])
    if staging_ok:
        run.build_report(start, end)
        record("reports.trips_report", run.report_checks().collect())
    else:
        skip("reports.trips_report", report_checks())
    return spark.createDataFrame(results, "asset string, check_name string, column_name string, "
                                          "violations bigint, status string")


# ------------------------------------------------------------------ upserts

def daily_report_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert a batch of daily report rows into the report table on its key.

    The target holds the report of the first half of 2022; the batch is the
    report of June to December 2022, so June's rows are updated and the rest
    inserted.  Returns the table after the merge.
    """
    base = _run_root(spark, "daily_report_upsert", root)
    raw = raw_extracts(spark, data_dir)
    pay = read_table(spark, data_dir, PAYMENTS)
    cols = ["trip_date", "taxi_type", "payment_type_name", "trip_count", "total_fare"]

    def report(start, end):
        return daily_report(clean_trips(raw, pay, start, end)).select(*cols)

    target = L.VersionedTable(spark, f"{base}/trips_report")
    target.replace(report("2022-01-01", "2022-07-01"))
    batch = L.VersionedTable(spark, f"{base}/report_batch")
    batch.replace(report("2022-06-01", "2023-01-01"))
    L.load_merge_upsert(batch.read(), target, REPORT_KEY)
    return target.read()


DAILY_REPORT_UPSERT_SQL = f"""
WITH t AS ({daily_report_sql("2022-01-01 00:00:00", "2022-07-01 00:00:00")}),
b AS ({daily_report_sql("2022-06-01 00:00:00", "2023-01-01 00:00:00")})
SELECT trip_date, taxi_type, payment_type_name, trip_count, total_fare FROM t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.trip_date = t.trip_date AND b.taxi_type = t.taxi_type
                  AND b.payment_type_name = t.payment_type_name)
UNION ALL
SELECT trip_date, taxi_type, payment_type_name, trip_count, total_fare FROM b
"""


# ------------------------------------------------------------ file loads

YELLOW_HASH_COLUMNS = [("VendorID", T.IntegerType()), ("tpep_pickup_datetime", T.TimestampNTZType()),
                       ("tpep_dropoff_datetime", T.TimestampNTZType()), ("PULocationID", T.IntegerType()),
                       ("DOLocationID", T.IntegerType()), ("fare_amount", T.DoubleType()),
                       ("trip_distance", T.DoubleType())]
MERGE_TARGET_SCHEMA = T.StructType([T.StructField("unique_row_id", T.StringType()), T.StructField("filename", T.StringType()),
                                    *schemas.YELLOW_TRIPS.fields])
MERGE_TARGET_COLUMNS = MERGE_TARGET_SCHEMA.names


def monthly_backfill(spark: SparkSession, data_dir: str, target_path: str, staging_root: str,
                     files: list[str] | None = None, files_per_batch: int | None = None) -> None:
    """Backfill monthly yellow files into the hash-keyed target, insert-only.

    Files are taken in month order, ``files_per_batch`` at a time (all at once
    by default).  Each batch is truncate-loaded into a staging table with its
    row hash and file name, then merged into the target exactly as if its files
    were loaded one at a time in month order: for every hash, all copies from
    the earliest file holding it, and nothing for hashes the target already
    has.  Smaller batches bound the staging table on very large backfills.
    """
    y = read_table(spark, data_dir, YELLOW)
    if files is None and files_per_batch is None:
        _backfill_batch(spark, y, target_path, staging_root)
        return
    if files is None:
        names = [r[0] for r in y.select("source_file").distinct().collect()]
    else:
        names = list(files)
    names.sort(key=lambda n: (file_month_key(n), n))
    step = files_per_batch or len(names)
    for i in range(0, len(names), step):
        _backfill_batch(spark, y.filter(F.col("source_file").isin(names[i:i + step])), target_path,
                        staging_root)


def file_month_key(name: str) -> str:
    """``YYYY-MM`` named in a monthly file name ('' if none), for month ordering."""
    import re

    m = re.search(r"(\d{4}-\d{2})", name)
    return m.group(1) if m else ""


def _backfill_batch(spark: SparkSession, y: DataFrame, target_path: str, staging_root: str) -> None:
    loaded = y.select(S.row_hash(YELLOW_HASH_COLUMNS).alias("unique_row_id"), F.col("source_file").alias("filename"),
                      *MERGE_TARGET_COLUMNS[2:])
    staging = L.VersionedTable(spark, f"{staging_root}/yellow_staging")
    L.load_truncate(loaded, staging, loaded.schema)
    batch = staging.read()
    L.load_merge_insert(lambda: earliest_copies(batch), target_path, "unique_row_id", batch, F.unhex)


def earliest_copies(batch: DataFrame, most_sent: int = 2_000_000) -> DataFrame:
    """For every row id, its rows in the earliest monthly file that has it.

    Most ids are in one file only.  The others are found from the ids alone; up to ``most_sent`` of
    them are sent to every task, so that whole rows stay where they are.
    """
    # Files are numbered in month order, and ids travel in binary form: both keep the shuffles small.
    files = batch.select(F.col("filename").alias("_file")).distinct().select(
        "_file", F.row_number().over(Window.orderBy(S.file_month_start("_file"), "_file")).alias("_order"))
    numbered = (batch.join(F.broadcast(files), F.col("filename").eqNullSafe(F.col("_file")))
                .select(F.unhex("unique_row_id").alias("_id"), "_order", *MERGE_TARGET_COLUMNS[1:]))
    shared = staged(numbered.groupBy("_id").agg(F.min("_order").alias("_first"), F.max("_order").alias("_last"))
                    .where("_first < _last").drop("_last"), "shared-ids")
    if shared.count() <= most_sent:
        shared = F.broadcast(shared)
    return (numbered.join(shared, "_id", "left")
            .where((F.col("_order") == F.coalesce("_first", "_order")) & F.col("filename").isNotNull())
            .select(F.lower(F.hex("_id")).alias("unique_row_id"), *MERGE_TARGET_COLUMNS[1:]))


def idempotent_monthly_trip_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Backfill every monthly yellow file into a row-hash keyed target, then run the
    whole backfill again; the second run adds nothing.  Returns the target."""
    base = _run_root(spark, "idempotent_monthly_trip_load", root)
    target = f"{base}/yellow_tripdata"
    if not L.path_exists(spark, target):
        spark.createDataFrame([], MERGE_TARGET_SCHEMA).write.parquet(target)
    for _ in range(2):
        monthly_backfill(spark, data_dir, target, base)
    return spark.read.parquet(target).select(*MERGE_TARGET_COLUMNS)


def trip_load_reconciliation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compare the backfilled yellow trips with their files: columns, row counts and values, file by file.

    After a correct backfill nothing is extra, and what is missing had come in an earlier file.
    """
    return reconcile_files(read_table(spark, data_dir, YELLOW), idempotent_monthly_trip_load(spark, data_dir, root))


def reconcile_files(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per file of ``source``: its rows on both sides, and those without a counterpart.

    Rows are compared on every column of ``source``; a repeated row needs as many
    counterparts.  A column that is missing, added or of another type in ``loaded`` raises.
    """
    target = loaded.drop("unique_row_id")
    source = source.withColumnRenamed("source_file", "filename")
    if sorted(source.dtypes) != sorted(target.dtypes):
        raise Q.CheckFailed(f"columns differ: {source.dtypes} in the files, {target.dtypes} in the target")
    target = target.select(*source.columns)
    # Rows are compared one by one only where a day of a file differs.
    day = F.to_date("tpep_pickup_datetime")
    path = f"{work_dir(source.sparkSession, 'file-days')}/table"
    Q.differing_groups(source, target, [F.col("filename"), day], ["source_file", "day"]).write.parquet(path)
    days = source.sparkSession.read.parquet(path)
    suspect = days.where("differs").select("source_file", "day")
    sides = (source.withColumn("n", F.lit(1)).unionByName(target.withColumn("n", F.lit(-1)))
             .join(suspect, (F.col("filename") == F.col("source_file")) & day.eqNullSafe(F.col("day")), "left_semi"))
    unmatched = (sides.groupBy(*source.columns).agg(F.sum("n").alias("n")).groupBy(F.col("filename").alias("in_file"))
                 .agg(F.sum(F.greatest("n", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("extra")))
    files = days.groupBy("source_file").agg(F.sum("left_rows").alias("source_rows"), F.sum("right_rows").alias("target_rows"))
    return (files.join(unmatched, F.col("source_file") == F.col("in_file"), "left")
            .select("source_file", "source_rows", "target_rows", F.coalesce("missing", F.lit(0)).alias("missing_rows"),
                    F.coalesce("extra", F.lit(0)).alias("extra_rows"))
            .withColumn("matches", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)))


FHV_COLUMNS = ["source_file", "hvfhs_license_num", "dispatching_base_num", "pickup_datetime",
               "dropoff_datetime", "PULocationID", "DOLocationID", "SR_Flag"]


def reload_files(df: DataFrame, path: str, file_col: str = "source_file") -> None:
    """Delete+insert keyed on the file: every file present in ``df`` replaces all of its
    target rows; other files are untouched.

    The target is partitioned by file, so this is a dynamic partition overwrite:
    only the reloaded files' folders are rewritten.  Range partitioning on
    (file, pickup time) spreads a large file over several writing tasks.
    """
    write_partitioned(df, path, [file_col], spread_cols=["pickup_datetime"], dynamic=True)


def file_reload_delete_insert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every high-volume trip file, then reload the files of 2023 with delete+insert.

    The result equals the source: every file's rows exactly once, repeats included.
    """
    base = _run_root(spark, "file_reload_delete_insert", root)
    path = f"{base}/fhv_trips"
    fhv = read_table(spark, data_dir, FHV)
    reload_files(fhv, path)
    reload_files(fhv.filter(F.col("source_file").like("%2023-%")), path)
    return spark.read.parquet(path).select(*FHV_COLUMNS)


INCREMENTAL_COLUMNS = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                       "total_amount", "source_file"]


def incremental_trip_load(spark: SparkSession, data_dir: str, first_cutoff: str = "2023-01-01",
                          root: str | None = None) -> DataFrame:
    """Build the green trip table in full once (pickups before ``first_cutoff``), then add only
    records newer than the loaded cursor; a third run adds nothing."""
    base = _run_root(spark, "incremental_trip_load", root)
    path = f"{base}/green_trips"
    green = read_table(spark, data_dir, GREEN).select(*INCREMENTAL_COLUMNS)
    cursor = "lpep_pickup_datetime"
    L.load_incremental(green.filter(F.col(cursor) < F.lit(first_cutoff).cast("timestamp_ntz")),
                       path, cursor, full_refresh=True)
    L.load_incremental(green, path, cursor)
    L.load_incremental(green, path, cursor)
    return spark.read.parquet(path)


INCREMENTAL_TRIP_LOAD_SQL = """
WITH first AS (SELECT * FROM green_trips WHERE lpep_pickup_datetime < TIMESTAMP '2023-01-01')
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, total_amount, source_file
FROM first
UNION ALL
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, total_amount, source_file
FROM green_trips WHERE lpep_pickup_datetime > (SELECT max(lpep_pickup_datetime) FROM first)
"""

FILE_RELOAD_SQL = """
SELECT source_file, hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime,
       PULocationID, DOLocationID, SR_Flag FROM fhv_trips
"""
