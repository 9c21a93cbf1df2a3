"""Batch reports over the monthly trip files.

Each report reads only the columns it needs (Spark prunes the Parquet scan),
aggregates before it joins, and joins the zone and payment lookups by
broadcast only after proving them small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.functions import scalar as S
from fareway.operators import relational as R
from fareway.operators import windows as W
from fareway.operators.tables import sink_parquet
from fareway.session import work_dir
from fareway.sources.tables import FHV, GREEN, YELLOW, ZONES, read_table

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge"]


def _month_start(c) -> F.Column:
    """First instant of the calendar month of a wall-clock timestamp (``timestamp_ntz``)."""
    return F.trunc(F.to_date(c), "month").cast("timestamp_ntz")


def _hour_start(c) -> F.Column:
    return S.hour_start(c)


def trips_by_service(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Yellow and green trips with their pickup and dropoff columns given shared names."""
    yellow = read_table(spark, data_dir, YELLOW).withColumnsRenamed(
        {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"})
    green = read_table(spark, data_dir, GREEN).withColumnsRenamed(
        {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"})
    return {"green": green, "yellow": yellow}


# ------------------------------------------------------------ monthly revenue

def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Revenue sums and averages per pickup zone, month and service."""
    sums = [F.sum(a).alias(f"revenue_monthly_{a.removesuffix('_amount') if a == 'fare_amount' else a}")
            for a in _AMOUNTS]
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          _month_start(F.col("pickup_datetime")).alias("revenue_month"),
                          "service_type")
            .agg(*sums,
                 F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def monthly_revenue_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Revenue by pickup zone, calendar month and service over all yellow and green trips.

    The two services are unioned over their common columns and tagged; every
    row counts (no cleaning).  The small result is written as one Parquet file,
    overwriting, and returned as read back.
    """
    trips = R.union_common_columns(trips_by_service(spark, data_dir), "service_type")
    report = monthly_revenue(trips)
    path = output or work_dir(spark, "monthly_revenue_report")
    sink_parquet(report, path, n_files=1, mode="overwrite")
    return spark.read.parquet(path)


MONTHLY_REVENUE_SQL = """
WITH trips AS (
  SELECT PULocationID, tpep_pickup_datetime AS pickup_datetime, 'yellow' AS service_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, passenger_count, trip_distance
  FROM yellow_trips
  UNION ALL
  SELECT PULocationID, lpep_pickup_datetime, 'green',
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, passenger_count, trip_distance
  FROM green_trips)
SELECT PULocationID AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare,
       sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax,
       sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM trips
GROUP BY 1, 2, 3
"""


# -------------------------------------------------------- hourly zone revenue

def hourly_zone_revenue_report(spark: SparkSession, data_dir: str,
                               since: str = "2020-01-01 00:00:00",
                               output: str | None = None) -> DataFrame:
    """Revenue and trip count per pickup hour and zone, green beside yellow, with zone attributes.

    Each service is aggregated on its own (partial aggregation keeps the
    shuffle to one row per hour and zone per task) and written; the two
    aggregates are full-outer joined on (hour, zone) and the zone lookup is
    broadcast onto the result.
    """
    base = output or work_dir(spark, "hourly_zone_revenue_report")
    since_ts = F.lit(since).cast("timestamp_ntz")
    parts = {}
    for service, df in trips_by_service(spark, data_dir).items():
        agg = (df.filter(F.col("pickup_datetime") >= since_ts)
               .groupBy(_hour_start(F.col("pickup_datetime")).alias("hour"),
                        F.col("PULocationID").alias("zone"))
               .agg(F.sum("total_amount").alias(f"{service}_amount"),
                    F.count(F.lit(1)).alias(f"{service}_number_records")))
        agg.write.mode("overwrite").parquet(f"{base}/revenue_{service}")
        parts[service] = spark.read.parquet(f"{base}/revenue_{service}")
    joined = R.join_full_outer(parts["green"], parts["yellow"], ["hour", "zone"])
    # Spark resolves names case-insensitively, so the lookup's 'Zone' is carried
    # under another name until the final projection.
    zones = read_table(spark, data_dir, ZONES).select(
        F.col("LocationID").alias("zone"), "Borough", F.col("Zone").alias("zone_name"),
        "service_zone")
    cols = ["hour", "zone", "green_amount", "green_number_records", "yellow_amount",
            "yellow_number_records", "Borough", "zone_name", "service_zone"]
    report = joined.join(zones, "zone", "inner").select(*cols)
    report.write.mode("overwrite").parquet(f"{base}/revenue_report")
    return spark.read.parquet(f"{base}/revenue_report")


HOURLY_ZONE_REVENUE_SQL = """
WITH g AS (
  SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
         sum(total_amount) AS green_amount, count(*) AS green_number_records
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2),
y AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone,
         sum(total_amount) AS yellow_amount, count(*) AS yellow_number_records
  FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2),
j AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
         green_amount, green_number_records, yellow_amount, yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.hour, j.zone, green_amount, green_number_records, yellow_amount, yellow_number_records,
       z.Borough, z.Zone AS zone_name, z.service_zone
FROM j JOIN taxi_zones z ON j.zone = z.LocationID
"""


# ---------------------------------------------------------- longest trip days

def daily_longest_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Pickup days ranked by their longest trip duration in hours, top ``k``.

    Negative durations count as they are; ties in value go to the earlier date.
    """
    y = read_table(spark, data_dir, YELLOW)
    per_day = y.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.max(S.duration("tpep_pickup_datetime", "tpep_dropoff_datetime", "hours"))
        .alias("max_duration_hours"))
    return R.top_k(per_day, [F.col("max_duration_hours").desc(), F.col("pickup_date").asc()], k)


DAILY_LONGEST_TRIPS_SQL = """
WITH d AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         max(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0)
           AS max_duration_hours
  FROM yellow_trips GROUP BY 1)
SELECT pickup_date, max_duration_hours,
       CAST(row_number() OVER (ORDER BY max_duration_hours DESC, pickup_date) AS INTEGER) AS rank
FROM d ORDER BY rank LIMIT 10
"""


# ------------------------------------------------------------ zone rankings

def zone_pickup_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zone names ranked by high-volume trip count, fewest first (dense rank).

    Trips are counted per location id first (partial aggregation), then the
    few hundred counts are joined to the lookup and summed per zone name.
    """
    per_id = (read_table(spark, data_dir, FHV).groupBy("PULocationID")
              .agg(F.count(F.lit(1)).alias("trips")))
    zones = read_table(spark, data_dir, ZONES).select(F.col("LocationID").alias("PULocationID"), "Zone")
    per_name = (per_id.join(zones, "PULocationID")
                .groupBy("Zone").agg(F.sum("trips").alias("trips")))
    return per_name.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("trips").asc())))


ZONE_PICKUP_RANKING_SQL = """
WITH c AS (
  SELECT z.Zone, count(*) AS trips
  FROM fhv_trips f JOIN taxi_zones z ON f.PULocationID = z.LocationID GROUP BY 1)
SELECT Zone, trips, CAST(dense_rank() OVER (ORDER BY trips) AS INTEGER) AS rank FROM c
"""


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pickup zone name, the dropoff zone name of its largest single tip.

    Trips are first reduced to the largest tip per pair of zone ids, so only those
    pairs meet the lookup.  ``min(struct(-tip, dropoff))`` per pickup zone then picks
    the largest tip and, among ties, the smallest dropoff name.
    """
    g = (read_table(spark, data_dir, GREEN).filter(F.col("tip_amount").isNotNull())
         .groupBy("PULocationID", "DOLocationID").agg(F.max("tip_amount").alias("tip_amount")))
    zones = read_table(spark, data_dir, ZONES).select("LocationID", "Zone")
    j = R.join_role_playing(g, zones, "LocationID",
                            {"PULocationID": "pu_", "DOLocationID": "do_"}, "inner")
    best = j.groupBy(F.col("pu_Zone").alias("pickup_zone")).agg(
        F.min(F.struct((-F.col("tip_amount")).alias("neg_tip"),
                       F.col("do_Zone").alias("zone"))).alias("best"))
    return best.select("pickup_zone", F.col("best.zone").alias("dropoff_zone"),
                       (-F.col("best.neg_tip")).alias("max_tip"))


TOP_TIP_DROPOFF_ZONE_SQL = """
WITH j AS (
  SELECT pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, g.tip_amount
  FROM green_trips g JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
  JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
  WHERE g.tip_amount IS NOT NULL),
m AS (SELECT pickup_zone, max(tip_amount) AS max_tip FROM j GROUP BY 1)
SELECT m.pickup_zone, min(j.dropoff_zone COLLATE "C") AS dropoff_zone, m.max_tip
FROM m JOIN j ON j.pickup_zone = m.pickup_zone AND j.tip_amount = m.max_tip
GROUP BY m.pickup_zone, m.max_tip
"""


def top_routes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent 'pickup / dropoff' zone-name pairs among green trips.

    A trip with either zone missing from the lookup has a NULL route; all such
    trips form one group.  Ties by route, NULL last.
    """
    g = read_table(spark, data_dir, GREEN).select("PULocationID", "DOLocationID")
    zones = read_table(spark, data_dir, ZONES).select("LocationID", "Zone")
    j = R.join_role_playing(g, zones, "LocationID",
                            {"PULocationID": "pu_", "DOLocationID": "do_"}, "left")
    counts = (j.groupBy(S.concat_strict("pu_Zone", F.lit(" / "), "do_Zone").alias("route"))
              .agg(F.count(F.lit(1)).alias("trips")))
    return R.top_k(counts, [F.col("trips").desc(), F.col("route").asc_nulls_last()], k)


TOP_ROUTES_SQL = """
WITH c AS (
  SELECT pz.Zone || ' / ' || dz.Zone AS route, count(*) AS trips
  FROM green_trips g LEFT JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID GROUP BY 1)
SELECT route, trips,
       CAST(row_number() OVER (ORDER BY trips DESC, route COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 5
"""


def top_dispatch_bases(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest dispatching bases as stored (case and spaces kept; NULL is a group)."""
    counts = (read_table(spark, data_dir, FHV).groupBy("dispatching_base_num")
              .agg(F.count(F.lit(1)).alias("trips")))
    return R.top_k(counts, [F.col("trips").desc(), F.col("dispatching_base_num").asc_nulls_last()], k)


TOP_DISPATCH_BASES_SQL = """
WITH c AS (SELECT dispatching_base_num, count(*) AS trips FROM fhv_trips GROUP BY 1)
SELECT dispatching_base_num, trips,
       CAST(row_number() OVER (ORDER BY trips DESC, dispatching_base_num COLLATE "C" ASC NULLS LAST)
            AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 5
"""


def late_trip_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each pickup month's yellow revenue grew as later files brought more of its trips.

    A trip that several files report counts in the first of them.  Columns: pickup_month, source_file,
    new_trips, new_revenue, revenue_to_date.
    """
    y = read_table(spark, data_dir, YELLOW)
    trips = y.groupBy(*[c for c in y.columns if c != "source_file"]).agg(F.min("source_file").alias("source_file"))
    amount = F.coalesce(F.col("total_amount").cast("decimal(28,8)"), F.lit(0))
    brought = (trips.groupBy(F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month").alias("pickup_month"), "source_file")
               .agg(F.count("*").alias("new_trips"), F.sum(amount).alias("new_revenue")))
    total = W.win_running_sum(brought, "new_revenue", ["pickup_month"], [F.col("source_file")], "revenue_to_date")
    return total.withColumns({c: F.col(c).cast("double") for c in ("new_revenue", "revenue_to_date")})


LATE_TRIP_RESTATEMENTS_SQL = """
WITH t AS (SELECT * EXCLUDE (source_file), min(source_file) AS source_file FROM yellow_trips GROUP BY ALL),
b AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, source_file, count(*) AS new_trips,
             sum(coalesce(total_amount, 0)) AS new_revenue FROM t GROUP BY 1, 2)
SELECT *, sum(new_revenue) OVER (PARTITION BY pickup_month ORDER BY source_file) AS revenue_to_date FROM b
"""


# --------------------------------------------------------- per-trip measures

def trip_duration_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each green trip's duration in minutes beside its pickup zone's exact 90th percentile."""
    g = read_table(spark, data_dir, GREEN).select(
        "PULocationID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
        S.duration("lpep_pickup_datetime", "lpep_dropoff_datetime", "minutes").alias("duration_minutes"))
    out = W.win_percentile_cont(g, "duration_minutes", 0.9, ["PULocationID"], "p90_minutes")
    return out.select("PULocationID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                      "duration_minutes", "p90_minutes")


TRIP_DURATION_P90_SQL = """
WITH d AS (
  SELECT PULocationID, lpep_pickup_datetime, lpep_dropoff_datetime,
         date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 60000000.0
           AS duration_minutes
  FROM green_trips)
SELECT PULocationID, lpep_pickup_datetime, lpep_dropoff_datetime, duration_minutes,
       quantile_cont(duration_minutes, 0.9) OVER (PARTITION BY PULocationID) AS p90_minutes
FROM d
"""


def second_highest_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, the trips ranked second by total amount (RANK with gaps, ties kept).

    A zone whose top amount is shared by several trips has no rank 2 and yields
    nothing.  Filtering on ``rank = 2`` lets Spark keep only each zone's top
    rows per task before the shuffle.
    """
    y = (read_table(spark, data_dir, YELLOW)
         .select("PULocationID", "tpep_pickup_datetime", "total_amount")
         .filter(F.col("total_amount").isNotNull()))
    return W.win_nth_ranked(y, ["PULocationID"], [F.col("total_amount").desc()], 2)


SECOND_HIGHEST_FARE_SQL = """
WITH r AS (
  SELECT PULocationID, tpep_pickup_datetime, total_amount,
         CAST(rank() OVER (PARTITION BY PULocationID ORDER BY total_amount DESC) AS INTEGER) AS rank
  FROM yellow_trips WHERE total_amount IS NOT NULL)
SELECT * FROM r WHERE rank = 2
"""


def zone_pickup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every yellow trip, minutes since the previous pickup in the same zone (NULL for the first).

    The per-zone ordering is split into pickup-hour buckets so that a busy zone
    is spread over many tasks; each bucket's first trip is patched with the
    last pickup of the zone's previous non-empty hour.
    """
    y = read_table(spark, data_dir, YELLOW).select("PULocationID", "tpep_pickup_datetime")
    prev = W.previous_in_key(y, "PULocationID", "tpep_pickup_datetime",
                             _hour_start(F.col("tpep_pickup_datetime")), "prev_pickup")
    return prev.select("PULocationID", "tpep_pickup_datetime",
                       S.duration("prev_pickup", "tpep_pickup_datetime", "minutes").alias("gap_minutes"))


ZONE_PICKUP_GAPS_SQL = """
SELECT PULocationID, tpep_pickup_datetime,
       date_diff('microsecond',
                 lag(tpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY tpep_pickup_datetime),
                 tpep_pickup_datetime) / 60000000.0 AS gap_minutes
FROM yellow_trips
"""


def predicted_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every green trip with the stand-in duration model, one Arrow batch at a time.

    The model (``predicted_duration = trip_distance * 5``) is applied by
    ``mapInPandas`` so that any per-batch Python model can replace it.
    """
    from fareway.operators.ml import batch_predict, stand_in_duration_model

    g = read_table(spark, data_dir, GREEN).select(
        "VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance")
    return batch_predict(g, stand_in_duration_model, "predicted_duration")


PREDICTED_TRIP_DURATION_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips
"""


# ----------------------------------------------------------------- counts

def trip_count_filters(spark: SparkSession, data_dir: str, month: str = "2022-11",
                       day: str = "2022-11-15",
                       bases: tuple[str, ...] = ("B61037", "B61074")) -> DataFrame:
    """Analyst counts in one pass per table: short trips in a month, trips on a day,
    zero fares, and high-volume trips from listed bases (exact match)."""
    start = dt.date.fromisoformat(month + "-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    pickup = F.col("tpep_pickup_datetime")
    in_month = (pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz"))
    fhv_count = (read_table(spark, data_dir, FHV)
                 .agg(F.count_if(F.col("dispatching_base_num").isin(list(bases)))).scalar())
    return read_table(spark, data_dir, YELLOW).agg(
        F.count_if(in_month & (F.col("trip_distance") <= 1)).alias("short_trips"),
        F.count_if(F.to_date(pickup) == F.lit(dt.date.fromisoformat(day))).alias("day_trips"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
        fhv_count.alias("base_trips"))


TRIP_COUNT_FILTERS_SQL = """
SELECT
  (SELECT count(*) FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2022-11-01'
     AND tpep_pickup_datetime < TIMESTAMP '2022-12-01' AND trip_distance <= 1) AS short_trips,
  (SELECT count(*) FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2022-11-15') AS day_trips,
  (SELECT count(*) FROM yellow_trips WHERE fare_amount = 0) AS zero_fare_trips,
  (SELECT count(*) FROM fhv_trips WHERE dispatching_base_num IN ('B61037', 'B61074')) AS base_trips
"""


def base_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct dispatching base (as stored) by the divisibility of its number."""
    bases = (read_table(spark, data_dir, FHV).select("dispatching_base_num")
             .filter(F.col("dispatching_base_num").isNotNull()).distinct())
    return bases.withColumn("base_id", S.base_code_label("dispatching_base_num"))


BASE_CODE_LABELS_SQL = """
WITH b AS (SELECT DISTINCT dispatching_base_num FROM fhv_trips WHERE dispatching_base_num IS NOT NULL),
n AS (SELECT dispatching_base_num, TRY_CAST(substr(trim(dispatching_base_num), 2) AS BIGINT) AS n FROM b)
SELECT dispatching_base_num,
       CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END) || lower(format('{:03x}', n))
       END AS base_id
FROM n
"""


def approx_distinct_routes(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct (pickup, dropoff) zone pairs per pickup month.

    A HyperLogLog sketch per month (``lg_k`` = log2 of its buckets; 14 gives
    about 0.8% standard error in 8 KB).  Sketches merge across tasks, and while
    a month has few distinct routes the sketch still lists them exactly.
    """
    y = read_table(spark, data_dir, YELLOW)
    route = (F.coalesce(F.col("PULocationID").cast("bigint"), F.lit(-1)) * F.lit(1 << 32)
             + F.coalesce(F.col("DOLocationID").cast("bigint"), F.lit(-1)))
    return (y.groupBy(F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(route, lg_k)).alias("distinct_routes")))


def monthly_service_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup month, one column per service (0 when a service has none).

    Each table is counted per month on its own; only those small counts are
    unioned and pivoted.
    """
    counts = None
    for service, table, col in (("yellow", YELLOW, "tpep_pickup_datetime"),
                                ("green", GREEN, "lpep_pickup_datetime"),
                                ("fhv", FHV, "pickup_datetime")):
        c = (read_table(spark, data_dir, table)
             .groupBy(F.trunc(F.to_date(col), "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("trips")).withColumn("service", F.lit(service)))
        counts = c if counts is None else counts.unionByName(c)
    piv = R.reshape_pivot(counts, ["month"], "service", ["yellow", "green", "fhv"], F.sum("trips"))
    return piv.select("month", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s)
                                 for s in ("yellow", "green", "fhv")])


MONTHLY_SERVICE_PIVOT_SQL = """
WITH u AS (
  SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, 'yellow' AS s FROM yellow_trips
  UNION ALL SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS DATE), 'green' FROM green_trips
  UNION ALL SELECT CAST(date_trunc('month', pickup_datetime) AS DATE), 'fhv' FROM fhv_trips)
SELECT month, count(*) FILTER (WHERE s = 'yellow') AS yellow, count(*) FILTER (WHERE s = 'green') AS green,
       count(*) FILTER (WHERE s = 'fhv') AS fhv
FROM u GROUP BY month
"""


def daily_trips_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily yellow trips per pickup zone with a running total and a 7-row moving average.

    The windows run over the per-day counts (zones x days rows), never over trips.
    """
    daily = (read_table(spark, data_dir, YELLOW)
             .groupBy("PULocationID", F.to_date("tpep_pickup_datetime").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips")))
    order = [F.col("pickup_date")]
    out = W.win_running_sum(daily, "trips", ["PULocationID"], order, "running_trips")
    out = W.win_moving_avg(out, "trips", ["PULocationID"], order, 7, "moving_avg_7")
    return out.select("PULocationID", "pickup_date", "trips",
                      F.col("running_trips").cast("bigint").alias("running_trips"), "moving_avg_7")


DAILY_TRIPS_RUNNING_STATS_SQL = """
WITH d AS (
  SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
  FROM yellow_trips GROUP BY 1, 2)
SELECT PULocationID, pickup_date, trips,
       CAST(sum(trips) OVER (PARTITION BY PULocationID ORDER BY pickup_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_trips,
       avg(trips) OVER (PARTITION BY PULocationID ORDER BY pickup_date
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7
FROM d
"""


def trip_freshness_check(spark: SparkSession, data_dir: str,
                         now: str = "2024-01-01 06:00:00",
                         warn_after_hours: float = 6, error_after_hours: float = 12) -> DataFrame:
    """Grade the age of the newest pickup in each trip table against the supplied clock."""
    from fareway.operators.quality import check_freshness

    parts = None
    for table, col in ((YELLOW, "tpep_pickup_datetime"), (GREEN, "lpep_pickup_datetime"),
                       (FHV, "pickup_datetime")):
        r = check_freshness(read_table(spark, data_dir, table), col, warn_after_hours,
                            error_after_hours, now).withColumn("table_name", F.lit(table))
        parts = r if parts is None else parts.unionByName(r)
    return parts.select("table_name", "newest", "age_hours", "status")


TRIP_FRESHNESS_SQL = """
WITH n AS (
  SELECT 'yellow_trips' AS table_name, max(tpep_pickup_datetime) AS newest FROM yellow_trips
  UNION ALL SELECT 'green_trips', max(lpep_pickup_datetime) FROM green_trips
  UNION ALL SELECT 'fhv_trips', max(pickup_datetime) FROM fhv_trips),
a AS (SELECT table_name, newest,
        date_diff('microsecond', newest, TIMESTAMP '2024-01-01 06:00:00') / 3600000000.0 AS age_hours FROM n)
SELECT table_name, newest, age_hours,
       CASE WHEN age_hours > 12 THEN 'error' WHEN age_hours > 6 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""


# ------------------------------------------------------------- dimensions

VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}


def zone_and_vendor_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension with snake_case names, and the vendors present in trips with their names."""
    zones = read_table(spark, data_dir, ZONES).select(
        F.lit("zone").alias("kind"), F.col("LocationID").alias("id"), F.col("Zone").alias("name"),
        F.col("Borough").alias("borough"), F.col("service_zone"))
    vendor_ids = (read_table(spark, data_dir, YELLOW).select("VendorID")
                  .unionByName(read_table(spark, data_dir, GREEN).select("VendorID"))
                  .filter(F.col("VendorID").isNotNull()).distinct())
    vendors = vendor_ids.select(
        F.lit("vendor").alias("kind"), F.col("VendorID").alias("id"),
        S.decode("VendorID", VENDOR_NAMES).alias("name"),
        F.lit(None).cast("string").alias("borough"), F.lit(None).cast("string").alias("service_zone"))
    return zones.unionByName(vendors)


ZONE_AND_VENDOR_DIMENSIONS_SQL = """
SELECT 'zone' AS kind, LocationID AS id, Zone AS name, Borough AS borough, service_zone FROM taxi_zones
UNION ALL
SELECT 'vendor', v, CASE v WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                          WHEN 4 THEN 'Unknown/Other' END, NULL, NULL
FROM (SELECT DISTINCT VendorID AS v FROM (SELECT VendorID FROM yellow_trips UNION ALL
      SELECT VendorID FROM green_trips) WHERE VendorID IS NOT NULL)
"""


# ------------------------------------------------------------ more rankings

def longest_distance_days(spark: SparkSession, data_dir: str, k: int = 10,
                          max_distance: float = 100.0) -> DataFrame:
    """Pickup days ranked by their longest trip distance under ``max_distance`` miles, top ``k``.

    Also reports the overall maximum beside each day.  Ties in distance go to
    the earlier date.
    """
    y = read_table(spark, data_dir, YELLOW).filter(F.col("trip_distance") < max_distance)
    per_day = y.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_distance"))
    top = R.top_k(per_day, [F.col("max_distance").desc(), F.col("pickup_date").asc()], k)
    overall = y.agg(F.max("trip_distance")).scalar()
    return top.withColumn("overall_max_distance", overall)


LONGEST_DISTANCE_DAYS_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_distance
           FROM yellow_trips WHERE trip_distance < 100 GROUP BY 1)
SELECT pickup_date, max_distance,
       CAST(row_number() OVER (ORDER BY max_distance DESC, pickup_date) AS INTEGER) AS rank,
       (SELECT max(trip_distance) FROM yellow_trips WHERE trip_distance < 100) AS overall_max_distance
FROM d ORDER BY rank LIMIT 10
"""


def zone_revenue_ranking_by_day(spark: SparkSession, data_dir: str, day: str = "2022-11-15",
                                k: int = 10) -> DataFrame:
    """Pickup zone names ranked by one day's total revenue (yellow and green), top ``k``.

    Zones without trips that day do not appear; equal names from different
    zones are one group.  Ties by name.
    """
    d = F.lit(dt.date.fromisoformat(day))
    parts = [df.filter(F.to_date("pickup_datetime") == d).select("PULocationID", "total_amount")
             for df in trips_by_service(spark, data_dir).values()]
    per_id = parts[0].unionByName(parts[1]).groupBy("PULocationID").agg(F.sum("total_amount").alias("revenue"))
    zones = read_table(spark, data_dir, ZONES).select(F.col("LocationID").alias("PULocationID"), "Zone")
    per_name = per_id.join(zones, "PULocationID").groupBy("Zone").agg(
        F.sum("revenue").alias("revenue"))
    return R.top_k(per_name, [F.col("revenue").desc(), F.col("Zone").asc()], k)


ZONE_REVENUE_RANKING_BY_DAY_SQL = """
WITH t AS (SELECT PULocationID, total_amount FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2022-11-15'
           UNION ALL
           SELECT PULocationID, total_amount FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2022-11-15'),
c AS (SELECT z.Zone, sum(total_amount) AS revenue FROM t JOIN taxi_zones z ON t.PULocationID = z.LocationID GROUP BY 1)
SELECT Zone, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, Zone COLLATE "C") AS INTEGER) AS rank
FROM c ORDER BY rank LIMIT 10
"""
