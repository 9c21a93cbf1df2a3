"""Physical-plan properties that matter at scale: pruning, pushdown, broadcast, partial limits."""

import re

from pyspark.sql import functions as F

from fareway.plans import trip_models, trip_reports
from fareway.sources.tables import YELLOW, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reads_only_its_partitions(spark, sf001, scratch):
    path = f"{scratch}/by_day"
    trip_models.write_day_partitioned_trips(spark, sf001, path)
    df = trip_models.vendors_in_date_range(spark, sf001, table=path)
    plan = _plan(df)
    part = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert re.search(r"pickup_date#\d+ >= 2022-03-01", part) and re.search(r"pickup_date#\d+ <= 2022-03-15", part)


def test_report_scan_reads_only_needed_columns(spark, sf001):
    from fareway.operators.relational import union_common_columns
    trips = union_common_columns(trip_reports.trips_by_service(spark, sf001), "service_type")
    plan = _plan(trip_reports.monthly_revenue(trips))
    assert "ReadSchema: struct<" in plan
    assert "store_and_fwd_flag" not in plan and "RatecodeID" not in plan


def test_zone_lookup_is_broadcast(spark, sf001):
    plan = _plan(trip_reports.top_routes(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_second_rank_limits_groups_before_shuffle(spark, sf001):
    df = trip_reports.second_highest_fare_by_zone(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_filters_are_pushed_to_the_scan(spark, sf001):
    df = read_table(spark, sf001, YELLOW).filter(F.col("fare_amount") == 0).select("VendorID")
    assert "PushedFilters: [IsNotNull(fare_amount), EqualTo(fare_amount,0.0)]" in _plan(df)


def test_native_jobs_have_no_python_evaluation(spark, sf001):
    for df in (trip_reports.base_code_labels(spark, sf001), trip_reports.zone_pickup_gaps(spark, sf001),
               trip_reports.top_tip_dropoff_zone(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "MapInPandas" in _plan(trip_reports.predicted_trip_duration(spark, sf001))


def test_hot_key_operators_combine_before_the_shuffle(spark):
    from fareway.operators import windows as W
    # One key holds a third of the rows.
    df = spark.range(3000).select((F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))).alias("k"),
                                  (F.col("id") % 97).alias("v"))
    dedup = _plan(W.dedup_latest(df, ["k"], ["v"]))
    assert "partial_max" in dedup and dedup.index("partial_max") > dedup.index("Exchange")
    pct = _plan(W.win_percentile_cont(df, "v", 0.9, ["k"], "p"))
    # The rows stay where they are; each group's percentile comes to them.
    assert "BroadcastHashJoin" in pct and "hashpartitioning" not in pct
