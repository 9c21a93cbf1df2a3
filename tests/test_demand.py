"""The demand forecast beats a flat one and never looks ahead."""

import datetime as dt

from pyspark.sql import functions as F

from fareway.plans import demand


def test_forecast_beats_the_flat_one(spark, data_root):
    rows = demand.zone_demand_forecast(spark, f"{data_root}/sf0.1").toPandas()
    trips = spark.read.parquet(f"{data_root}/sf0.1/yellow_trips.parquet").where(
        "tpep_pickup_datetime >= TIMESTAMP_NTZ '2022-01-01' AND tpep_pickup_datetime < TIMESTAMP_NTZ '2023-12-01'")
    zones = trips.select("PULocationID").distinct().count()
    assert len(rows) == zones * 31 * 24 == len(rows.drop_duplicates(["PULocationID", "pickup_hour"]))
    flat = trips.count() / zones / ((dt.datetime(2023, 12, 1) - dt.datetime(2022, 1, 1)).days * 24)
    assert rows["predicted_trips"].min() >= 0
    assert ((rows["predicted_trips"] - rows["trips"]) ** 2).mean() < ((flat - rows["trips"]) ** 2).mean()
    total = rows.assign(flat=flat).groupby("pickup_hour")[["predicted_trips", "trips", "flat"]].sum()
    assert ((total["predicted_trips"] - total["trips"]) ** 2).mean() < 0.5 * ((total["flat"] - total["trips"]) ** 2).mean()


def test_later_trips_change_no_prediction(spark):
    # Made-up trips: every hour for two months in one zone, every tenth in another, and some after the split.
    past = spark.range(24 * 60).select(F.when(F.col("id") % 10 == 0, 2).otherwise(1).alias("zone"),
                                       (F.lit("2023-10-02 00:30:00").cast("timestamp_ntz") + F.make_dt_interval(hours="id")).alias("at"))
    later = past.select("zone", (F.col("at") + F.make_dt_interval(days=F.lit(60))).alias("at"))
    span = ("2023-10-02 00:00:00", "2023-12-01 00:00:00", "2023-12-02 12:00:00")
    got = [{(r.zone, r.pickup_hour): r.predicted_trips for r in demand.forecast_demand(t, *span).collect()} for t in (past, past.unionByName(later))]
    assert got[0] == got[1] and len(got[0]) == 2 * 36
    assert abs(sum(got[0].values()) - 36) < 1
    assert demand.forecast_demand(past.limit(0), *span).count() == 0
