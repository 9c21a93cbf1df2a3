"""Forecast of hourly pickups per zone from past trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.scalar import hour_start
from fareway.operators.relational import filter_time_range
from fareway.sources.tables import YELLOW, read_table

#: Days over which a level is averaged, and the whole weeks that make a year.
RECENT, YEAR = 28, 364


def daily_levels(trips: dict[dt.date, int], days: list[dt.date], split: dt.date) -> dict[dt.date, float]:
    """Trips expected on each day from ``split`` on, from daily counts before it.

    A day follows the four weeks around the same weekday a year earlier, scaled by how the last four
    weeks compare with theirs.  Without a year of history it follows the last four weeks.
    """
    def average(first: dt.date) -> float | None:
        span = [trips.get(first + dt.timedelta(days=i)) for i in range(RECENT) if first + dt.timedelta(days=i) < split]
        return sum(n or 0 for n in span) / len(span) if span and min(trips, default=split) <= first else None

    recent = average(split - dt.timedelta(days=RECENT)) or 0.0
    before = average(split - dt.timedelta(days=RECENT + YEAR))
    levels = {}
    for day in days:
        then = average(day - dt.timedelta(days=YEAR + RECENT // 2))
        levels[day] = recent * then / before if then is not None and before else recent
    return levels


def forecast_demand(trips: DataFrame, start: str, split: str, end: str, prior: float = 200.0) -> DataFrame:
    """Expected pickups per zone and clock hour of ``[split, end)``, from (zone, at) rows in ``[start, split)``.

    A zone's share of all trips, the level of the day and the share of the hour make the forecast.  Hours
    have a profile for each weekday, drawn towards the common one as by ``prior`` trips.  Columns: zone,
    pickup_hour, predicted_trips; one row for every zone seen and every hour.
    """
    spark, moment = trips.sparkSession, dt.datetime.fromisoformat
    past = filter_time_range(trips, "at", F.lit(start).cast("timestamp_ntz"), F.lit(split).cast("timestamp_ntz"))
    daily = {r["day"]: r["n"] for r in past.groupBy(F.to_date("at").alias("day")).agg(F.count("*").alias("n")).collect()}
    clock = {(r["d"], r["h"]): r["n"] for r in past.groupBy(F.dayofweek("at").alias("d"), F.hour("at").alias("h"))
             .agg(F.count("*").alias("n")).collect()}
    total = max(sum(daily.values()), 1)
    by_hour = [sum(clock.get((d, h), 0) for d in range(1, 8)) / total for h in range(24)]
    by_day = [sum(clock.get((d, h), 0) for h in range(24)) for d in range(8)]

    hours = [moment(split) + dt.timedelta(hours=i) for i in range(-(-(moment(end) - moment(split)) // dt.timedelta(hours=1)))]
    levels = daily_levels(daily, sorted({h.date() for h in hours}), moment(split).date())
    expected = []
    for hour in hours:
        d = hour.isoweekday() % 7 + 1
        share = (clock.get((d, hour.hour), 0) + prior * by_hour[hour.hour]) / (by_day[d] + prior)
        expected.append((hour, levels[hour.date()] * share))
    if not expected:
        return spark.createDataFrame([], "zone int, pickup_hour timestamp_ntz, predicted_trips double")
    calendar = (spark.createDataFrame(expected, "pickup_hour timestamp_ntz, all_zones double")
                .agg(F.collect_list(F.struct("pickup_hour", "all_zones"))).scalar())
    zones = past.groupBy("zone").agg((F.count("*") / total).alias("share"))
    return (zones.select("zone", "share", F.inline(calendar))
            .select("zone", "pickup_hour", (F.col("share") * F.col("all_zones")).alias("predicted_trips")))


def zone_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2022-01-01 00:00:00", split: str = "2023-12-01 00:00:00",
                         end: str = "2024-01-01 00:00:00") -> DataFrame:
    """Hourly yellow pickups per zone forecast for ``[split, end)``, beside what happened."""
    trips = read_table(spark, data_dir, YELLOW).select(F.col("PULocationID").alias("zone"), F.col("tpep_pickup_datetime").alias("at"))
    happened = (filter_time_range(trips, "at", F.lit(split).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
                .groupBy(F.col("zone").alias("in_zone"), hour_start("at").alias("in_hour")).agg(F.count("*").alias("trips")))
    forecast = forecast_demand(trips, start, split, end)
    return (forecast.join(happened, F.col("zone").eqNullSafe(F.col("in_zone")) & (F.col("pickup_hour") == F.col("in_hour")), "left")
            .select(F.col("zone").alias("PULocationID"), "pickup_hour", F.coalesce("trips", F.lit(0)).alias("trips"), "predicted_trips"))
