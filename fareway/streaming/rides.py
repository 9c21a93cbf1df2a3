"""Ride-topic decoding and the event-time aggregations run on it.

All functions take and return DataFrames, so the same code runs on a stream
(``readStream``) and on a recorded batch of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions import json as J
from fareway.functions import scalar as S
from fareway.schemas import GREEN_RIDE_EVENT, RIDE_EVENT

RIDES = "rides"
GREEN_TRIPS = "green-trips"
WATERMARK_DELAY = "5 seconds"


def _text(records: DataFrame) -> DataFrame:
    return records.withColumn("_text", F.col("value").cast("string"))


def decode_rides(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ride messages that are JSON objects, typed; pickup epoch milliseconds become a UTC instant.

    Fields are read by name; a missing or wrongly typed field is NULL.
    Columns: partition, offset, PULocationID, DOLocationID, trip_distance,
    total_amount, pickup_datetime, and those of the record named in ``keep``.
    """
    t = _text(records.filter(F.col("topic") == RIDES))
    ok = t.filter(J.is_json_object(F.col("_text")))
    d = ok.select("partition", "offset", *keep, J.decode_json(F.col("_text"), RIDE_EVENT).alias("e"))
    return d.select("partition", "offset", "e.PULocationID", "e.DOLocationID", "e.trip_distance",
                    "e.total_amount",
                    S.instant_from_millis(F.col("e.tpep_pickup_datetime")).alias("pickup_datetime"), *keep)


def quarantine(records: DataFrame, topic: str = RIDES) -> DataFrame:
    """Records of ``topic`` whose value is not a JSON object, with their position and raw text."""
    t = _text(records.filter(F.col("topic") == topic))
    return t.filter(~J.is_json_object(F.col("_text"))).select(
        "topic", "partition", "offset", F.col("_text").alias("raw"))


def decode_green(records: DataFrame) -> DataFrame:
    """Green-trip messages that are JSON objects, with ``event_time`` = pickup text read as UTC.

    Records without a parseable pickup time are dropped.
    """
    t = _text(records.filter(F.col("topic") == GREEN_TRIPS))
    ok = t.filter(J.is_json_object(F.col("_text")))
    d = ok.select(J.decode_json(F.col("_text"), GREEN_RIDE_EVENT).alias("e")).select("e.*")
    d = d.withColumn("event_time", S.instant_from_utc_text(F.col("lpep_pickup_datetime")))
    return d.filter(F.col("event_time").isNotNull())


def with_event_time(rides: DataFrame, delay: str | None = WATERMARK_DELAY,
                    time_col: str = "pickup_datetime") -> DataFrame:
    """Drop records without event time and, if ``delay`` is given, trail a watermark by it.

    With a watermark, a record whose window already closed is dropped; without
    one every record counts (state then grows without bound).
    """
    out = rides.filter(F.col(time_col).isNotNull())
    return out.withWatermark(time_col, delay) if delay else out


def exact(amount: str) -> Column:
    """An amount as a decimal, so that sums do not depend on the order of records."""
    return F.col(amount).try_cast("decimal(28,8)")


def hourly_zone_revenue(rides: DataFrame, time_col: str = "pickup_datetime") -> DataFrame:
    """Trips and revenue per pickup zone in 1-hour tumbling windows."""
    return (rides.groupBy(F.window(time_col, "1 hour").alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"), F.sum(exact("total_amount")).cast("double").alias("total_revenue"))
            .select(F.col("w.start").alias("window_start"), "PULocationID", "num_trips", "total_revenue"))


def in_window(rides: DataFrame, size: str, time_col: str = "pickup_datetime") -> DataFrame:
    """Records with an event time, and the start of the window of ``size`` that each falls in."""
    return rides.filter(F.col(time_col).isNotNull()).withColumn("window_start", F.window(time_col, size)["start"])


def tumbling_zone_counts(events: DataFrame, size: str, time_col: str = "event_time") -> DataFrame:
    """Trips per pickup zone in tumbling windows of ``size``."""
    return (events.groupBy(F.window(time_col, size).alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "PULocationID", "num_trips"))


def tumbling_totals(events: DataFrame, size: str, col: str, name: str,
                    time_col: str = "event_time") -> DataFrame:
    """SUM(col) over all zones in tumbling windows of ``size``."""
    return (events.groupBy(F.window(time_col, size).alias("w")).agg(F.sum(col).alias(name))
            .select(F.col("w.start").alias("window_start"), name))


def sliding_from_panes(panes: DataFrame, panes_per_window: int, minutes: int) -> DataFrame:
    """Trips per pickup zone in overlapping windows, from counts per pane of ``minutes``.

    A window starts at every pane and covers ``panes_per_window`` of them, so each pane's
    count is added to as many windows, and each record was counted once.
    """
    step = F.make_dt_interval(mins=F.lit(minutes))
    starts = F.transform(F.sequence(F.lit(0), F.lit(panes_per_window - 1)), lambda k: F.col("window_start") - step * k)
    return (panes.select(F.explode(starts).alias("window_start"), "PULocationID", "num_trips")
            .groupBy("window_start", "PULocationID").agg(F.sum("num_trips").alias("num_trips"))
            .select("window_start", (F.col("window_start") + step * panes_per_window).alias("window_end"), "PULocationID", "num_trips"))


def zone_sessions(events: DataFrame, gap: str, time_col: str = "event_time") -> DataFrame:
    """Per pickup zone, sessions that close after more than ``gap`` without a trip.

    A session ends at its last trip plus the gap.
    """
    return (events.groupBy(F.session_window(time_col, gap).alias("s"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("s.start").alias("window_start"), F.col("s.end").alias("window_end"),
                    "PULocationID", "num_trips"))


def running_counts(records: DataFrame, min_distance: float = 5.0) -> DataFrame:
    """All green-trip records, those that are JSON objects, and those with distance above ``min_distance``.

    A missing distance counts as 0; a non-numeric one is not long.
    """
    t = _text(records.filter(F.col("topic") == GREEN_TRIPS))
    is_obj = J.is_json_object(F.col("_text"))
    dist = J.decode_json(F.col("_text"), GREEN_RIDE_EVENT).getField("trip_distance")
    return t.agg(F.count(F.lit(1)).alias("messages"), F.count_if(is_obj).alias("decoded"),
                 F.count_if(is_obj & (F.coalesce(dist, F.lit(0.0)) > min_distance)).alias("long_trips"))


def ride_messages(trips: DataFrame, pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Ride messages for trip rows: key = pickup zone as text, value = JSON ride event.

    The wall-clock pickup is read as UTC and sent as epoch milliseconds; NULL
    and NaN fields are written as JSON null.
    """
    value = J.encode_json({
        "PULocationID": F.col("PULocationID"), "DOLocationID": F.col("DOLocationID"),
        "trip_distance": J.nan_to_null(F.col("trip_distance")),
        "total_amount": J.nan_to_null(F.col("total_amount")),
        "tpep_pickup_datetime": S.wall_clock_epoch_millis(F.col(pickup_col)),
    })
    return trips.select(F.col("PULocationID").cast("string").alias("key"), value.alias("value"))
