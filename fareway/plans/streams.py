"""Streaming jobs over the ride topics, run end to end on a recorded topic.

Each job stages the recorded topic as an arrival-ordered replay, runs a
Structured Streaming query over it with a checkpoint until the replay is
drained (``availableNow``), and returns its sink table.  Pointed at a broker
stream instead, the same query functions run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareway.operators import relational as R
from fareway.operators import windows as W
from fareway.operators.loads import VersionedTable
from fareway.session import use_utc, work_dir
from fareway.sources.tables import RIDE_MESSAGES, YELLOW, read_table
from fareway.sources.topics import arrival_bounds, read_topic_stream, stage_topic_replay
from fareway.streaming import rides as RD
from fareway.streaming.sinks import BatchAppendSink, ReplaceSink, SumSink, UpsertSink

WINDOW_KEY = ["window_start", "PULocationID"]


class Replay:
    """A recorded topic staged for streaming, with the job's sink and checkpoint folders."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, root: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.base = root or work_dir(spark, name)
        self.records = read_table(spark, data_dir, RIDE_MESSAGES)
        self.bounds = arrival_bounds(self.records)
        self.topic = f"{self.base}/topic"
        self.checkpoint = f"{self.base}/checkpoint"

    def feed(self, first: int = 0, last: int | None = None) -> None:
        """Stage slices ``first..last``."""
        stage_topic_replay(self.records, self.topic, self.bounds, first, last)

    def stream(self) -> DataFrame:
        return read_topic_stream(self.spark, self.topic)

    def play(self, query: Callable[[DataFrame], DataFrame], sink, mode: str,
             first: int = 0, last: int | None = None) -> None:
        """Stage slices ``first..last`` one by one and let the query drain each before the next.

        Records thus arrive in order between micro-batches, while each slice is
        written and read by many tasks.
        """
        for n in range(first, len(self.bounds) if last is None else last + 1):
            self.feed(n, n)
            run_until_drained(query(self.stream()), sink, self.checkpoint, mode)


def run_until_drained(df: DataFrame, sink, checkpoint: str, mode: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming query through ``sink`` (a foreachBatch function).

    With ``processing_time`` unset it processes everything available and
    stops; otherwise (for example ``10 seconds``) it triggers on that interval until
    the returned query is stopped.
    """
    w = (df.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    q = w.start()
    if processing_time is None:
        q.awaitTermination()
    return q


# --------------------------------------------------------------- pass-through

PASSTHROUGH_COLUMNS = ["partition", "offset", "PULocationID", "DOLocationID", "trip_distance",
                       "total_amount", "pickup_datetime"]


#: Batch number of a backfill; a stream's own batches count from 0.
BACKFILL = -1


class PassthroughSink:
    """Decoded rides to the events table, undecodable records to a quarantine table."""

    def __init__(self, base: str):
        self.events = BatchAppendSink(f"{base}/ride_events")
        self.quarantine = BatchAppendSink(f"{base}/ride_quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.events(RD.decode_rides(batch), batch_id)
            self.quarantine(RD.quarantine(batch), batch_id)
        finally:
            batch.unpersist()


def ride_event_passthrough(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode every ride message and append it, pickup as a UTC timestamp, to the events table."""
    r = Replay(spark, data_dir, "ride_event_passthrough", root=root)
    sink = PassthroughSink(r.base)
    r.play(lambda topic: topic, sink, "append")
    return sink.events.read(spark, RD.decode_rides(r.records).schema).select(*PASSTHROUGH_COLUMNS)


def ride_outage_backfill(spark: SparkSession, data_dir: str, down: str = "2023-10-05 14:00:00",
                         up: str = "2023-10-05 18:00:00", root: str | None = None) -> DataFrame:
    """Fill the gap that an outage from ``down`` to ``up`` (UTC) left in the ride stream.

    The live job reads each partition up to its position at ``down``, stops, and later
    reads on from its position at ``up``.  The backfill brings the offsets between as
    a batch of its own, which replaces itself when run again.  A position is the
    smallest offset that arrived at or after a time, or the partition's end.
    """
    r = Replay(spark, data_dir, "ride_outage_backfill", root=root)
    rides = r.records.where("topic = 'rides'")

    def position(moment: str):
        arrived = F.col("timestamp") >= F.lit(f"{moment}+00:00").cast("timestamp")
        return F.coalesce(F.min(F.when(arrived, F.col("offset"))), F.max("offset") + 1)

    positions = rides.groupBy("partition").agg(position(down).alias("down_at"), position(up).alias("up_at"))
    placed = rides.join(positions, "partition")
    sink = PassthroughSink(r.base)
    for live in ("offset < down_at", "offset >= up_at"):
        placed.where(live).select(*rides.columns).write.mode("append").parquet(r.topic)
        run_until_drained(r.stream(), sink, r.checkpoint, "append")
    sink(placed.where("offset >= down_at AND offset < up_at").select(*rides.columns), BACKFILL)
    loaded_by = F.when(F.col("batch_id") == BACKFILL, "backfill").otherwise("live").alias("loaded_by")
    schema = T.StructType([*RD.decode_rides(r.records).schema]).add("batch_id", "integer")
    return spark.read.schema(schema).parquet(sink.events.path).select("partition", "offset", loaded_by, *PASSTHROUGH_COLUMNS[2:])


RIDE_DECODE_SQL = """
WITH r AS (SELECT "partition", "offset", decode(value) AS v FROM ride_messages
           WHERE topic = 'rides' AND json_valid(decode(value))
             AND json_type(decode(value)) = 'OBJECT')
SELECT "partition", "offset",
  CASE WHEN json_type(v, '$.PULocationID') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.PULocationID') AS INTEGER) END AS PULocationID,
  CASE WHEN json_type(v, '$.DOLocationID') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.DOLocationID') AS INTEGER) END AS DOLocationID,
  CASE WHEN json_type(v, '$.trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(v, '$.trip_distance') AS DOUBLE) END AS trip_distance,
  CASE WHEN json_type(v, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(v, '$.total_amount') AS DOUBLE) END AS total_amount,
  CASE WHEN json_type(v, '$.tpep_pickup_datetime') IN ('BIGINT', 'UBIGINT')
       THEN epoch_ms(CAST(json_extract(v, '$.tpep_pickup_datetime') AS BIGINT)) END AS pickup_datetime
FROM r
"""

HOURLY_ZONE_TOTALS_SQL = f"""
WITH d AS ({RIDE_DECODE_SQL})
SELECT date_trunc('hour', pickup_datetime) AS window_start, PULocationID,
       count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM d WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


# ------------------------------------------------------------ hourly upserts

def _hourly_totals(topic: DataFrame, delay: str | None = None) -> DataFrame:
    return RD.hourly_zone_revenue(RD.with_event_time(RD.decode_rides(topic), delay))


def start_hourly_zone_revenue(topic: DataFrame, table: str, checkpoint: str, every: str | None = "10 seconds") -> StreamingQuery:
    """Keep the hourly revenue per pickup zone in ``table`` up to date from a stream of topic records.

    A batch runs, and the position and open windows are saved, once per ``every``, until the returned
    query is stopped.  With None it takes what there is and ends.  A restart goes on from the checkpoint.
    """
    return run_until_drained(_hourly_totals(topic, RD.WATERMARK_DELAY), UpsertSink(table, WINDOW_KEY), checkpoint, "update", every)


def hourly_zone_revenue_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly trip count and revenue per pickup zone from the ride stream with a 5-second
    watermark, upserted on (window_start, PULocationID).  Late records of closed windows
    are dropped."""
    r = Replay(spark, data_dir, "hourly_zone_revenue_upsert", root=root)
    table = f"{r.base}/hourly_zone_revenue"
    for n in range(len(r.bounds)):
        r.feed(n, n)
        start_hourly_zone_revenue(r.stream(), table, r.checkpoint, every=None)
    return UpsertSink(table, WINDOW_KEY).read(spark, _hourly_totals(r.records).schema)


def late_event_correction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly per-zone ride counts where late records still correct published windows.

    Every micro-batch stores the sums over its own records, and the table adds them up.  So
    the stream keeps no state, however late records may come, and the result equals the
    batch aggregate.
    """
    r = Replay(spark, data_dir, "late_event_correction", root=root)

    def hours(topic: DataFrame) -> DataFrame:
        return RD.in_window(RD.decode_rides(topic), "1 hour")

    sink = SumSink(f"{r.base}/hourly_zone_revenue", WINDOW_KEY, {"num_trips": F.lit(1), "total_revenue": RD.exact("total_amount")})
    r.play(hours, sink, "append")
    return sink.read(spark, hours(r.records)).withColumn("total_revenue", F.col("total_revenue").cast("double"))


def hourly_upsert_restart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the hourly per-zone upsert job on the first part of the topic, stop it, feed
    the rest and restart it from the same checkpoint.

    The checkpoint holds the processed files and the open window state, so no
    record is counted twice and the final table equals an uninterrupted run.
    A last run under a new checkpoint starts over from the first record; its
    updates bring the same totals, so the table stays the same.
    """
    r = Replay(spark, data_dir, "hourly_upsert_restart", root=root)
    half = len(r.bounds) // 2
    sink = UpsertSink(f"{r.base}/hourly_zone_revenue", WINDOW_KEY)
    r.play(_hourly_totals, sink, "update", 0, half - 1)
    r.play(_hourly_totals, UpsertSink(sink.path, WINDOW_KEY), "update", half)
    run_until_drained(_hourly_totals(r.stream()), UpsertSink(sink.path, WINDOW_KEY), f"{r.base}/checkpoint_fresh", "update")
    return sink.read(spark, _hourly_totals(r.records).schema)


# ---------------------------------------------------- green-trip windows

def _green_events(topic: DataFrame) -> DataFrame:
    return RD.with_event_time(RD.decode_green(topic), RD.WATERMARK_DELAY, "event_time")


def five_minute_zone_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Green trips per pickup zone in 5-minute tumbling windows; each window is appended
    once, after the 5-second watermark closes it."""
    r = Replay(spark, data_dir, "five_minute_zone_counts", root=root)
    sink = BatchAppendSink(f"{r.base}/five_minute_zone_counts")

    def windows(topic: DataFrame) -> DataFrame:
        return RD.tumbling_zone_counts(_green_events(topic), "5 minutes")

    r.play(windows, sink, "append")
    return sink.read(spark, windows(r.records).schema)


def zone_session_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per pickup zone, sessions of green trips closing after more than 5 minutes without a
    trip, appended once the watermark passes their end."""
    r = Replay(spark, data_dir, "zone_session_counts", root=root)
    sink = BatchAppendSink(f"{r.base}/zone_sessions")

    def windows(topic: DataFrame) -> DataFrame:
        return RD.zone_sessions(_green_events(topic), "5 minutes")

    r.play(windows, sink, "append")
    return sink.read(spark, windows(r.records).schema)


def longest_zone_sessions(spark: SparkSession, data_dir: str, k: int = 10,
                          root: str | None = None) -> DataFrame:
    """The ``k`` longest green-trip sessions (end minus start), with zone and trip count.

    Reads the output of the session stream; ties by earlier start, then zone.
    """
    sessions = zone_session_counts(spark, data_dir, root)
    minutes = (F.unix_seconds("window_end") - F.unix_seconds("window_start")) / F.lit(60.0)
    ranked = sessions.withColumn("duration_minutes", minutes)
    return R.top_k(ranked, [F.col("duration_minutes").desc(), F.col("window_start").asc(),
                            F.col("PULocationID").asc_nulls_last()], k)


def hourly_tip_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Total tips per hour across all zones from the green-trip stream."""
    r = Replay(spark, data_dir, "hourly_tip_totals", root=root)
    sink = BatchAppendSink(f"{r.base}/hourly_tips")

    def windows(topic: DataFrame) -> DataFrame:
        return RD.tumbling_totals(_green_events(topic), "1 hour", "tip_amount", "total_tip")

    r.play(windows, sink, "append")
    return sink.read(spark, windows(r.records).schema)


def green_stream_running_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Drain the green-trip topic once, counting all messages, decodable ones, and long trips."""
    r = Replay(spark, data_dir, "green_stream_running_count", root=root)
    table = VersionedTable(spark, f"{r.base}/green_counts")
    r.play(RD.running_counts, ReplaceSink(table), "complete")
    return table.read()


GREEN_RUNNING_COUNT_SQL = """
WITH g AS (SELECT decode(value) AS v FROM ride_messages WHERE topic = 'green-trips'),
o AS (SELECT v, coalesce(json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT', false) AS obj FROM g)
SELECT count(*) AS messages, count(*) FILTER (WHERE obj) AS decoded,
       count(*) FILTER (WHERE obj AND d > 5.0) AS long_trips
FROM (SELECT *, CASE WHEN obj AND json_type(v, '$.trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN CAST(json_extract(v, '$.trip_distance') AS DOUBLE) END AS d FROM o)
"""


# --------------------------------------------------------- sliding windows

def sliding_hour_zone_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ride counts per pickup zone in 1-hour windows sliding every 15 minutes, with each
    zone's dense rank within its window (1 = busiest), over the whole topic.

    The stream counts each ride once, in its quarter of an hour; four quarters make a window.
    """
    r = Replay(spark, data_dir, "sliding_hour_zone_counts", root=root)

    def quarters(topic: DataFrame) -> DataFrame:
        return RD.in_window(RD.decode_rides(topic), "15 minutes")

    sink = SumSink(f"{r.base}/quarter_counts", WINDOW_KEY, {"num_trips": F.lit(1)})
    r.play(quarters, sink, "append")
    counts = RD.sliding_from_panes(sink.read(spark, quarters(r.records)), 4, 15)
    w = Window.partitionBy("window_start").orderBy(F.col("num_trips").desc())
    return counts.withColumn("rank_in_window", F.dense_rank().over(w))


SLIDING_HOUR_ZONE_COUNTS_SQL = f"""
WITH d AS ({RIDE_DECODE_SQL}),
e AS (SELECT PULocationID, pickup_datetime FROM d WHERE pickup_datetime IS NOT NULL),
w AS (SELECT PULocationID,
             time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - INTERVAL 15 MINUTE * k AS window_start
      FROM e, range(4) t(k)),
c AS (SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, PULocationID, count(*) AS num_trips
      FROM w GROUP BY 1, 2, 3)
SELECT *, CAST(dense_rank() OVER (PARTITION BY window_start ORDER BY num_trips DESC) AS INTEGER)
       AS rank_in_window
FROM c
"""


# ------------------------------------------------------------ summaries

def window_summary(hourly: DataFrame) -> DataFrame:
    """Per window: zones, trips, revenue and the busiest zone (ties: smallest id, NULL last),
    numbered by trips descending then window start."""
    best = F.min(F.struct((-F.col("num_trips")).alias("t"), F.col("PULocationID").isNull().alias("n"),
                          F.col("PULocationID").alias("z")))
    per = hourly.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("zones"), F.sum("num_trips").alias("trips"),
        F.sum("total_revenue").alias("revenue"), best.alias("b"))
    w = Window.orderBy(F.col("trips").desc(), F.col("window_start").asc())
    return per.select("window_start", "zones", "trips", "revenue", F.col("b.z").alias("busiest_zone"),
                      F.row_number().over(w).alias("rank"))


def stream_window_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Summarize the hourly per-zone stream output (late records included)."""
    return window_summary(late_event_correction(spark, data_dir, root))


STREAM_WINDOW_SUMMARY_SQL = f"""
WITH h AS ({HOURLY_ZONE_TOTALS_SQL}),
s AS (SELECT window_start, count(*) AS zones, sum(num_trips) AS trips, sum(total_revenue) AS revenue,
             arg_min(PULocationID, (-num_trips, PULocationID IS NULL, PULocationID)) AS busiest_zone
      FROM h GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, window_start) AS INTEGER) AS rank FROM s
"""


def watermark_delay_report(spark: SparkSession, data_dir: str, delays: tuple[int, ...] = (5, 10, 60, 600, 3600)) -> DataFrame:
    """What an hourly ride job would lose as late under each watermark delay, in seconds.

    A record is late if its hour had ended, by the delay or more, before the latest event time
    among all records that arrived ahead of it.
    """
    use_utc(spark)
    rides = RD.in_window(RD.decode_rides(read_table(spark, data_dir, RIDE_MESSAGES), keep=("timestamp",)), "1 hour")
    columns = rides.select("timestamp", "partition", "offset", "window_start", "PULocationID", "pickup_datetime",
                           RD.exact("total_amount").alias("amount"))
    seen = W.run_over_all(columns, ["timestamp", "partition", "offset"], {"newest": ("max", F.col("pickup_datetime"))}, before=True)
    behind = F.unix_micros("newest") - F.unix_micros("window_start") - F.lit(3_600_000_000)
    late = [F.coalesce(behind >= F.lit(d * 1_000_000), F.lit(False)) for d in delays]
    results = seen.groupBy("window_start", "PULocationID").agg(
        F.count("*").alias("records"),
        F.array(*[F.struct(F.lit(d).alias("delay_seconds"), F.count_if(x).alias("late"),
                           F.sum(F.when(x, F.col("amount"))).alias("revenue")) for d, x in zip(delays, late)]).alias("under"))
    return (results.select("records", F.inline("under")).groupBy("delay_seconds")
            .agg(F.sum("records").alias("total_records"), F.sum("late").alias("late_records"),
                 F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("late_revenue"),
                 F.count_if(F.col("late") > 0).alias("damaged_results")))


WATERMARK_DELAY_SQL = f"""
WITH d AS ({RIDE_DECODE_SQL}),
a AS (SELECT d.*, m."timestamp" AS arrival, date_trunc('hour', pickup_datetime) AS window_start
      FROM d JOIN ride_messages m ON m.topic = 'rides' AND m."partition" = d."partition" AND m."offset" = d."offset"
      WHERE pickup_datetime IS NOT NULL),
s AS (SELECT *, max(pickup_datetime) OVER (ORDER BY arrival, "partition", "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM a),
l AS (SELECT delay, s.*, coalesce(window_start + INTERVAL 1 HOUR <= newest - to_seconds(delay), false) AS late
      FROM s, unnest([5, 10, 60, 600, 3600]) t(delay))
SELECT CAST(delay AS INTEGER) AS delay_seconds, count(*) AS total_records, count(*) FILTER (WHERE late) AS late_records,
       coalesce(sum(total_amount) FILTER (WHERE late), 0) AS late_revenue,
       count(DISTINCT (window_start, coalesce(PULocationID, -1))) FILTER (WHERE late) AS damaged_results
FROM l GROUP BY 1
"""


# --------------------------------------------------------------- publish

def ride_event_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish every yellow trip as a ride message keyed by pickup zone.

    Messages are written with a topic's columns (topic, key, value as bytes);
    with the broker connector the same frame goes to ``write.format("kafka")``.
    Returns key and value as text, read back.
    """
    base = root or work_dir(spark, "ride_event_publish")
    msgs = RD.ride_messages(read_table(spark, data_dir, YELLOW))
    out = msgs.select(F.lit(RD.RIDES).alias("topic"), F.col("key").cast("binary").alias("key"),
                      F.col("value").cast("binary").alias("value"))
    out.write.mode("errorifexists").parquet(f"{base}/rides")
    back = spark.read.parquet(f"{base}/rides")
    return back.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
