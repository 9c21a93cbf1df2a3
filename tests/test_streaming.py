"""Stream jobs on small made-up topics, and bound checks on the recorded topic."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fareway.plans import streams
from fareway.sources.topics import read_topic_stream, stage_topic_replay
from fareway.streaming import rides as RD
from fareway.streaming.sinks import BatchAppendSink, SumSink, UpsertSink
from tests.helpers import duckdb_over

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _ride(offset: int, zone: int, pickup_seconds: int, arrival_seconds: int):
    # A made-up ride message for the test.
    value = json.dumps({"PULocationID": zone, "DOLocationID": 1, "trip_distance": 1.0, "total_amount": 10.0,
                        "tpep_pickup_datetime": int((T0.timestamp() + pickup_seconds) * 1000)})
    return ("rides", 0, offset, str(zone).encode(), value.encode(),
            T0 + dt.timedelta(seconds=arrival_seconds), 0)


def _topic(spark, events):
    return spark.createDataFrame(events, "topic string, partition int, offset bigint, key binary, value binary, "
                                         "timestamp timestamp, timestampType int")


def _one_per_batch(spark, scratch, events):
    """Stage one record per replay slice, so each arrives in its own micro-batch."""
    recs = _topic(spark, events)
    bounds = [(T0 + dt.timedelta(seconds=e[5].timestamp() - T0.timestamp()),
               T0 + dt.timedelta(seconds=e[5].timestamp() - T0.timestamp() + 0.5)) for e in events]
    folder = f"{scratch}/topic"
    stage_topic_replay(recs, folder, bounds)
    return read_topic_stream(spark, folder, files_per_batch=1)


def _ten_second_counts(rides):
    return (rides.groupBy(F.window("pickup_datetime", "10 seconds").alias("w"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("n")).select(F.col("w.start").alias("window_start"), "PULocationID", "n"))


def _run(df, sink, ckpt, mode):
    streams.run_until_drained(df, sink, ckpt, mode)


def test_late_record_is_dropped_by_watermark_but_corrected_without_one(spark, scratch):
    # Events at seconds 7, 16, 40, 4 (late) and 70, one per micro-batch.
    events = [_ride(i, 1, s, 100 + i) for i, s in enumerate([7, 16, 40, 4, 70])]
    stream = _one_per_batch(spark, scratch, events)
    rides = RD.decode_rides(stream)

    append_sink, schema = BatchAppendSink(f"{scratch}/append"), _ten_second_counts(rides).schema
    _run(_ten_second_counts(RD.with_event_time(rides, "5 seconds")), append_sink, f"{scratch}/c1", "append")
    first = [r.n for r in append_sink.read(spark, schema).filter(F.col("window_start") == T0).collect()]
    assert first == [1]

    table = UpsertSink(f"{scratch}/upsert", ["window_start", "PULocationID"])
    _run(_ten_second_counts(RD.with_event_time(rides, None)), table, f"{scratch}/c2", "update")
    corrected = [r.n for r in table.read(spark, schema).filter(F.col("window_start") == T0).collect()]
    assert corrected == [2]


def test_session_gap_of_exactly_the_gap_stays_in_session(spark, scratch):
    events = [_ride(i, 7, s, s) for i, s in enumerate([0, 300, 601, 2000])]
    stream = _one_per_batch(spark, scratch, events)
    rides = RD.with_event_time(RD.decode_rides(stream), "5 seconds").withColumnRenamed("pickup_datetime",
                                                                                      "event_time")
    sink = BatchAppendSink(f"{scratch}/sessions")
    sessions = RD.zone_sessions(rides, "5 minutes")
    _run(sessions, sink, f"{scratch}/c", "append")
    got = sorted((r.window_start, r.window_end, r.num_trips) for r in sink.read(spark, sessions.schema).collect())

    def t(s):
        return (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)

    assert got[:2] == [(t(0), t(600), 2), (t(601), t(901), 1)]


def _batch_hourly(spark, sf_dir):
    from fareway.sources.tables import RIDE_MESSAGES, read_table
    rides = RD.decode_rides(read_table(spark, sf_dir, RIDE_MESSAGES)).filter("pickup_datetime IS NOT NULL")
    return RD.hourly_zone_revenue(rides)


def test_watermarked_upsert_lies_between_bounds(spark, sf001):
    got = {(r.window_start, r.PULocationID): r.num_trips
           for r in streams.hourly_zone_revenue_upsert(spark, sf001).collect()}
    full = {(r.window_start, r.PULocationID): r.num_trips for r in _batch_hourly(spark, sf001).collect()}
    assert got and set(got) <= set(full)
    assert all(1 <= n <= full[k] for k, n in got.items())
    assert sum(got.values()) >= 0.95 * sum(full.values())


def test_restart_equals_uninterrupted_run(spark, sf001):
    a = streams.hourly_upsert_restart(spark, sf001)
    b = streams.late_event_correction(spark, sf001)

    def key(r):
        return (r[0], r[1] if r[1] is not None else -1)

    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_five_minute_counts_within_bounds(spark, sf001):
    from fareway.sources.tables import RIDE_MESSAGES, read_table
    got = streams.five_minute_zone_counts(spark, sf001).collect()
    events = RD.decode_green(read_table(spark, sf001, RIDE_MESSAGES))
    full = {(r.window_start, r.PULocationID): r.num_trips
            for r in RD.tumbling_zone_counts(events, "5 minutes").collect()}
    final_wm = events.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=5)
    assert len({(r.window_start, r.PULocationID) for r in got}) == len(got)
    for r in got:
        assert r.window_end <= final_wm
        assert 1 <= r.num_trips <= full[(r.window_start, r.PULocationID)]
    # Few records come so late that their window has closed.
    closed = sum(n for (start, _), n in full.items() if start + dt.timedelta(minutes=5) <= final_wm)
    assert sum(r.num_trips for r in got) >= 0.95 * closed


def test_published_messages_parse_back(spark, sf001):
    from fareway.sources.tables import YELLOW, read_table
    out = streams.ride_event_publish(spark, sf001).collect()
    src = read_table(spark, sf001, YELLOW).collect()
    assert len(out) == len(src)
    parsed = [json.loads(r.value) for r in out]
    assert all(set(p) == {"PULocationID", "DOLocationID", "trip_distance", "total_amount",
                          "tpep_pickup_datetime"} for p in parsed)
    assert all(r.key == str(json.loads(r.value)["PULocationID"]) for r in out)
    want = sorted(int(s.tpep_pickup_datetime.replace(tzinfo=UTC).timestamp() * 1000) for s in src)
    assert sorted(p["tpep_pickup_datetime"] for p in parsed) == want


def test_sessions_lie_inside_all_record_sessions(spark, sf001):
    from fareway.sources.tables import RIDE_MESSAGES, read_table
    got = streams.zone_session_counts(spark, sf001).collect()
    events = RD.decode_green(read_table(spark, sf001, RIDE_MESSAGES))
    full = RD.zone_sessions(events, "5 minutes").collect()
    final_wm = events.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=5)
    by_zone = {}
    for s in full:
        by_zone.setdefault(s.PULocationID, []).append(s)
    assert got
    for r in got:
        assert r.window_end <= final_wm
        outer = [s for s in by_zone[r.PULocationID]
                 if s.window_start <= r.window_start and r.window_end <= s.window_end]
        assert len(outer) == 1 and r.num_trips <= outer[0].num_trips
    assert sum(r.num_trips for r in got) >= 0.95 * sum(s.num_trips for s in full if s.window_end <= final_wm)


def test_hourly_tips_at_most_all_records(spark, sf001):
    from fareway.sources.tables import RIDE_MESSAGES, read_table
    got = streams.hourly_tip_totals(spark, sf001).collect()
    events = RD.decode_green(read_table(spark, sf001, RIDE_MESSAGES))
    full = {r.window_start: r.total_tip for r in RD.tumbling_totals(events, "1 hour", "tip_amount", "total_tip").collect()}
    final_wm = events.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=5)
    assert got
    for r in got:
        assert r.window_start + dt.timedelta(hours=1) <= final_wm
        assert r.total_tip <= full[r.window_start] + 1e-9
    closed = sum(tip for start, tip in full.items() if start + dt.timedelta(hours=1) <= final_wm)
    assert sum(r.total_tip for r in got) >= 0.95 * closed


def test_passthrough_restart_has_no_loss_or_repeats(spark, sf001, scratch):
    from fareway.sources.tables import RIDE_MESSAGES, read_table
    r = streams.Replay(spark, sf001, "passthrough", root=scratch)
    sink = streams.PassthroughSink(r.base)
    half = len(r.bounds) // 2
    r.feed(0, half - 1)
    streams.run_until_drained(r.stream(), sink, r.checkpoint, "append")
    r.feed(half)
    streams.run_until_drained(r.stream(), sink, r.checkpoint, "append")
    want = RD.decode_rides(read_table(spark, sf001, RIDE_MESSAGES))
    got = sink.events.read(spark, want.schema).select(*streams.PASSTHROUGH_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = RD.quarantine(read_table(spark, sf001, RIDE_MESSAGES))
    assert sink.quarantine.read(spark, bad.schema).count() == bad.count()


def test_longest_sessions_are_the_top_of_all_sessions(spark, sf001):
    top = streams.longest_zone_sessions(spark, sf001, k=5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    durations = [r.duration_minutes for r in top]
    assert durations == sorted(durations, reverse=True) and all(d >= 5 for d in durations)


def test_outage_backfill_brings_every_ride_once(spark, sf001, scratch):
    got = streams.ride_outage_backfill(spark, sf001, root=scratch).collect()
    duck = duckdb_over(sf001, ["ride_messages"])
    every = duck.execute(f'SELECT "partition", "offset" FROM ({streams.RIDE_DECODE_SQL})').fetchall()
    assert sorted((r.partition, r.offset) for r in got) == sorted(every)
    first = {moment: dict(duck.execute(f"""SELECT "partition", min("offset") FROM ride_messages WHERE topic = 'rides'
        AND epoch_ms("timestamp") >= epoch_ms(TIMESTAMP '2023-10-05 {moment}:00:00') GROUP BY 1""").fetchall()) for moment in (14, 18)}
    end = float("inf")
    gap = {(p, o) for p, o in every if first[14].get(p, end) <= o < first[18].get(p, end)}
    assert gap and {(r.partition, r.offset) for r in got if r.loaded_by == "backfill"} == gap


def _counts(spark, rows):
    return spark.createDataFrame([(T0 + dt.timedelta(hours=h), z, n) for h, z, n in rows], "window_start timestamp, zone int, n bigint")


def test_upserts_keep_the_newest_row_and_write_only_their_own(spark, scratch):
    sink, schema = UpsertSink(f"{scratch}/log", ["window_start", "zone"]), _counts(spark, []).schema
    assert sink.read(spark, schema).count() == 0
    for batch, rows in enumerate([[(0, 1, 1), (30, None, 5)], [], [(0, 1, 2)]]):
        sink(_counts(spark, rows), batch)
    # A second writer, as after a restart, replays the last batch and goes on.
    again = UpsertSink(f"{scratch}/log", ["window_start", "zone"])
    again(_counts(spark, [(0, 1, 2)]), 2)
    again(_counts(spark, [(0, 1, 3), (0, 2, 1)]), 3)
    got = again.read(spark, schema)
    assert got.exceptAll(_counts(spark, [(0, 1, 3), (0, 2, 1), (30, None, 5)])).count() == 0 and got.count() == 3
    stored = spark.read.parquet(f"{scratch}/log").groupBy("day").count().collect()
    assert sorted(r["count"] for r in stored) == [1, 5]


def test_sums_add_up_over_batches_and_survive_a_replay(spark, scratch):
    sink = SumSink(f"{scratch}/sums", ["window_start", "zone"], {"n": F.col("n")})
    assert sink.read(spark, _counts(spark, [])).count() == 0
    for batch, rows in ((0, [(0, 1, 1), (0, 1, 1), (30, 2, 5)]), (1, [(0, 1, 4)]), (1, [(0, 1, 4)])):
        sink(_counts(spark, rows), batch)
    assert sorted(r.n for r in sink.read(spark, _counts(spark, [])).collect()) == [5, 6]


def test_a_topic_without_output_rows_gives_empty_tables(spark, scratch):
    # One made-up record that is no ride and one whose window never closes.
    green = json.dumps({"lpep_pickup_datetime": "2024-01-01 00:00:00", "PULocationID": 1, "tip_amount": 1.0}).encode()
    _topic(spark, [("rides", 0, 0, None, b"not json", T0, 0), ("green-trips", 0, 0, None, green, T0, 0)]).write.parquet(
        f"{scratch}/ride_messages.parquet")
    for job in (streams.ride_event_passthrough, streams.five_minute_zone_counts, streams.zone_session_counts,
                streams.hourly_tip_totals, streams.hourly_zone_revenue_upsert, streams.late_event_correction):
        assert job(spark, scratch).collect() == []


def test_revenue_job_keeps_running_until_stopped(spark, scratch):
    stage_topic_replay(_topic(spark, [_ride(0, 1, 5, 5)]), f"{scratch}/topic", [(T0, None)])
    query = streams.start_hourly_zone_revenue(read_topic_stream(spark, f"{scratch}/topic"), f"{scratch}/table", f"{scratch}/c", "1 second")
    try:
        query.processAllAvailable()
        stage_topic_replay(_topic(spark, [_ride(1, 1, 6, 6)]), f"{scratch}/topic", [(T0, None)])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    schema = streams._hourly_totals(_topic(spark, [])).schema
    got = UpsertSink(f"{scratch}/table", streams.WINDOW_KEY).read(spark, schema).collect()
    assert [(r.num_trips, r.total_revenue) for r in got] == [(2, 20.0)]
