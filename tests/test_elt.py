"""Interval runs: reruns change nothing, other intervals stay, failed checks skip dependents."""

from pyspark.sql import functions as F

from fareway.plans import elt


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_interval_reruns_are_idempotent_and_keep_other_intervals(spark, sf001, scratch):
    jan = ("2022-01-01 00:00:00", "2022-02-01 00:00:00")
    feb = ("2022-02-01 00:00:00", "2022-03-01 00:00:00")
    first = _rows(elt.daily_trip_report(spark, sf001, *jan, root=scratch))
    both = elt.daily_trip_report(spark, sf001, *feb, root=scratch)
    months = {r.trip_date.month for r in both.collect()}
    assert months == {1, 2}
    again = elt.daily_trip_report(spark, sf001, *jan, root=scratch)
    assert _rows(again.filter(F.month("trip_date") == 1)) == first
    assert _rows(again) == _rows(both)
    staged = elt.IntervalRun(spark, scratch).staging.read()
    keys = staged.groupBy(*elt.STAGING_KEY).count().filter("count > 1").count()
    assert keys == 0


def test_failed_staging_check_skips_the_report(spark, sf001, scratch):
    out = elt.elt_interval_run(spark, sf001, "2031-06-01 00:00:00", "2031-07-01 00:00:00", root=scratch)
    status = {(r.asset, r.check_name, r.column_name): (r.violations, r.status) for r in out.collect()}
    assert status[("staging.trips", "row_count_positive", None)] == (1, "failed")
    report = [v for k, v in status.items() if k[0] == "reports.trips_report"]
    assert len(report) == 6 and all(v == (None, "skipped") for v in report)
    assert all(v[1] == "passed" for k, v in status.items() if k[0] == "ingestion.payment_lookup")
    assert not elt.IntervalRun(spark, scratch).report.exists()


def test_half_day_runs_give_the_report_of_the_whole_day(spark, sf001, scratch):
    morning = ("2022-01-05 00:00:00", "2022-01-05 12:00:00")
    afternoon = ("2022-01-05 12:00:00", "2022-01-06 00:00:00")
    elt.daily_trip_report(spark, sf001, *morning, root=f"{scratch}/halves")
    halves = elt.daily_trip_report(spark, sf001, *afternoon, root=f"{scratch}/halves")
    whole = elt.daily_trip_report(spark, sf001, morning[0], afternoon[1], root=f"{scratch}/whole")
    assert _rows(halves) == _rows(whole) != []
    checks = spark.read.parquet(f"{scratch}/whole/trips_report_checks").collect()
    assert len(checks) == 6 and all(c.passed for c in checks)


def test_a_run_reads_and_stores_its_interval_only(spark, sf001, scratch):
    day = ("2022-01-05 00:00:00", "2022-01-06 00:00:00")
    elt.staged_trips_interval_load(spark, sf001, *day, root=scratch)
    raw = spark.read.parquet(elt.IntervalRun(spark, scratch).raw_path)
    assert {str(r[0]) for r in raw.select(F.to_date("pickup_datetime")).distinct().collect()} == {"2022-01-05"}


def test_reconciliation_explains_every_row_of_every_file(spark, sf001):
    got = elt.trip_load_reconciliation(spark, sf001).collect()
    source = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    assert {r.source_file: r.source_rows for r in got} == {r[0]: r[1] for r in source.groupBy("source_file").count().collect()}
    assert all(r.extra_rows == 0 and r.source_rows - r.missing_rows == r.target_rows for r in got)
    assert any(r.missing_rows for r in got) and all(r.matches == (r.missing_rows == 0) for r in got)


def test_rows_of_an_id_come_from_its_earliest_file_and_are_not_moved(spark, capsys):
    # Made-up ids and files; "a" is in three files, twice in the earliest, and "b" also in a nameless one.
    files = {"a": ["t_2022-03", "t_2022-01", "t_2022-01", "t_2022-02"], "b": ["t_2022-02", None], "c": ["t_2022-02", "t_2022-02"]}
    rows = [(i.encode().hex(), f, n) for i, names in files.items() for n, f in enumerate(names)]
    batch = spark.createDataFrame(rows, "unique_row_id string, filename string, VendorID int").select(
        *[F.col(f.name) if f.name in ("unique_row_id", "filename", "VendorID") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in elt.MERGE_TARGET_SCHEMA])
    want = [("61", "t_2022-01", 1), ("61", "t_2022-01", 2), ("63", "t_2022-02", 0), ("63", "t_2022-02", 1)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most_sent, moved in ((10, False), (0, True)):
            got = elt.earliest_copies(batch, most_sent)
            assert sorted((r.unique_row_id, r.filename, r.VendorID) for r in got.collect()) == want
            capsys.readouterr()
            got.explain()
            assert ("Exchange hashpartitioning(_id" in capsys.readouterr().out) == moved
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
