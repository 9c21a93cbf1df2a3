import pytest
from pyspark.sql import functions as F

from fareway.operators import quality as Q


def test_check_suite_counts_violations(spark):
    df = spark.createDataFrame([(1, 0.0, 5), (2, -1.0, None), (2, 3.0, 7), (None, None, 1)],
                               "id int, fare double, p int")
    parent = spark.createDataFrame([(5,), (7,)], "p int")
    res = Q.check_suite(df, [Q.not_null("id"), Q.positive("fare"), Q.non_negative("fare"),
                             Q.unique("id"), Q.accepted_values("p", [5, 7]),
                             Q.relationships("p", parent, "p"), Q.row_count_at_least(5),
                             Q.custom_rows("fare_over_two", F.col("fare") > 2, "fare")])
    got = [(r.check_name, r.column_name, r.violations, r.passed) for r in res.collect()]
    assert got == [("not_null", "id", 1, False), ("positive", "fare", 2, False),
                   ("non_negative", "fare", 1, False), ("unique", "id", 1, False),
                   ("accepted_values", "p", 1, False), ("relationships", "p", 1, False),
                   ("row_count", None, 1, False), ("fare_over_two", "fare", 1, False)]


def test_require_passed_blocks_on_failure(spark):
    df = spark.createDataFrame([(1,), (None,)], "id int")
    with pytest.raises(Q.CheckFailed):
        Q.require_passed(Q.check_suite(df, [Q.not_null("id")]))
    assert Q.require_passed(Q.check_suite(df.dropna(), [Q.not_null("id")]))[0]["passed"]


def test_freshness_grades(spark):
    df = spark.createDataFrame([("2024-01-01 00:30:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    r = Q.check_freshness(df, "t", 6, 12, "2024-01-01 06:00:00").first()
    assert r.age_hours == pytest.approx(5.5) and r.status == "pass"
    r = Q.check_freshness(df, "t", 6, 12, "2024-01-01 13:00:00").first()
    assert r.status == "error"


def test_expectations_and_table_diff(spark):
    df = spark.createDataFrame([("B00001",), ("b00001",), ("B1",), (None,)], "code string")
    res = {r.rule: r.violations for r in Q.check_expectations(df, [
        ("format", Q.expect_regex("code", r"B[0-9]{5}")),
        ("casing", Q.expect_consistent_casing("code")),
        ("rows", Q.expect_row_count_between(1, 3))]).collect()}
    assert res == {"format": 2, "casing": 1, "rows": 1}
    diff = Q.check_table_diff(df, df.limit(0).unionByName(spark.createDataFrame([("B1",)], "code string")))
    assert diff.filter("side = 'unexpected'").count() == 3


def test_a_failed_check_blocks_publishing(spark, scratch):
    from fareway.operators.loads import VersionedTable
    from fareway.plans.trip_models import publish_checked

    good, bad = (spark.createDataFrame(rows, "fare_amount double") for rows in ([(1.0,)], [(2.0,), (-1.0,)]))
    for trips, passed in ((good, True), (bad, False)):
        assert [r.passed for r in publish_checked(trips, [Q.positive("fare_amount")], scratch).collect()] == [passed]
        assert [r.fare_amount for r in VersionedTable(spark, f"{scratch}/checked_trips").read().collect()] == [1.0]


def test_custom_scalar_and_named_query(spark):
    from fareway.operators.tables import table_view
    table_view(spark.range(3), "three_rows")
    assert Q.check_custom_scalar(spark.sql("SELECT count(*) FROM three_rows"), 3)
    assert Q.check_custom_scalar(spark.sql("SELECT max(id) = 2 FROM three_rows"), 1)
    assert not Q.check_custom_scalar(spark.sql("SELECT max(id) FROM three_rows"), 3)
