"""Revenue under the zone labels of its time, and repeated API loads, on made-up rows."""

import datetime as dt
import json

import pytest

from fareway.plans.api_loads import append_with_schema_evolution, ingest_trip_api
from fareway.plans.history import revenue_by_historic_zone


def test_trips_take_the_label_that_held_at_their_pickup(spark):
    d = dt.datetime
    history = spark.createDataFrame([(1, "old", d(2022, 1, 1), d(2022, 3, 15)), (1, "new", d(2022, 3, 15), None), (2, "N/A", d(2022, 1, 1), d(2022, 3, 15))],
                                    "LocationID int, service_zone string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    trips = [(d(2021, 12, 31, 23), 1, 1.0), (d(2022, 2, 5), 1, 2.0), (d(2022, 3, 14, 23, 59), 1, 4.0), (d(2022, 3, 15), 1, 8.0), (d(2022, 4, 1), 1, 16.0),
             (d(2022, 3, 1), 2, None), (d(2022, 4, 1), 2, 32.0), (d(2022, 4, 1), 99, 64.0), (d(2022, 2, 5), 1, 2.0)]
    rows = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, zone int, total_amount double")
    got = {(r.revenue_month.month, r.service_zone): (r.trips, r.revenue) for r in revenue_by_historic_zone(rows, history).collect()}
    assert got == {(12, None): (1, 1.0), (2, "old"): (2, 4.0), (3, "old"): (1, 4.0), (3, "new"): (1, 8.0), (3, "N/A"): (1, 0.0),
                   (4, "new"): (1, 16.0), (4, None): (2, 96.0)}


def test_api_loads_replace_the_table_only_when_they_succeed(spark, scratch):
    folder = scratch.removeprefix("file:")

    def page(n, records):
        with open(f"{folder}/{n}.json", "w") as f:
            json.dump(records, f)

    # Made-up records; the second has a null field and comes twice.
    for n in range(1, 20):
        page(n, [])
    page(1, [{"Payment_Type": "CASH", "Tip_Amt": 1.5}, {"Payment_Type": None}, {"Payment_Type": None}])
    url, root = f"file://{folder}/{{page}}.json", f"{scratch}/store"
    first = ingest_trip_api(spark, url, root).collect()
    assert sorted((r.page_number, r.record_index, r.payment_type, r.tip_amt) for r in first) == [(1, 0, "CASH", 1.5), (1, 1, None, None), (1, 2, None, None)]
    second = ingest_trip_api(spark, url, root)
    loads = {r.load_id for r in second.collect()}
    assert len(loads) == 1 and loads != {r.load_id for r in first} and second.select("row_id").distinct().count() == 3
    with pytest.raises(Exception):
        ingest_trip_api(spark, f"file://{folder}/missing/{{page}}.json", root)
    log = spark.read.parquet(f"{root}/_loads")
    assert sorted((r.status, r.row_count) for r in log.collect() if r.row_count is not None) == [("loaded", 3), ("loaded", 3)]
    assert log.where("status = 'failed'").count() == 1 and {r.load_id for r in second.collect()} == loads


def test_a_column_that_becomes_text_stays_readable(spark, scratch):
    append_with_schema_evolution(spark.createDataFrame([(1, 2)], "k int, v int"), f"{scratch}/t")
    append_with_schema_evolution(spark.createDataFrame([(2, 2.5)], "k int, v double"), f"{scratch}/t")
    got = append_with_schema_evolution(spark.createDataFrame([(3, "n/a")], "k int, v string"), f"{scratch}/t")
    assert sorted((r.k, r.v) for r in got.collect()) == [(1, "2"), (2, "2.5"), (3, "n/a")]
