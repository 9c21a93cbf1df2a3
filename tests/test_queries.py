"""Every job with a SQL statement of its result is compared with DuckDB running that SQL."""

import pytest

from fareway.plans import  trip_models
from tests.helpers import ALL_TABLES, duckdb_over, rows


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001, ALL_TABLES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trip_fact_matches_sql_and_ids_stay(folder, spark, data_root):
    data = f"{data_root}/{folder}"
    fact = trip_models.fact_trips_model(spark, data)
    assert rows(fact.drop("trip_id").collect()) == rows(duckdb_over(data, ALL_TABLES).execute(trip_models.FACT_TRIPS_SQL).fetchall())
    ids = {r.trip_id for r in fact.collect()}
    assert len(ids) == fact.count() > 0 and ids == {r.trip_id for r in trip_models.fact_trips_model(spark, data).collect()}


def test_ids_of_trips_are_listed_without_moving_whole_rows(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("green_trips", "yellow_trips", "taxi_zones", "payment_types")]
    listed = trip_models.fact_trips(*tables, copies=True).select("trip_id")
    assert "hashpartitioning" not in listed._jdf.queryExecution().executedPlan().toString()
    ids = {r[0] for r in listed.collect()}
    assert ids == {r[0] for r in trip_models.fact_trips(*tables).select("trip_id").collect()} != set()
