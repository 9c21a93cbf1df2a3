"""Jobs on the small copy of the tables that carries NULLs, repeated rows and repeated keys."""

import pytest

from fareway.plans import api_loads, elt, streams, trip_models, trip_reports


@pytest.mark.parametrize("fn", [trip_reports.trip_duration_p90, trip_reports.second_highest_fare_by_zone,
                                trip_reports.zone_pickup_gaps, trip_reports.predicted_trip_duration,
                                trip_reports.trip_count_filters, elt.idempotent_monthly_trip_load,
                                elt.file_reload_delete_insert, elt.incremental_trip_load,
                                trip_models.staging_trips_by_service, trip_models.fact_trips_model,
                                trip_models.convert_trip_files_to_parquet, api_loads.trip_api_load,
                                api_loads.trip_api_summary, streams.ride_event_passthrough,
                                streams.green_stream_running_count, streams.ride_event_publish],
                         ids=lambda f: f.__name__)
def test_runs_on_odd_rows(fn, spark, odd):
    assert fn(spark, odd).count() >= 0
