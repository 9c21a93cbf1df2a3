"""Versioned history of the zone lookup (slowly changing dimension, type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.loads import VersionedTable, load_snapshot_scd2

ZONE_TRACKED = ("Borough", "Zone", "service_zone")


def record_zone_snapshots(spark: SparkSession, history_path: str,
                          snapshots: list[tuple[str, DataFrame]]) -> DataFrame:
    """Record zone-lookup snapshots, oldest first, into a versioned history.

    A zone opens a new version when Borough, Zone or service_zone changes (NULL
    equals NULL) and its open version closes when it changes or vanishes.
    Columns: LocationID, Borough, Zone, service_zone, valid_from, valid_to.
    """
    history = VersionedTable(spark, history_path)
    for as_of, snap in snapshots:
        load_snapshot_scd2(snap, history, "LocationID", ZONE_TRACKED, as_of)
    return history.read()


def revenue_by_historic_zone(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Trips and revenue per month and service zone, each trip under the label that held at its pickup.

    ``trips`` has pickup_datetime, zone and total_amount; ``history`` is a table of zone versions.  A trip
    before the first version of its zone, or after its last one closed, has no label.  Trips are added up
    per zone and month before versions that hold for the whole month are looked up; only months in
    which a version begins or ends are looked up trip by trip.
    """
    month = F.trunc(F.col("pickup_datetime").cast("date"), "month")
    changes = [r[0] for r in history.select(F.explode(F.array("valid_from", "valid_to")).alias("at")).where("at IS NOT NULL")
               .select(F.trunc(F.col("at").cast("date"), "month")).distinct().collect()]
    moment = F.when(month.isin(changes), F.col("pickup_datetime")).otherwise(month.cast("timestamp_ntz"))
    amounts = (trips.groupBy("zone", month.alias("revenue_month"), moment.alias("moment"))
               .agg(F.count("*").alias("trips"), F.sum(F.col("total_amount").cast("decimal(28,8)")).alias("revenue")))
    holds = ((F.col("zone") == F.col("LocationID")) & (F.col("moment") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("moment") < F.col("valid_to"))))
    return (amounts.join(history.select("LocationID", "service_zone", "valid_from", "valid_to"), holds, "left")
            .groupBy("revenue_month", "service_zone")
            .agg(F.sum("trips").alias("trips"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")))
