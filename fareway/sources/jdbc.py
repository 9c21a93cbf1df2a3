"""Database tables over JDBC.

Spark's JDBC reader runs one query per predicate, in parallel; giving one
predicate per day of a run interval pushes the time filter into the database
and splits the copy into many tasks.  No driver is bundled; pass its jar to the
session and its class in ``properties["driver"]``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def day_predicates(time_col: str, start: dt.datetime, end: dt.datetime) -> list[str]:
    """One ``[day, next day)`` predicate per day overlapping ``[start, end)``."""
    out = []
    cur = start
    while cur < end:
        nxt = min(dt.datetime.combine(cur.date() + dt.timedelta(days=1), dt.time()), end)
        out.append(f"{time_col} >= '{cur:%Y-%m-%d %H:%M:%S}' AND {time_col} < '{nxt:%Y-%m-%d %H:%M:%S}'")
        cur = nxt
    return out


def scan_source_interval(spark: SparkSession, url: str, table: str, time_col: str,
                         start: dt.datetime, end: dt.datetime, properties: dict | None = None) -> DataFrame:
    """Copy only the rows of ``[start, end)`` from a database table, a day per task."""
    return spark.read.jdbc(url, table, predicates=day_predicates(time_col, start, end),
                           properties=properties or {})


def sink_jdbc(df: DataFrame, url: str, table: str, batch: int = 100_000,
              properties: dict | None = None, mode: str = "overwrite") -> None:
    """Replace a database table with ``df``, inserting in batches of ``batch`` rows per task."""
    df.write.option("batchsize", batch).jdbc(url, table, mode=mode, properties=properties or {})


def sink_connector(df: DataFrame, fmt: str, options: dict, mode: str = "overwrite") -> None:
    """Write through any Spark data source connector available to the session."""
    df.write.format(fmt).options(**options).mode(mode).save()
