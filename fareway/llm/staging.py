"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareway.session import work_dir


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once under the shared folder and return it as a table.

    Later steps read the files, so a lost executor costs only its own tasks and
    nothing upstream runs again.
    """
    spark = frame.sparkSession
    path = f"{work_dir(spark, name)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
