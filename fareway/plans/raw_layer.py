"""The warehouse's raw layer: small lookups stored as tables, large trip files read where they lie."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway.sources.files import scan_external_table, scan_seed


def table_summary(table: DataFrame, name: str, kind: str) -> DataFrame:
    """One row: how many rows the table has, and how many of its values are missing."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in table.columns), F.lit(0))
    return table.agg(F.count("*").alias("row_count"), nulls.cast("bigint").alias("null_cells")).select(
        F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "row_count", "null_cells")


def set_up_raw_layer(spark: SparkSession, root: str, seeds: Mapping[str, tuple[str, StructType]],
                     files: Mapping[str, tuple[str, str, StructType]], prefix: str = "raw_") -> DataFrame:
    """Load ``seeds`` (CSV file and schema by name) and register ``files`` (format, folder and schema by name).

    Seed tables are stored under ``root`` and replaced by every run.  Trip files are registered in the
    catalog, as ``prefix`` and their name, and stay where they are: a later read of the
    table by :func:`scan_external_table` finds the files that are there then.

    Result, one row per table: table_name, kind (seed or external), row_count, null_cells.
    """
    rows = [table_summary(scan_seed(spark, path, schema, f"{root}/{name}"), name, "seed")
            for name, (path, schema) in seeds.items()]
    rows += [table_summary(scan_external_table(spark, prefix + name, fmt, folder, schema), name, "external")
             for name, (fmt, folder, schema) in files.items()]
    result = rows[0]
    for row in rows[1:]:
        result = result.unionByName(row)
    return result
