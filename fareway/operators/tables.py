"""Writing tables: file counts, partitioned and clustered layouts, partition stats, catalog views.

All writers take a target path (or table name) from the caller.  Paths that the
same job reads are never overwritten in place; see :mod:`fareway.operators.loads`
for the staged rewrite used by load strategies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fareway.functions.scalar import hour_start


def sink_parquet(df: DataFrame, path: str, n_files: int | None = None,
                 mode: str = "errorifexists") -> None:
    """Write Parquet as ``n_files`` balanced files (1 = a single file) or as Spark partitions it."""
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      sort_cols: Sequence[str] = (), mode: str = "overwrite",
                      spread_cols: Sequence[str] = (), dynamic: bool = False) -> None:
    """Write one folder per partition value, rows clustered by partition and sorted within files.

    Rows are range-partitioned on (partition columns, sort columns, spread
    columns): each task writes a contiguous key range, so a partition value
    lands in few large files, and a value holding a large share of the rows is
    split across several tasks at sampled boundaries of the remaining columns
    instead of overloading one.  Within a file rows are sorted by
    ``sort_cols`` so Parquet row-group statistics let later filters skip
    blocks.  ``dynamic`` replaces only the partitions present in ``df``.
    """
    keys = [*partition_cols, *sort_cols, *spread_cols]
    out = df.repartitionByRange(*[F.col(c) for c in keys])
    out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    w = out.write.mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_cols).parquet(path)


def table_partitioned(df: DataFrame, path: str, ts_col: str, grain: str = "day",
                      name: str | None = None, sort_cols: Sequence[str] = ()) -> str:
    """Store ``df`` split by the hour, day, month or year of ``ts_col``; returns the partition column."""
    part = name or f"pickup_{grain}"
    expr = {
        "day": F.to_date(F.col(ts_col)),
        "hour": hour_start(ts_col),
        "month": F.trunc(F.col(ts_col).cast("date"), "month"),
        "year": F.year(F.col(ts_col)),
    }[grain]
    write_partitioned(df.withColumn(part, expr), path, [part], sort_cols, spread_cols=[ts_col])
    return part


def table_clustered(df: DataFrame, path: str, ts_col: str, cluster_cols: Sequence[str],
                    name: str = "pickup_date") -> str:
    """Partition by day and sort within each day's files by up to four columns."""
    if len(cluster_cols) > 4:
        raise ValueError("at most four clustering columns")
    return table_partitioned(df, path, ts_col, "day", name, cluster_cols)


def read_partition_range(spark: SparkSession, path: str, part_col: str, lo, hi) -> DataFrame:
    """Read a partitioned table keeping only partitions with ``lo <= part_col <= hi``.

    The predicate is on the partition column itself, so Spark lists and opens
    only the matching folders.
    """
    return spark.read.parquet(path).filter(F.col(part_col).between(F.lit(lo), F.lit(hi)))


def table_partition_stats(df: DataFrame, part_col: str, name: str = "rows") -> DataFrame:
    """Row count per partition value, largest first (then by value)."""
    return (df.groupBy(part_col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(part_col).asc()))


def table_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it so that SQL can use it."""
    df.createOrReplaceTempView(name)
    return df


def table_create(spark: SparkSession, name: str, schema: str | StructType, path: str,
                 comments: Mapping[str, str] | None = None) -> None:
    """Create an empty typed Parquet table at ``path`` if absent, with column descriptions."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    described = StructType([
        StructField(c.name, c.dataType, c.nullable,
                    c.metadata | ({"comment": comments[c.name]} if c.name in (comments or {}) else {}))
        for c in columns.fields])
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=described)


def table_describe(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables, columns and types of a database in ordinal order."""
    rows = []
    for t in spark.catalog.listTables(database):
        for i, c in enumerate(spark.catalog.listColumns(t.name, database)):
            rows.append((t.name, i + 1, c.name, c.dataType))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def sink_dataset_layout(tables: Mapping[str, DataFrame], root: str, dataset: str,
                        mode: str = "overwrite") -> dict[str, str]:
    """Write several named tables as Parquet under ``<root>/<dataset>/<table>``; returns their paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{dataset}/{name}"
        df.write.mode(mode).parquet(path)
        paths[name] = path
    return paths
