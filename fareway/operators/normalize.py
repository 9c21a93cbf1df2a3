"""Nested records to relational tables.

``normalize_child_tables`` walks a nested schema once on the driver (schema
only, never data) and turns it into plain DataFrame steps: nested structs are
flattened into ``parent__child`` columns, and every array becomes a child table
produced by ``posexplode`` that carries its parent's id columns plus its own
position.  Scalar list items land in a ``value`` column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.scalar import snake_case

SEP = "__"


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; raise if two names collide."""
    new = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return df.toDF(*new)


def _flatten(prefix: str, col: Column, dtype: T.StructType, out: list, arrays: list) -> None:
    for f in dtype.fields:
        name = f"{prefix}{SEP}{snake_case(f.name)}" if prefix else snake_case(f.name)
        sub = col.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            _flatten(name, sub, f.dataType, out, arrays)
        elif isinstance(f.dataType, T.ArrayType):
            arrays.append((name, sub, f.dataType.elementType))
        else:
            out.append(sub.alias(name))


def normalize_child_tables(df: DataFrame, root: str, ids: Sequence[str], table: str,
                           index_names: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Split the array column ``root`` of ``df`` into a parent table and child tables.

    ``ids`` are columns of ``df`` that identify a record (carried into every
    table).  The parent table ``table`` has one row per element of ``root``;
    each nested list ``a`` becomes table ``table__a`` (recursively), with one
    row per list element and the position of that element as an extra id.
    ``index_names`` names the position column per table path (default
    ``list_index``).  NULL lists produce no child rows.
    """
    index_names = dict(index_names or {})
    tables: dict[str, DataFrame] = {}

    def walk(frame: DataFrame, id_cols: list[str], path: str, elem_type: T.DataType) -> None:
        idx = index_names.get(path, "list_index")
        exploded = frame.select(*id_cols, F.posexplode(F.col("_items")).alias(idx, "_item"))
        ids_here = id_cols + [idx]
        item = F.col("_item")
        if isinstance(elem_type, T.StructType):
            flat: list[Column] = []
            arrays: list = []
            _flatten("", item, elem_type, flat, arrays)
            tables[path] = exploded.select(*ids_here, *flat)
            for name, sub, et in arrays:
                child = exploded.select(*ids_here, sub.alias("_items"))
                walk(child, ids_here, f"{path}{SEP}{name}", et)
        else:
            tables[path] = exploded.select(*ids_here, item.alias("value"))

    elem = df.schema[root].dataType.elementType
    walk(df.select(*ids, F.col(root).alias("_items")), list(ids), table, elem)
    return tables


def write_tables_tracked(tables: Mapping[str, DataFrame], store, load_id: str, log_path: str) -> None:
    """Replace each table in ``store`` (a mapping name -> versioned table) and log the load.

    Row counts are observed while each table is written (no second scan).  The log
    gets one row per table: load_id, table_name, row_count, status, loaded_at.  A
    table that cannot be written is logged as failed before its error is raised.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    try:
        for name, df in tables.items():
            rows.append((load_id, name, None, "failed"))
            obs = Observation(f"rows_{name}")
            store[name].replace(df.observe(obs, F.count(F.lit(1)).alias("n")))
            rows[-1] = (load_id, name, obs.get["n"], "loaded")
    finally:
        record_loads(spark, rows, log_path)


def record_loads(spark: SparkSession, rows: Sequence[tuple], log_path: str) -> None:
    """Add (load id, table name, row count, status) rows to the log of loads, with the time."""
    log = spark.createDataFrame(rows, "load_id string, table_name string, row_count bigint, status string")
    log.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(log_path)


def add_row_ids(df: DataFrame, id_cols: Sequence[str], name: str = "row_id") -> DataFrame:
    """Deterministic row id from a row's identifying columns (stable across reruns)."""
    return df.withColumn(name, F.md5(F.to_json(F.struct(*id_cols), {"ignoreNullFields": "false"})))


def identify_rows(tables: Mapping[str, DataFrame], root: str, place: Sequence[str], load_id: str) -> dict[str, DataFrame]:
    """Give every row of normalized tables its load's id, an id of its own, and its parent's in child tables.

    ``place`` lists the columns that place a row, outermost first; a table has those down to its own depth.
    """
    out = {}
    for name, rows in tables.items():
        at = [c for c in place if c in rows.columns]
        rows = add_row_ids(rows.withColumn("load_id", F.lit(load_id)), at)
        out[name] = rows if name == root else add_row_ids(rows, at[:-1], "parent_row_id")
    return out
