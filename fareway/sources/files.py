"""File scans: typed and inferred CSV, Parquet with drifting schemas, JSON documents,
monthly file sets, external tables and seeds.

All readers are lazy Spark scans: splitting, column pruning and filter pushdown
are Spark's.  Only file *names* are handled on the driver (month expansion and
existence checks), never file contents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.operators.loads import VersionedTable, path_exists


# ----------------------------------------------------------------------- CSV

def scan_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   check_header: bool = False) -> DataFrame:
    """Headered (optionally gzipped) CSV read against a declared schema.

    Columns bind by position; with ``check_header`` the header names must
    match the schema's.  A value that does not fit its type fails the read.
    """
    return spark.read.csv(paths, schema=schema, header=True, enforceSchema=not check_header,
                          mode="FAILFAST")


def scan_csv_strings(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headered CSV with every column kept as text, spaces and quoted empty fields included."""
    # With a null text that no file holds, quoted empty fields are told from missing ones.
    return spark.read.csv(paths, header=True, inferSchema=False, nullValue="\0", escape='"')


_WHOLE = r"\A-?(0|[1-9]\d*)\z"
_DECIMAL = r"\A-?(0|[1-9]\d*)(\.\d+)?\z"
_TIME = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
_LATTICE = [("int", _WHOLE, T.IntegerType()), ("bigint", _WHOLE, T.LongType()), ("double", _DECIMAL, T.DoubleType()),
            ("timestamp_ntz", _TIME, T.TimestampNTZType())]


def infer_types(strings: DataFrame, sample_rows: int | None = None) -> T.StructType:
    """First type that all values of a text column are written in, from one pass over the rows.

    The candidates are int, bigint, double and timestamp (``yyyy-MM-dd HH:mm:ss``), else string.
    Text that a number would not give back, such as ``007``, ``+1`` or ``1e3``, stays text; so does
    a column without values.  ``sample_rows`` looks at the first rows only.
    """
    sample = strings.limit(sample_rows) if sample_rows else strings
    checks = [F.count(F.col(c)).alias(f"{c}\0") for c in strings.columns]
    checks += [F.count_if(F.col(c).rlike(form) & F.col(c).try_cast(name).isNotNull()).alias(f"{c}\0{name}")
               for c in strings.columns for name, form, _ in _LATTICE]
    fits = sample.agg(*checks).first().asDict()
    fields = []
    for c in strings.columns:
        values = fits[f"{c}\0"]
        found = [dtype for name, _, dtype in _LATTICE if values and fits[f"{c}\0{name}"] == values]
        fields.append(T.StructField(c, (found or [T.StringType()])[0], True))
    return T.StructType(fields)


def scan_csv_inferred(spark: SparkSession, paths: str | Sequence[str],
                      sample_rows: int | None = None) -> DataFrame:
    """CSV typed by inference from all rows, or the first ``sample_rows`` if given."""
    strings = scan_csv_strings(spark, paths)
    return cast_strictly(strings, infer_types(strings, sample_rows))


def cast_strictly(strings: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to ``schema`` by name; a value that does not convert raises (ANSI casts)."""
    return strings.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_csv_tolerant(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Skip the header, ignore values beyond the declared columns, then cast strictly.

    Columns bind by position; extra trailing columns in a file are dropped.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    strings = spark.read.csv(paths, schema=text_schema, header=True, enforceSchema=True, mode="PERMISSIVE")
    return cast_strictly(strings, schema)


# -------------------------------------------------------------------- Parquet

def scan_parquet(spark: SparkSession, globs: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet by path or glob, optionally only some columns (only those are read)."""
    paths = [globs] if isinstance(globs, str) else list(globs)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def scan_parquet_drift(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Files whose columns differ, aligned by name with NULL for missing columns.

    Schema merging handles added columns; when a column's type differs between
    files, each file is read alone and the parts are unioned by name (which
    widens numeric types).
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(*paths)
        merged.columns
        return merged
    except Exception as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e):
            raise
        out = None
        for p in paths:
            part = spark.read.parquet(p)
            out = part if out is None else out.unionByName(part, allowMissingColumns=True)
        return out


# ----------------------------------------------------------------------- JSON

def scan_json_records(spark: SparkSession, paths: str | Sequence[str], record_path: str | None = None,
                      schema: T.StructType | None = None, whole_files: bool = True) -> DataFrame:
    """One row per element of the array at ``record_path`` in JSON documents (or per
    top-level element when the documents are arrays).  Each file is one document, or
    each line if ``whole_files`` is false."""
    reader = spark.read.option("multiLine", whole_files)
    if schema is not None:
        reader = reader.schema(schema)
    docs = reader.json(paths)
    if record_path is None:
        return docs
    return docs.select(F.inline(F.col(record_path)))


# ----------------------------------------------------------- external tables

def scan_external_table(spark: SparkSession, name: str, fmt: str, locations: str | Sequence[str],
                        schema: T.StructType | None = None) -> DataFrame:
    """Read files in place under a table name, without copying them.

    One folder becomes a catalog table over every file below it; several locations or globs become a
    temporary view.  CSV files have headers.  The files are listed anew by every call, so those
    added or removed since the last one count.  A table that is already registered is pointed to
    the folder given.
    """
    options = {"recursiveFileLookup": "true", **({"header": "true"} if fmt == "csv" else {})}
    if isinstance(locations, str) and not any(ch in locations for ch in "*?["):
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=locations, source=fmt, schema=schema, **options)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{locations}'")
        spark.catalog.refreshTable(name)
    else:
        reader = spark.read.schema(schema) if schema else spark.read
        reader.format(fmt).options(**options).load(locations).createOrReplaceTempView(name)
    return spark.table(name)


def scan_seed(spark: SparkSession, csv_path: str, schema: T.StructType, table_path: str) -> DataFrame:
    """Load a small lookup CSV and replace the stored table with it on every run.

    Only a field left out is NULL; ``""`` is an empty text, and ``NA`` is text too.  A header
    other than the schema's names, or a value that does not fit its type, fails the load.
    """
    table = VersionedTable(spark, table_path)
    # With a null text that no file holds, quoted empty fields are told from missing ones.
    table.replace(spark.read.csv(csv_path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST",
                                 nullValue="\0"), n_files=1)
    return table.read()


# ------------------------------------------------------------- monthly files

def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months from ``start`` (snapped to day 1) to ``end``, inclusive."""
    cur = start.replace(day=1)
    out = []
    while cur <= end:
        out.append(cur)
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def monthly_paths(template: str, service: str, start: dt.date, end: dt.date) -> list[str]:
    """Expand ``template`` (with ``{service}``, ``{year}``, ``{month:02d}``) over the months."""
    return [template.format(service=service, year=m.year, month=m.month) for m in month_starts(start, end)]


def scan_monthly_files(spark: SparkSession, template: str, schemas: Mapping[str, T.StructType],
                       start: dt.date, end: dt.date, fmt: str = "csv", lineage: str = "file_name") -> DataFrame:
    """Read one file (or folder of part files) per service and month; missing ones are skipped.

    Each service is one multi-path scan against its declared schema, tagged
    with its service name and the file each row came from (``lineage``:
    ``file_name`` or the full ``file_path``); services are unioned by name.
    No files at all gives an empty frame.
    """
    parts = []
    for service, schema in schemas.items():
        paths = [p for p in monthly_paths(template, service, start, end) if path_exists(spark, p)]
        if not paths:
            continue
        if fmt == "csv":
            df = scan_csv_typed(spark, paths, schema)
        else:
            df = spark.read.schema(schema).format(fmt).load(paths)
        parts.append(df.withColumns({"service_type": F.lit(service),
                                     "source_file": F.col(f"_metadata.{lineage}")}))
    if not parts:
        merged = T.StructType([])
        for schema in schemas.values():
            for f in schema.fields:
                if f.name not in merged.fieldNames():
                    merged = merged.add(f)
        merged = merged.add("service_type", "string").add("source_file", "string")
        return spark.createDataFrame([], merged)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def convert_csv_to_parquet(spark: SparkSession, template: str, schemas: Mapping[str, T.StructType],
                           start: dt.date, end: dt.date, dst: str, spread_col: str | None = None) -> DataFrame:
    """Monthly raw CSV to typed Parquet laid out by service, year and month of the file.

    The period comes from the ``YYYY-MM`` in each file's path, so rows reported
    late stay with their file.  Overwrites ``dst``.
    """
    from fareway.functions.scalar import file_period
    from fareway.operators.tables import write_partitioned

    df = scan_monthly_files(spark, template, schemas, start, end, lineage="file_path")
    year, month = file_period("source_file")
    write_partitioned(df.withColumns({"file_year": year, "file_month": month}), dst,
                      ["service_type", "file_year", "file_month"],
                      spread_cols=[spread_col] if spread_col else ())
    return spark.read.parquet(dst)
