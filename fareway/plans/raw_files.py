"""Raw monthly trip files as lines of text: typed loading, quarantine and a contract per file.

Providers change their files over time: columns come and go, change order or case,
values arrive quoted.  Everything here binds fields by the names in each file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import schemas
from fareway.operators import loads as L
from fareway.session import work_dir
from fareway.sources.files import cast_strictly, infer_types, scan_csv_strings
from fareway.sources.tables import TRIP_FILE_LINES, read_table

#: One CSV field with the comma before it; quoted fields may hold commas and doubled quotes.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'

#: Columns of the combined table with their types, yellow and green together.
TRIP_COLUMNS = {
    "VendorID": "int", "pickup_datetime": "timestamp", "dropoff_datetime": "timestamp", "passenger_count": "int",
    "trip_distance": "double", "RatecodeID": "int", "store_and_fwd_flag": "string", "PULocationID": "int",
    "DOLocationID": "int", "payment_type": "int", "fare_amount": "double", "extra": "double", "mta_tax": "double",
    "tip_amount": "double", "tolls_amount": "double", "improvement_surcharge": "double", "total_amount": "double",
    "congestion_surcharge": "double", "trip_type": "int", "ehail_fee": "double", "airport_fee": "double",
}

WHOLE = r"\A[+-]?\d+\z"
FORMS = {
    "int": r"\A[+-]?\d+(\.0*)?\z",
    "double": r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z",
    "timestamp": r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z",
}


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line without their quotes; empty ones are NULL."""
    text = F.concat(F.lit(","), F.regexp_replace(line, r"\r\z", ""))

    def bare(field):
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))

    return F.transform(F.regexp_extract_all(text, F.lit(FIELD), F.lit(1)), bare)


def typed(value: Column, kind: str) -> Column:
    """The value in its type, or NULL if it does not read as one."""
    if kind == "string":
        return value
    plain = F.regexp_replace(value, r"\..*", "") if kind == "int" else value
    return F.when(value.rlike(FORMS[kind]), plain.try_cast("timestamp_ntz" if kind == "timestamp" else kind))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file its service and the column names of its first line, lower-cased and trimmed."""
    names = F.transform(csv_fields(F.col("line")), lambda n: F.lower(F.trim(n)))
    return (lines.groupBy("file_id").agg(F.min_by(F.struct("file_name", "line"), "line_number").alias("first"))
            .select("file_id", "first.*")
            .select("file_id", F.substring_index("file_name", "_", 1).alias("service_type"), names.alias("names")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields beside the names of their file; blank lines and headers are left out."""
    named = lines.join(file_headers(lines), "file_id").withColumn("fields", csv_fields(F.col("line")))
    header = F.transform("fields", lambda n: F.lower(F.trim(n))) == F.col("names")
    return named.where(F.col("line").rlike(r"\S") & ~F.coalesce(header, F.lit(False)))


def typed_trips(lines: DataFrame) -> DataFrame:
    """One row per data line: its place and text, the trip's columns, and whether it can be read.

    ``readable`` is false if a line has fewer fields than its header or a value that
    does not fit its type.  ``present`` lists the trip columns that the file has.
    """
    names = F.transform("names", lambda n: F.regexp_replace(n, "^[tl]pep_", ""))
    rows = data_lines(lines).withColumn("names", names)
    value = {c: F.get("fields", F.array_position("names", c.lower()).cast("int") - 1) for c in TRIP_COLUMNS}
    misfit = F.lit(False)
    for c, kind in TRIP_COLUMNS.items():
        misfit = misfit | (value[c].isNotNull() & typed(value[c], kind).isNull())
    known = F.filter(F.array(*map(F.lit, TRIP_COLUMNS)), lambda c: F.array_contains(F.col("names"), F.lower(c)))
    return rows.select("file_id", "line_number", "line", "service_type",
                       *[typed(value[c], kind).alias(c) for c, kind in TRIP_COLUMNS.items()],
                       ((F.size("fields") >= F.size("names")) & ~misfit).alias("readable"),
                       F.array_join(known, ",").alias("present"))


def load_trip_files(lines: DataFrame, root: str) -> DataFrame:
    """Store every file as Parquet with its own columns, then combine them by column name.

    Lines that cannot be read go to ``<root>/quarantine`` with their place and text.  The
    combined table is replaced on every run.
    """
    spark = lines.sparkSession
    parsed = L.VersionedTable(spark, f"{root}/parsed")
    parsed.replace(typed_trips(lines))
    rows = parsed.read()
    (rows.where("NOT readable").select("file_id", "line_number", "line")
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    # One write per layout; there are as many as the providers have had, however many files there are.
    layouts = sorted(r[0] for r in rows.where("readable").select("present").distinct().collect())
    files = f"{work_dir(spark, 'trip-files')}/files"
    for n, present in enumerate(layouts):
        (rows.where(F.col("readable") & (F.col("present") == present))
         .select("file_id", "line_number", "service_type", *filter(None, present.split(",")))
         .write.partitionBy("file_id").parquet(f"{files}/layout={n}"))
    columns = ["file_id", "line_number", "service_type", *TRIP_COLUMNS]
    combined = L.VersionedTable(spark, f"{root}/trips")
    empty = rows.select(*columns).limit(0)
    stored = spark.read.option("mergeSchema", "true").parquet(files).drop("layout") if layouts else empty
    combined.replace(empty.unionByName(stored.withColumn("file_id", F.col("file_id").cast("bigint")), allowMissingColumns=True))
    return combined.read().select(*columns)


def raw_trip_file_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw monthly trip files, whose columns differ, into one typed table."""
    return load_trip_files(read_table(spark, data_dir, TRIP_FILE_LINES), root or work_dir(spark, "raw_trip_file_load"))


def file_contracts(lines: DataFrame) -> DataFrame:
    """Compare every file's columns and value types with the declared ones.

    One row per file and column that is declared or in the header.  A column conforms
    if it is both, and its values read as the declared type (whole numbers also as
    decimal ones, anything as text).  Files without values in a column conform there.
    """
    spark = lines.sparkSession
    kinds = {"timestamp_ntz": "timestamp"}
    declared = spark.createDataFrame(
        [(service, f.name.lower(), kinds.get(f.dataType.simpleString(), f.dataType.simpleString()))
         for service, schema in (("yellow", schemas.YELLOW_TRIPS), ("green", schemas.GREEN_TRIPS)) for f in schema.fields],
        "service_type string, column_name string, declared_type string")
    headers = file_headers(lines)
    wanted = headers.join(declared, "service_type").select("file_id", "column_name", "declared_type")
    given = headers.select("file_id", F.explode("names").alias("column_name")).distinct().withColumn("given", F.lit(True))

    value = F.col("cell.value")
    cells = (data_lines(lines).where("size(fields) >= size(names)")
             .select("file_id", F.explode(F.zip_with("names", "fields", lambda n, v: F.struct(n.alias("name"), v.alias("value")))).alias("cell"))
             .where("cell.name IS NOT NULL AND cell.value IS NOT NULL"))
    found = cells.groupBy("file_id", F.col("cell.name").alias("column_name")).agg(
        F.when(F.every(value.rlike(WHOLE)), "int").when(F.every(value.rlike(FORMS["double"])), "double")
        .when(F.every(typed(value, "timestamp").isNotNull()), "timestamp").otherwise("string").alias("found_type"))
    key = ["file_id", "column_name"]
    fits = (F.col("found_type").isNull() | (F.col("found_type") == F.col("declared_type")) | (F.col("declared_type") == "string")
            | ((F.col("found_type") == "int") & (F.col("declared_type") == "double")))
    return (given.join(wanted, key, "full").join(found, key, "left")
            .select(*key, "declared_type", "found_type",
                    (F.col("given").isNotNull() & F.col("declared_type").isNotNull() & F.coalesce(fits, F.lit(False))).alias("conforms")))


def trip_file_contract_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Check every raw trip file against the declared schema and load only those that conform.

    Accepted files replace their own rows in ``<root>/accepted``; what refused files
    brought earlier stays as it is.  Returns the comparison.
    """
    base = root or work_dir(spark, "trip_file_contract_check")
    lines = read_table(spark, data_dir, TRIP_FILE_LINES)
    report = L.VersionedTable(spark, f"{base}/contracts")
    report.replace(file_contracts(lines))
    accepted = report.read().groupBy("file_id").agg(F.every("conforms").alias("accepted")).where("accepted")
    (typed_trips(lines.join(accepted, "file_id", "left_semi")).where("readable").drop("readable", "present", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(f"{base}/accepted"))
    return report.read()


# ------------------------------------------------------- files without declared types

def load_undeclared_csv(spark: SparkSession, paths: str, root: str) -> DataFrame:
    """Store headered CSV files as one typed table, with the types found in the data, and describe it.

    One row per column: column_name, ordinal_position, data_type, null_count, distinct_count.
    """
    strings = scan_csv_strings(spark, paths)
    schema = infer_types(strings)
    table = L.VersionedTable(spark, f"{root}/table")
    table.replace(cast_strictly(strings, schema))
    stored = table.read()
    # A column's values are counted apart first, so that a common one is a single row.
    cells = F.array(*[F.struct(F.lit(i + 1).alias("ordinal_position"), F.col(c).cast("string").alias("value"))
                      for i, c in enumerate(schema.names)])
    counts = (stored.select(F.inline(cells)).groupBy("ordinal_position", "value").agg(F.count("*").alias("n"))
              .groupBy("ordinal_position").agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                                               F.count("value").alias("distinct_count")))
    names = spark.createDataFrame([(i + 1, f.name, f.dataType.simpleString().removesuffix("_ntz")) for i, f in enumerate(schema)],
                                  "position int, column_name string, data_type string")
    return (names.join(counts, F.col("position") == F.col("ordinal_position"), "left")
            .select("column_name", F.col("position").alias("ordinal_position"), "data_type",
                    F.coalesce("null_count", F.lit(0)).alias("null_count"), F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")))
