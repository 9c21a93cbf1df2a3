"""Load strategies for Parquet tables: append, truncate, insert-only merge, upsert,
delete+insert, interval replace, incremental cursor, history snapshots, backfill.

Built-in Parquet has no MERGE or DELETE, and overwriting a path that the same
job reads destroys it.  Loads that change existing rows therefore use a *staged
rewrite*: the new content is computed from the live version and written as a
new version folder; Spark's job commit writes ``_SUCCESS`` last, and readers
take the newest committed version.  A failed write leaves only an uncommitted
folder behind, so the live table is untouched, and a rerun computes the same
content again.  One writer per table is assumed.

Append-style loads (append, insert-only merge, incremental) add files to the
live version in place, which Spark commits per job.

Large tables replaced by time interval are day-partitioned instead
(``DayPartitionedTable``): a run rewrites only the days it touches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.llm.staging import staged


_VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class VersionedTable:
    """A Parquet table stored as numbered, immutable version folders.

    ``<path>/v00000001/`` ... ; the live version is the newest one whose write
    committed (it holds ``_SUCCESS``).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_dirs(self) -> list[int]:
        """Numbers of all version folders, committed or not (one listing call)."""
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def _committed(self, n: int) -> bool:
        fs, p = _fs(self.spark, f"{self._folder(n)}/_SUCCESS")
        return bool(fs.exists(p))

    def _folder(self, n: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{n:08d}"

    def live_folder(self) -> str | None:
        """The newest committed version (checked newest first, so the cost does not grow
        with the number of versions)."""
        for n in reversed(self._version_dirs()):
            if self._committed(n):
                return self._folder(n)
        return None

    def exists(self) -> bool:
        return self.live_folder() is not None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The live version; an empty frame of ``schema`` if nothing was committed yet."""
        live = self.live_folder()
        if live is None:
            if schema is None:
                raise FileNotFoundError(f"table {self.path} has no committed version")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(live)

    def create_if_absent(self, schema: T.StructType) -> None:
        if not self.exists():
            self.replace(self.spark.createDataFrame([], schema))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = (), n_files: int | None = None) -> str:
        """Write ``df`` as the next version (staged rewrite); returns its folder.

        ``df`` may read the live version: it is written to a new folder, never
        over the one it reads.
        """
        dirs = self._version_dirs()
        # Past the newest folder, committed or not: a failed attempt is never reused or removed.
        folder = self._folder((dirs[-1] + 1) if dirs else 1)
        out = df.coalesce(n_files) if n_files else df
        w = out.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(folder)
        return folder


def _align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types (missing ones NULL)."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# ------------------------------------------------------------------ appends

def load_append(df: DataFrame, path: str) -> None:
    """Add rows and leave existing ones; a rerun adds them again, by design."""
    df.write.mode("append").parquet(path)


def load_truncate(df: DataFrame, staging: VersionedTable, schema: T.StructType) -> None:
    """Empty the staging table, keep its schema, and load ``df``'s matching columns."""
    staging.replace(_align(df, schema))


def load_merge_insert(df: DataFrame | Callable[[], DataFrame], target_path: str, key: str, keys: DataFrame | None = None,
                      packed: Callable[[str], Column] = F.col) -> None:
    """Insert rows whose ``key`` is not yet in the target; never update.

    Rows of one batch sharing a new key all land (no in-batch dedup).  The new
    keys are found first, from the key columns alone; whole rows are computed and
    moved only if there are any.  ``keys`` is a frame with the keys of ``df`` that takes
    less work, repeats allowed; with it, ``df`` may be a function that gives the frame and is
    called only then.  ``packed`` gives keys a shorter form to compare, such as
    ``F.unhex`` for hexadecimal ones.
    """
    keys = df if keys is None else keys
    spark, new = keys.sparkSession, None
    if path_exists(spark, target_path) and not (target := spark.read.parquet(target_path)).isEmpty():
        batch, seen = (side.select(packed(key).alias("_new")).distinct() for side in (keys, target))
        new = staged(batch.join(seen, "_new", "left_anti"), "new-keys")
        if new.isEmpty():
            return
    rows = df() if callable(df) else df
    if new is not None:
        rows = rows.join(new, packed(key).eqNullSafe(F.col("_new")), "left_semi")
    rows.write.mode("append").parquet(target_path)


def load_incremental(df: DataFrame, path: str, cursor: str, full_refresh: bool = False) -> None:
    """First (or full-refresh) run loads everything; later runs append rows whose
    ``cursor`` is strictly greater than the largest already loaded."""
    spark = df.sparkSession
    if full_refresh or not path_exists(spark, path):
        df.write.mode("overwrite").parquet(path)
        return
    high = spark.read.parquet(path).agg(F.max(cursor).alias("high")).first()["high"]
    # A target without any cursor value has seen nothing yet.
    newer = df if high is None else df.filter(F.col(cursor) > F.lit(high))
    newer.write.mode("append").parquet(path)


# ---------------------------------------------------------- staged rewrites

class DuplicateKeys(ValueError):
    """A batch that must have unique keys repeats some."""


def _has_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    return df.groupBy(*keys).count().filter("count > 1").limit(1).count() > 0


def load_merge_upsert(df: DataFrame, target: VersionedTable, keys: Sequence[str],
                      schema: T.StructType | None = None, keys_unique: bool = False) -> None:
    """Update target rows whose keys match the batch and insert the rest.

    A batch repeating a key is rejected before anything is written, so the
    target stays as it was.  ``keys_unique`` skips that check for batches whose
    keys are unique by construction (a streaming aggregate's update output).
    """
    if not keys_unique and _has_duplicate_keys(df, keys):
        raise DuplicateKeys(f"batch repeats keys {list(keys)}")
    current = target.read(schema or df.schema)
    batch = df.select(*current.columns)
    kept = current.join(batch.select(*keys), _null_safe_on(current, batch, keys), "left_anti")
    target.replace(kept.unionByName(batch))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def load_delete_insert(df: DataFrame, target: VersionedTable, key: str,
                       schema: T.StructType | None = None) -> None:
    """Delete every target row whose ``key`` occurs in the batch, then insert the batch."""
    current = target.read(schema or df.schema)
    batch = df.select(*current.columns)
    keys = batch.select(F.col(key).alias("_batch_key")).distinct()
    kept = current.join(keys, F.col(key).eqNullSafe(F.col("_batch_key")), "left_anti")
    target.replace(kept.unionByName(batch))


def load_snapshot_scd2(snapshot: DataFrame, history: VersionedTable, key: str,
                       tracked: Sequence[str], as_of: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to") -> None:
    """Record a snapshot into a versioned history (slowly changing dimension, type 2).

    Open versions (``valid_to`` NULL) whose tracked values changed (NULL equals
    NULL) or whose key vanished are closed at ``as_of``; changed and new keys
    open a version from ``as_of``.  Closed versions are kept as they were.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    cols = [key, *tracked]
    schema = T.StructType([f for f in snapshot.select(*cols).schema.fields] + [
        T.StructField(valid_from, T.TimestampNTZType()), T.StructField(valid_to, T.TimestampNTZType())])
    hist = history.read(schema)
    closed = hist.filter(F.col(valid_to).isNotNull())
    open_ = hist.filter(F.col(valid_to).isNull())
    snap = snapshot.select(*cols)
    o, s = open_.alias("o"), snap.alias("s")
    same = None
    for c in tracked:
        e = F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))
        same = e if same is None else same & e
    j = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    matched = F.col(f"o.{key}").isNotNull() & F.col(f"s.{key}").isNotNull()
    unchanged = j.filter(matched & same).select(*[F.col(f"o.{c}").alias(c) for c in schema.names])
    ended = j.filter(F.col(f"o.{key}").isNotNull() & ~(matched & same)).select(
        *[F.col(f"o.{c}").alias(c) for c in cols], F.col(f"o.{valid_from}").alias(valid_from),
        ts.alias(valid_to))
    opened = j.filter(F.col(f"s.{key}").isNotNull() & ~(matched & same)).select(
        *[F.col(f"s.{c}").alias(c) for c in cols], ts.alias(valid_from),
        F.lit(None).cast("timestamp_ntz").alias(valid_to))
    history.replace(closed.unionByName(unchanged).unionByName(ended).unionByName(opened))


# ------------------------------------------------------- day-partitioned tables

class DayPartitionedTable:
    """A Parquet table partitioned by day whose days are replaced a range at a time.

    Replacing days is a dynamic partition overwrite, so a run rewrites only the
    days it touches, however large the table.  Every replaced day also gets one
    marker row, so a day left with no rows is still overwritten (emptied);
    ``read`` drops the markers.  Interval bounds on whole days make a replace
    restartable from its source rows alone.
    """

    MARKER = "_day_marker"

    def __init__(self, spark: SparkSession, path: str, day_col: str = "part_date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.day_col = day_col

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self, schema: T.StructType | None = None, days=None) -> DataFrame:
        """Rows of the table (only ``days`` when given; other days' folders are not read)."""
        if not self.exists():
            if schema is None:
                raise FileNotFoundError(f"table {self.path} has not been written")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(self.path)
        if days is not None:
            df = df.filter(F.col(self.day_col).isin(list(days)))
        return df.filter(F.col(self.MARKER).isNull()).drop(self.MARKER, self.day_col)

    def replace_days(self, df: DataFrame, days) -> None:
        """Make ``days`` hold exactly the rows of ``df`` (whose day column is derived by the caller).

        Each day's rows are gathered for writing; a day too large for one task is
        split among several.
        """
        marker_rows = self.spark.createDataFrame([(d,) for d in days], f"{self.day_col} date").withColumn(
            self.MARKER, F.lit(True))
        rows = df.withColumn(self.MARKER, F.lit(None).cast("boolean"))
        out = rows.unionByName(marker_rows, allowMissingColumns=True).hint("rebalance", F.col(self.day_col))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.day_col).parquet(self.path))

    def _copies(self) -> str:
        return f"{self.path}_set_aside"

    def set_aside(self, days, schema: T.StructType | None = None) -> tuple[DataFrame, str]:
        """Copy ``days`` beside the table before they are overwritten; returns the copy and its folder."""
        folder = f"{self._copies()}/{uuid.uuid4().hex[:12]}"
        rows = self.read(schema, days=days).withColumn(self.day_col, F.lit(None).cast("date"))
        named = self.spark.createDataFrame([(d,) for d in days], f"{self.day_col} date")
        rows.unionByName(named, allowMissingColumns=True).write.parquet(folder)
        return self.spark.read.parquet(folder).where(F.col(self.day_col).isNull()).drop(self.day_col), folder

    def settle(self, folder: str) -> None:
        """Mark a copy as no longer needed: its days were written whole."""
        fs, marker = _fs(self.spark, f"{folder}/_SETTLED")
        fs.create(marker, True).close()

    def recover(self, time_col: str) -> None:
        """Put back the days of runs that failed while writing, from the copies they set aside."""
        fs, copies = _fs(self.spark, self._copies())
        if not fs.exists(copies):
            return
        for status in fs.listStatus(copies):
            folder = status.getPath().toString()
            if path_exists(self.spark, f"{folder}/_SUCCESS") and not path_exists(self.spark, f"{folder}/_SETTLED"):
                copy = self.spark.read.parquet(folder)
                days = [r[0] for r in copy.where(F.col(self.day_col).isNotNull()).select(self.day_col).collect()]
                rows = copy.where(F.col(self.day_col).isNull()).withColumn(self.day_col, F.to_date(time_col))
                self.replace_days(rows, days)
                self.settle(folder)


def load_time_interval_by_day(df: DataFrame, table: DayPartitionedTable, time_col: str, start, end,
                              schema: T.StructType | None = None) -> None:
    """Interval replace on a day-partitioned table: only the days overlapping
    ``[start, end)`` are rewritten, and only days that it cuts are read.

    Days that the interval cuts are first copied beside the table, so that no task ever
    reads what is being overwritten.  If the write fails midway, the next run
    puts them back from there before it begins, whatever its interval.
    """
    first, last = dt.datetime.fromisoformat(str(start)), dt.datetime.fromisoformat(str(end))
    until = last - dt.timedelta(microseconds=1)
    days = [first.date() + dt.timedelta(days=i) for i in range((until.date() - first.date()).days + 1)]
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    inside = (F.col(time_col) >= lo) & (F.col(time_col) < hi)
    table.recover(time_col)
    merged, folder = df.select(*(schema.names if schema else df.columns)).filter(inside), None
    cut = sorted({moment.date() for moment in (first, last) if moment.time() != dt.time()})
    if cut and table.exists():
        before, folder = table.set_aside(cut, schema or df.schema)
        merged = merged.unionByName(before.filter(~inside).select(*merged.columns))
    table.replace_days(merged.withColumn(table.day_col, F.to_date(time_col)), days)
    if folder:
        table.settle(folder)
