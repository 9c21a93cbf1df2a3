"""Micro-batch sinks for ``foreachBatch``.

``foreachBatch`` may replay a batch after a failure, so every sink gives the same table
when it sees a batch again.  None rewrites what earlier batches stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway.operators.loads import VersionedTable, path_exists


def _write_parts(rows: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Write ``rows`` by partition; partitions that are there already are replaced."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def _read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows stored so far; none if no batch had any."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class BatchAppendSink:
    """Append each micro-batch to a Parquet table exactly once.

    Rows land in the partition ``batch_id=<id>``; a replayed batch overwrites
    that partition instead of adding its rows again.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_parts(batch.withColumn("batch_id", F.lit(batch_id)), self.path, ["batch_id"])

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return _read_parts(spark, self.path, StructType([*schema]).add("batch_id", "integer")).drop("batch_id")


class UpsertSink:
    """A keyed table whose rows each micro-batch updates or inserts, as a log of changes.

    A batch stores its own rows only, by the date of ``time``; reading takes the newest row of each
    key.  Meant for the output of a streaming aggregation grouped by ``keys``, whose
    micro-batches hold each key at most once.  One query writes at a time; it may start over
    under a new checkpoint.
    """

    def __init__(self, path: str, keys: Sequence[str], time: str = "window_start"):
        self.path, self.keys, self.time = path, list(keys), time
        self.change = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.change is None:
            spark = batch.sparkSession
            stored = path_exists(spark, self.path)
            last = _read_parts(spark, self.path, StructType().add("change", "integer")).agg(F.max("change")).first()[0] if stored else None
            self.change = -1 if last is None else last
        self.change += 1
        _write_parts(batch.withColumns({"day": F.to_date(self.time), "change": F.lit(self.change)}), self.path, ["day", "change"])

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        log = _read_parts(spark, self.path, StructType([*schema]).add("day", "date").add("change", "integer"))
        newest = F.max_by(F.struct(*schema.names), "change").alias("newest")
        return log.groupBy("day", *[F.col(k).alias(f"_{k}") for k in self.keys]).agg(newest).select("newest.*")


class SumSink:
    """Sums by key that every micro-batch adds to, without any state in the stream.

    A batch stores the sums over its own records, by the date of ``time``; reading adds them up.  However
    late a record comes, it costs one small row.  Sums are kept as decimals, so
    the result does not depend on how records were batched.  Start over under a new checkpoint
    only with a new ``path``.
    """

    def __init__(self, path: str, keys: Sequence[str], sums: Mapping[str, Column], time: str = "window_start"):
        self.path, self.keys, self.sums, self.time = path, list(keys), dict(sums), time

    def _partial(self, records: DataFrame) -> DataFrame:
        return (records.groupBy(*self.keys).agg(*[F.sum(v).alias(c) for c, v in self.sums.items()])
                .withColumn("day", F.to_date(self.time)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_parts(self._partial(batch).withColumn("batch_id", F.lit(batch_id)), self.path, ["day", "batch_id"])

    def read(self, spark: SparkSession, records: DataFrame) -> DataFrame:
        """The sums over all batches so far; ``records`` only tells the columns' types."""
        parts = _read_parts(spark, self.path, StructType([*self._partial(records).schema]).add("batch_id", "integer"))
        return parts.groupBy("day", *self.keys).agg(*[F.sum(c).alias(c) for c in self.sums]).drop("day")


class ReplaceSink:
    """Keep only the latest complete result (for ``complete`` output mode)."""

    def __init__(self, table: VersionedTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace(batch, n_files=1)
