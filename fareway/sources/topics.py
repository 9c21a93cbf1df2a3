"""Topic records as streams.

A live deployment reads a broker (``spark.readStream.format("kafka")``); the
records it returns have the columns of ``schemas.TOPIC_RECORD``.  A recorded
topic (records kept as a table) is replayed through Spark's file stream source:
``stage_topic_replay`` writes slices of arrival time, each with as many tasks as it
has input splits, and a job drains one slice before the next is written.  The file source's checkpointed log gives the
same resume-after-restart behaviour as broker offsets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.schemas import TOPIC_RECORD


def arrival_bounds(records: DataFrame, step: timedelta = timedelta(days=2)) -> list[tuple]:
    """Split the records' broker-time span into half-open ranges of ``step``, the last one open."""
    lo, hi = records.agg(F.min("timestamp"), F.max("timestamp")).first()
    if lo is None:
        return []
    slices = (hi - lo) // step + 1
    edges = [lo + step * i for i in range(slices)] + [None]
    return [(edges[i], edges[i + 1]) for i in range(slices)]


def stage_topic_replay(records: DataFrame, folder: str, bounds: list[tuple],
                       first: int = 0, last: int | None = None) -> None:
    """Write slices ``first..last`` of the records to ``folder``, in order.

    A record belongs to the slice whose range holds its broker timestamp.  Slices are written one after
    another so that their files' modification times follow arrival order.
    """
    last = len(bounds) - 1 if last is None else last
    for lo, hi in bounds[first:last + 1]:
        cond = F.col("timestamp") >= F.lit(lo)
        if hi is not None:
            cond = cond & (F.col("timestamp") < F.lit(hi))
        records.filter(cond).write.mode("append").parquet(folder)


def read_topic_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the staged topic records: all new files in a micro-batch, or ``files_per_batch``."""
    reader = spark.readStream.schema(TOPIC_RECORD)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def read_broker_stream(spark: SparkSession, servers: str, topics: str,
                       starting: str = "earliest") -> DataFrame:
    """Stream a broker topic (needs the Kafka connector on the classpath).

    ``starting`` applies to a first start only; a restart resumes from its
    checkpoint.  Not exercised here: no broker is available.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics).option("startingOffsets", starting).load())


def from_position(records: DataFrame, offsets: dict[tuple[str, int], int] | None = None,
                  since=None) -> DataFrame:
    """Start position on recorded records: per (topic, partition) first offset, or a broker time."""
    out = records
    if offsets:
        cond = None
        for (topic, part), off in offsets.items():
            c = (F.col("topic") == topic) & (F.col("partition") == part) & (F.col("offset") >= off)
            cond = c if cond is None else cond | c
        out = out.filter(cond)
    if since is not None:
        out = out.filter(F.col("timestamp") >= F.lit(since))
    return out
