"""Best-fit packing of documents into training sequences that keep copies and sources apart."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import count, cycle
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.mixing import word_count
from fareway.llm.staging import staged
from fareway.sources.tables import read_table


def best_fit(pieces: Iterable[tuple[int, int, int]], capacity: int) -> Iterator[int]:
    """Bin number for each (size, source bit, cluster bit), in the order given.

    Open bins are ordered by free space.  The search starts at the tightest bin
    that has room and goes on until one shares neither bit with the piece; if none
    does, a new bin is opened.  A full bin leaves the order.
    """
    free: list[tuple[int, int]] = []
    marks: list[int] = []
    for size, source, cluster in pieces:
        bits = source | cluster
        at = bisect_left(free, (size, -1))
        while at < len(free) and marks[free[at][1]] & bits:
            at += 1
        if at < len(free):
            room, number = free.pop(at)
        else:
            room, number = capacity, len(marks)
            marks.append(0)
        marks[number] |= bits
        if room > size:
            insort(free, (room - size, number))
        yield number


def pack_shard(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one shard's pieces, largest first.

    A source with more pieces than there will be sequences gets several bits, given
    to its pieces in turn.
    """
    rows = rows.sort_values(["size", "doc", "start"], ascending=[False, True, True], kind="stable")
    sequences = max(1, rows["size"].sum() / capacity)
    bit = count()
    sources = {s: cycle([1 << next(bit) for _ in range(ceil(n / sequences))]) for s, n in Counter(rows["source"]).items()}
    clusters = {c: 1 << next(bit) for c, n in Counter(rows["cluster"]).items() if n > 1}
    bits = ((n, next(sources[s]), clusters.get(c, 0)) for n, s, c in zip(rows["size"], rows["source"], rows["cluster"]))
    return rows[["doc", "shard", "start", "size"]].assign(bin=list(best_fit(bits, capacity)))


def pack_documents(documents: DataFrame, document: str = "doc_id", source: str = "source", text: str = "text",
                   capacity: int = 2048, shard_rows: int = 4096) -> DataFrame:
    """Assign every word of every document to a sequence of at most ``capacity`` words.

    No sequence holds two copies of one text (compared without regard to case and
    white space) or two documents of one source.  Only a source with more documents
    than there are sequences may come again in one, as often as its share demands.
    A text longer than a
    sequence is cut: its full pieces fill sequences of their own, the rest is
    packed with other documents.  Documents are dealt by hash into shards of about
    ``shard_rows``, packed independently, so any number of them packs in parallel.

    Result: document, start and size (words), sequence, n_pieces (rows of the
    document).  Null and blank texts take no room: they are listed with size 0 and
    no sequence.  A null source counts as one source.  Repeated rows are packed
    like copies.
    """
    squeezed = F.lower(F.regexp_replace(F.trim(F.col(text)), r"[\x20\x09-\x0D]+", " "))
    sized = staged(documents.select(F.col(document).alias("doc"), F.monotonically_increasing_id().alias("row"),
                                    F.xxhash64(F.coalesce(source, F.lit(""))).alias("source"),
                                    F.xxhash64(squeezed).alias("cluster"), word_count(text).alias("words")), "pack-sizes")
    shards = max(1, -(-sized.count() // shard_rows))
    full = F.floor(F.col("words") / capacity)
    pieces = (sized.withColumn("n_pieces", F.greatest(F.lit(1), F.ceil(F.col("words") / capacity)).cast("bigint"))
              .withColumn("shard", F.pmod(F.xxhash64("doc", "cluster"), F.lit(shards)))
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_pieces") - 1)))
              .withColumn("start", F.col("piece") * capacity)
              .withColumn("size", F.least(F.lit(capacity), F.col("words") - F.col("start")).cast("bigint"))
              .withColumn("alone", (F.col("piece") < full) | (F.col("size") == 0)))
    doc_type = sized.schema["doc"].dataType.simpleString()
    packed = (pieces.where("NOT alone").select("doc", "shard", "start", "size", "source", "cluster", "n_pieces")
              .groupBy("shard").applyInPandas(
                  lambda rows: pack_shard(rows, capacity).assign(n_pieces=rows["n_pieces"]),
                  f"doc {doc_type}, shard bigint, start bigint, size bigint, bin bigint, n_pieces bigint")
              .select("doc", "start", "size", F.format_string("%d-%d", "shard", "bin").alias("sequence"), "n_pieces"))
    whole = pieces.where("alone").select("doc", "start", "size", F.when(
        F.col("size") > 0, F.format_string("full-%d-%d", "row", "piece")).alias("sequence"), "n_pieces")
    return packed.unionByName(whole).withColumnRenamed("doc", document)


def document_packing(spark: SparkSession, data: str) -> DataFrame:
    """Every stored document packed into sequences of 2,048 words."""
    return pack_documents(read_table(spark, data, "documents"))
