"""Window operators: numbering, ranks, neighbours, running measures, percentiles, dedup.

Where a window would put a whole hot group into one task, the operator is
written another way: dedup and percentiles aggregate (Spark combines partially
before the shuffle), ranks filtered to a small n let Spark limit each group per
partition before shuffling, and neighbour lookups split a key into time buckets
and patch bucket edges from a small per-bucket aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fareway.session import work_dir


def win_row_number(df: DataFrame, partition: Sequence, order: Sequence[Column],
                   name: str = "row_number") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def win_rank(df: DataFrame, partition: Sequence, order: Sequence[Column],
             dense: bool = False, name: str = "rank") -> DataFrame:
    """RANK leaves gaps after ties (1, 2, 2, 4); DENSE_RANK does not (1, 2, 2, 3)."""
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(Window.partitionBy(*partition).orderBy(*order)))


def win_nth_ranked(df: DataFrame, partition: Sequence, order: Sequence[Column], n: int,
                   name: str = "rank") -> DataFrame:
    """Rows ranked exactly ``n`` (all ties); nothing where rank ``n`` is skipped.

    The equality filter on the rank lets Spark insert a per-partition group
    limit ahead of the shuffle, so a hot group sends only its top rows.
    """
    ranked = win_rank(df, partition, order, name=name)
    return ranked.filter(F.col(name) == n)


def win_lag_lead(df: DataFrame, col: str, partition: Sequence, order: Sequence[Column],
                 offset: int = 1, lead: bool = False, name: str | None = None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    fn = F.lead(col, offset) if lead else F.lag(col, offset)
    return df.withColumn(name or f"{'lead' if lead else 'lag'}_{col}", fn.over(w))


def previous_in_key(df: DataFrame, key: str, ts: str, bucket: Column,
                    name: str = "previous") -> DataFrame:
    """The previous ``ts`` within ``key`` (ordered by ``ts``), for every row.

    Rows are windowed per (key, bucket) so that a hot key is spread over many
    tasks.  A bucket's first row takes the largest ``ts`` of the key's previous
    non-empty bucket, found from a per-(key, bucket) aggregate that is tiny
    next to the rows (adaptive execution broadcasts it when small).  ``bucket``
    must be monotone in ``ts``.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    edges = (rows.groupBy(key, b).agg(F.max(ts).alias("_bucket_last"))
             .withColumn("_carry", F.lag("_bucket_last").over(Window.partitionBy(key).orderBy(b)))
             .select(F.col(key).alias("_edge_key"), F.col(b).alias("_edge_bucket"), "_carry"))
    w = Window.partitionBy(key, b).orderBy(ts)
    within = rows.withColumn(name, F.lag(ts).over(w))
    on = F.col(key).eqNullSafe(F.col("_edge_key")) & (F.col(b) == F.col("_edge_bucket"))
    joined = within.join(edges, on, "left")
    return (joined.withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop(b, "_carry", "_edge_key", "_edge_bucket"))


def win_running_sum(df: DataFrame, col: str, partition: Sequence, order: Sequence[Column],
                    name: str | None = None) -> DataFrame:
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name or f"running_{col}", F.sum(col).over(w))


def run_over_all(df: DataFrame, order: Sequence[str], totals: Mapping[str, tuple[str, Column]],
                 before: bool = False) -> DataFrame:
    """Running totals over the whole table in ``order``, without putting it into one task.

    ``totals`` gives a new column's name, ``sum`` or ``max``, and what to add up; ``sum`` of 1
    numbers the rows.  With ``before`` a row's own value is left out.  Rows are stored in ranges of the
    order, each range's total is found, and every range goes on from those ahead of it.  Only one
    row per range reaches the driver.  Rows that tie in ``order`` follow each other in any sequence.
    """
    spark, path = df.sparkSession, f"{work_dir(df.sparkSession, 'ranges')}/table"
    names = [f"_value_{i}" for i in range(len(totals))]
    (df.withColumns({n: value for n, (_, value) in zip(names, totals.values())}).repartitionByRange(*order)
     .withColumn("_range", F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    kinds = {"sum": (F.sum, lambda a, b: a if b is None else b if a is None else a + b),
             "max": (F.max, lambda a, b: a if b is None else b if a is None else max(a, b))}
    ranges = sorted(rows.groupBy("_range").agg(*[kinds[k][0](n).alias(n) for n, (k, _) in zip(names, totals.values())]).collect())
    ahead, carried = [None] * len(names), []
    for found in ranges:
        carried.append((found["_range"], *ahead))
        ahead = [kinds[k][1](a, found[n]) for a, n, (k, _) in zip(ahead, names, totals.values())]
    schema = StructType([StructField("_of_range", IntegerType())])
    types = rows.agg(*[kinds[k][0](n).alias(f"_ahead{n}") for n, (k, _) in zip(names, totals.values())]).schema
    start = F.broadcast(spark.createDataFrame(carried, StructType([*schema, *types])))
    within = (Window.partitionBy("_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow))
    joined = rows.join(start, F.col("_range") == F.col("_of_range"))
    for name, n, (kind, _) in zip(totals, names, totals.values()):
        here, earlier = kinds[kind][0](n).over(within), F.col(f"_ahead{n}")
        joined = joined.withColumn(name, F.greatest(here, earlier) if kind == "max"
                                   else F.coalesce(here + earlier, here, earlier))
    return joined.drop("_range", "_of_range", *names, *[f"_ahead{n}" for n in names])


def win_moving_avg(df: DataFrame, col: str, partition: Sequence, order: Sequence[Column],
                   n: int, name: str | None = None) -> DataFrame:
    """Average over this row and the ``n - 1`` rows before it."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(1 - n, Window.currentRow)
    return df.withColumn(name or f"moving_avg_{col}", F.avg(col).over(w))


def _same_group(keys: Sequence[str], names: Sequence[str]) -> Column:
    """Rows of one group; NULL keys form a group of their own."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(keys, names)], F.lit(True))


def group_percentiles(df: DataFrame, col: str, p: float, keys: Sequence[str], name: str = "percentile",
                      accuracy: int = 10_000, margin: float | None = None) -> DataFrame:
    """Exact linearly interpolated percentile of ``col``, one row per group, as a stored table.

    A first pass sketches which values lie within ``margin`` of the wanted rank.  A second one counts
    what is below them and keeps only them apart, so of a hot group a few rows in ten
    thousand meet in one task.  If a sketch missed, that group's percentile is aggregated
    from all its values.  Groups without values have NULL.
    """
    spark = df.sparkSession
    names = [f"_group_{i}" for i in range(len(keys))]
    rows = df.select(*[F.col(c).alias(k) for c, k in zip(keys, names)], F.col(col).cast("double").alias("_value"))
    margin = 2 / accuracy if margin is None else margin
    marks = F.percentile_approx("_value", F.array(F.lit(max(p - margin, 0.0)), F.lit(min(p + margin, 1.0))), accuracy)

    near = (rows.groupBy(*names).agg(F.greatest(F.count("_value") - 1, F.lit(0)).alias("_last"), marks.alias("_marks"))
            .select(*[F.col(k).alias(f"_near{k}") for k in names], "_last", F.col("_marks")[0].alias("_low"),
                    F.col("_marks")[1].alias("_high")))
    # Values below and above the marks are one row each per group; the smallest above may be needed.
    place = (F.when(F.col("_value") < F.col("_low"), F.struct(F.lit(0).alias("side"), F.lit(0.0).alias("at")))
             .when(F.col("_value") > F.col("_high"), F.struct(F.lit(2).alias("side"), F.lit(0.0).alias("at")))
             .otherwise(F.struct(F.lit(1).alias("side"), F.col("_value").alias("at"))))
    counted = (rows.join(near, _same_group(names, [f"_near{k}" for k in names]))
               .groupBy(*names, "_last", place.alias("_place"))
               .agg(F.count("_value").alias("_n"), F.min("_value").alias("_least")))
    ranked = counted.withColumn("_until", F.sum("_n").over(Window.partitionBy(*names).orderBy("_place")))
    rank = F.col("_last") * F.lit(p)
    low = F.min(F.when(F.col("_until") > F.floor(rank), F.col("_least")))
    high = F.min(F.when(F.col("_until") > F.ceil(rank), F.col("_least")))
    part = F.max(rank - F.floor(rank))
    below = F.coalesce(F.sum(F.when(F.col("_place.side") == 0, F.col("_n"))), F.lit(0))
    until = F.coalesce(F.sum(F.when(F.col("_place.side") < 2, F.col("_n"))), F.lit(0))
    path = f"{work_dir(spark, 'percentiles')}/table"
    ranked.groupBy(*names).agg(
        (low * (1 - part) + high * part).alias(name),
        ((F.max(F.floor(rank)) >= below) & (F.max(F.ceil(rank)) <= until)).alias("_sure")).write.parquet(path)
    found = spark.read.parquet(path)
    missed = found.where("NOT _sure").select(*[F.col(k).alias(f"_missed{k}") for k in names])
    if not missed.isEmpty():
        again = (rows.join(missed, _same_group(names, [f"_missed{k}" for k in names]), "left_semi")
                 .groupBy(*names).agg(F.percentile("_value", p).alias(name)))
        found = found.where("_sure").drop("_sure").unionByName(again)
    return found.select(*[F.col(k).alias(c) for c, k in zip(keys, names)], name)


def win_percentile_cont(df: DataFrame, col: str, p: float, partition: Sequence[str],
                        name: str = "percentile") -> DataFrame:
    """Exact linearly interpolated percentile of ``col`` per group, repeated on each row.

    The groups' percentiles are stored first, so Spark knows their size and need not
    shuffle the rows to attach them.
    """
    names = [f"_of_{i}" for i in range(len(partition))]
    groups = group_percentiles(df, col, p, partition, name).toDF(*names, name)
    return df.join(groups, _same_group(partition, names), "left").drop(*names)


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (remaining columns break ties).

    Written as ``max(struct(order..., rest...))`` per key rather than
    ``row_number() = 1``: the maximum combines inside each task before the
    shuffle, so a key repeated a billion times ships one row per task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    best = df.groupBy(*keys).agg(packed)
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]) \
        .select(*df.columns)
