"""Mix sources to target weights by repeating or dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fareway.llm.staging import staged
from fareway.llm.words import WORD_PATTERN
from fareway.sources.tables import read_table

UNIT = "struct<doc: {doc}, size: bigint, whole: bigint, chance: double>"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Words each source should give: source, source_size, n_documents, target.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size.  No target exceeds ``most`` times its source; what is over is
    shared among the rest by weight.  That limit is one common level: sources are
    taken by how soon they fill up, and the level is what remains for each unit
    of weight when the full ones are set aside.
    """
    by_name, by_fill = W.orderBy(F.asc_nulls_last("source")), W.orderBy("fill", F.asc_nulls_last("source"))
    before, after = by_fill.rowsBetween(W.unboundedPreceding, -1), by_fill.rowsBetween(0, W.unboundedFollowing)
    everything = by_fill.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
            .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
            .withColumn("fill", most * F.col("source_size") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(after))
            .select("source", "source_size", "n_documents",
                    F.least((most * F.col("source_size")).cast("double"),
                            F.col("weight") * F.max("level").over(everything)).alias("target")))


def _uniform(*seeds: Column) -> Column:
    """A number in [0, 1) fixed by the seeds."""
    return F.pmod(F.xxhash64(*seeds), F.lit(1 << 52)) / float(1 << 52)


def _settle(state: Column, unit: Column, seed: int) -> Column:
    """One pivotal step between the open document and the next one.

    Words move from one document's expected share to the other's until one of
    them is certainly in or out.  The direction is drawn so that each one's
    expectation stays what it was.
    """
    def decided(one, taken):
        return F.array(F.struct(one["doc"].alias("doc"), one["size"].alias("size"),
                                (one["whole"] + F.lit(taken)).alias("copies")))

    def opened(one, words):
        chance = F.greatest(F.lit(0.0), F.least(F.lit(1.0), one["chance"] + words / one["size"]))
        return F.struct(one["doc"].alias("doc"), one["size"].alias("size"), one["whole"].alias("whole"),
                        chance.alias("chance"))

    held = state["open"]
    a_in, a_out = (1 - held["chance"]) * held["size"], held["chance"] * held["size"]
    b_in, b_out = (1 - unit["chance"]) * unit["size"], unit["chance"] * unit["size"]
    up, down = F.least(a_in, b_out), F.least(a_out, b_in)
    rises = _uniform(held["doc"], unit["doc"], F.lit(seed)) * (up + down) < down

    def result(still_open, done):
        return F.struct(still_open.alias("open"), F.concat(state["done"], done).alias("done"))

    return (F.when(held.isNull(), F.struct(unit.alias("open"), state["done"].alias("done")))
            .when(rises & (a_in <= b_out), result(opened(unit, -a_in), decided(held, 1)))
            .when(rises, result(opened(held, b_out), decided(unit, 0)))
            .when(a_out <= b_in, result(opened(unit, a_out), decided(held, 0)))
            .otherwise(result(opened(held, -b_in), decided(unit, 1))))


def mix_sources(documents: DataFrame, document: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3, width: int = 64, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document so that sources meet their targets.

    A document's expected number of copies is its source's target over its
    source's size.  The whole part is taken as it is.  The fraction is settled by
    pivotal rounding: blocks of about ``width`` documents exchange fractions until
    one document of each block is left open, and the open ones meet in blocks
    again, up a tree, until each source has one, which is rounded to the nearer side.
    The words expected from a source stay constant on the way, so the mix misses a
    target by half a document at most.

    Result: document, size (words), source_size, target, taken (words, repeats
    counted), copies.  The outcome depends on ids, sizes and ``seed`` only.  Null
    and blank texts have size 0 and one copy, which takes no words.  A null source
    is a source of its own.  Repeated rows are settled one by one.
    """
    sized = staged(documents.select(F.col(document).alias("doc"), F.col(source).alias("source"),
                                    word_count(text).alias("size")), "mix-sizes")
    targets = staged(source_targets(sized, weights, most), "mix-targets")
    unit_type = UNIT.format(doc=sized.schema["doc"].dataType.simpleString())
    done_type = f"array<struct<doc: {sized.schema['doc'].dataType.simpleString()}, size: bigint, copies: bigint>>"

    named = targets.select(F.col("source").alias("name"), "source_size", "n_documents", "target")
    copies = F.col("target") / F.col("source_size")
    rows = (sized.join(named, F.col("source").eqNullSafe(F.col("name")))
            .select("source", "doc", "size", F.when(F.col("size") > 0, F.floor(copies)).otherwise(1).alias("whole"),
                    F.when(F.col("size") > 0, copies - F.floor(copies)).otherwise(0.0).alias("chance"),
                    F.ceil(F.col("n_documents") / width).alias("blocks")))
    settled = [rows.where("chance = 0").select("source", "doc", "size", F.col("whole").alias("copies"))]
    units = rows.where("chance > 0").select(
        "source", F.pmod(F.xxhash64("doc", F.lit(seed)), F.col("blocks")).alias("block"),
        F.struct("doc", "size", "whole", "chance").alias("unit"))

    blocks = targets.agg(F.max(F.ceil(F.col("n_documents") / width))).first()[0] or 1
    start = F.struct(F.lit(None).cast(unit_type).alias("open"), F.array().cast(done_type).alias("done"))
    while True:
        level = staged(
            units.groupBy("source", "block").agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select("source", "block", F.aggregate("units", start, lambda s, u: _settle(s, u, seed)).alias("state"))
            .select("source", "block", "state.open", "state.done"), "mix-level")
        settled.append(level.select("source", F.inline("done")))
        units = level.select("source", F.floor(F.col("block") / width).alias("block"), F.col("open").alias("unit"))
        if blocks == 1:
            break
        blocks = -(-blocks // width)
    nearer = F.col("open.whole") + F.round("open.chance").cast("bigint")
    settled.append(level.select("source", "open.doc", "open.size", nearer.alias("copies")))

    decided = settled[0]
    for part in settled[1:]:
        decided = decided.unionByName(part)
    return (decided.join(named, F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("doc").alias(document), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def document_mix(spark: SparkSession, data: str) -> DataFrame:
    """Copies of every stored document in a mix with weights 1, 2, 3 over the sources."""
    return mix_sources(read_table(spark, data, "documents"))
