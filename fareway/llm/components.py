"""Groups of linked rows: blocks of comparable members and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.staging import staged


def paired_blocks(members: DataFrame, keys: list[str], member: str, side: int, rows: int) -> DataFrame:
    """Deal each group's members into pairs of blocks, so that all members meet.

    A group is cut by hash into blocks of about ``side`` members.  Each member is
    sent to every pair that holds its block, as columns ``first``, ``second`` and its
    own ``block``.  Groups of one member, which have nobody to meet, are left out.
    Column ``bin`` gathers whole pairs into bins of about ``rows`` rows, so a bin is no
    larger where a group is.
    """
    sizes = (members.groupBy(*keys).agg(F.count("*").alias("members")).where("members > 1")
             .select(*[F.col(k).alias(f"group_{k}") for k in keys], "members", F.ceil(F.col("members") / side).alias("blocks")))
    bins = 1 + (sizes.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 0) // rows
    return (members.join(sizes, [F.col(k) == F.col(f"group_{k}") for k in keys])
            .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .withColumn("bin", F.pmod(F.xxhash64(*keys, "first", "second"), F.lit(bins)))
            .drop("other", "members", "blocks", *[f"group_{k}" for k in keys]))


def possible_members(rows: DataFrame, key: str, members: DataFrame, member: str, bits: int = 1 << 24) -> DataFrame:
    """Rows whose key may be among the members, before an exact join.

    The members' hashes set bits in a table of fixed size, at most ``bits`` / 64 rows,
    which every task can hold.  Texts without a candidate then need not be shuffled.
    """
    def place(column):
        slot = F.pmod(F.xxhash64(column), F.lit(bits))
        return F.floor(slot / 64).alias("word"), (slot % 64).cast("int")

    word, bit = place(member)
    table = (members.select(word, F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("set")))
    word, bit = place(key)
    return (rows.join(F.broadcast(table), word == F.col("word"))
            .where(F.getbit("set", bit) == 1).drop("word", "set"))


def own_pairs(block: np.ndarray, first: int, second: int) -> np.ndarray:
    """Which pairs of members this pair of blocks has to compare: each pair meets once."""
    if first == second:
        return ~np.eye(len(block), dtype=bool)
    return block[:, None] != block[None, :]


def spanning_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each member reaches over the symmetric link matrix."""
    roots = ids.copy()
    while True:
        reached = np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
        lower = np.minimum(roots, reached)
        if (lower == roots).all():
            return roots
        roots = lower


def _with_lowest(edges: DataFrame, lowest: DataFrame, total: int) -> DataFrame:
    """Give each edge (a, b) the ``low`` of its node ``a``, from ``lowest`` (node, low, degree).

    Nodes with over a thousandth of all edges, two thousand at most, are sent to the edges; so no
    task gathers the edges of a large component's centre.
    """
    heavy = lowest.where(F.col("degree") > total / 1000).select(F.col("node").alias("centre"), F.col("low").alias("its_low"))
    marked = edges.join(F.broadcast(heavy), F.col("a") == F.col("centre"), "left")
    return (marked.where("centre IS NOT NULL").select("a", "b", F.col("its_low").alias("low"))
            .unionByName(marked.where("centre IS NULL").join(lowest, F.col("a") == F.col("node")).select("a", "b", "low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): node, component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Both keep the
    components as they are, and the number of passes grows with the logarithm of
    their size.  A node on a row of its own (a = b) is listed as its own component.
    """
    alone = edges.where("a = b").select("a").distinct()
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = (both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("degree"))
                  .select(F.col("a").alias("node"), F.least("a", "low").alias("low"), "degree"))
        large = (_with_lowest(both, lowest, 2 * state[0]).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), "low")
        small = (large.join(lowest, F.col("a") == F.col("node"))
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                 .select("col.*").where("a <> b").distinct())
        links = staged(small, "component-links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    single = alone.join(nodes.unionByName(roots).select("node"), F.col("a") == F.col("node"), "left_anti")
    return nodes.unionByName(roots).unionByName(single.select(F.col("a").alias("node"), F.col("a").alias("component")))
