"""Shared beginnings of conversations: a trie over their turns.

Conversations are sorted by their turns, so those that begin alike stand together.  How many
turns each has in common with the one before it is all that a trie needs to know: joining
neighbours in descending order of that number grows the trie from its leaves to the root, and
every join that closes a run of equal beginnings is a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.staging import staged
from fareway.session import shared_root

#: Bytes of the digest that stands for one turn.
TURN = 16
NO_ENDS = hashlib.sha256().hexdigest()
NODE = ("piece int, key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string, ends_sha256 string")


def turn_paths(turns: DataFrame, members: DataFrame, conversation: str, order: str, speaker: str, text: str) -> DataFrame:
    """One row per conversation: its turns' digests in order, joined, and the bytes of their texts."""
    who, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (speaker, text))
    digest = F.md5(F.concat(F.octet_length(who).cast("string"), F.lit(" "), who, said))
    turn = F.struct(F.col(order).alias("at"), who.alias("who"), F.substring(said, 1, 32).alias("start"),
                    digest.alias("digest"), F.octet_length(said).cast("bigint").alias("bytes"))
    said_by = (turns.select(F.col(conversation).cast("bigint").alias("conv"), turn.alias("turn")).where("conv IS NOT NULL")
               .groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    everyone = members.select(F.col(conversation).cast("bigint").alias("member")).where("member IS NOT NULL").distinct()
    return (everyone.join(said_by, F.col("member") == F.col("conv"), "left")
            .select(F.col("member").alias("conv"),
                    F.coalesce(F.unhex(F.array_join("turns.digest", "")), F.lit(b"")).alias("path"),
                    F.coalesce("turns.bytes", F.array().cast("array<bigint>")).alias("sizes")))


def common_turns(one: bytes, other: bytes) -> int:
    """Number of turns that two paths begin with alike."""
    shared = min(len(one), len(other))
    if one[:shared] == other[:shared]:
        return shared // TURN
    return int(np.argmax(np.frombuffer(one, np.uint8)[:shared] != np.frombuffer(other, np.uint8)[:shared])) // TURN


def first_and_last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = None
    for batch in batches:
        if len(batch):
            rows = (rows or [batch.iloc[0]])[:1] + [batch.iloc[-1]]
    if rows:
        yield pd.DataFrame({"piece": [rows[0]["piece"]], "first": [rows[0]["path"]], "last": [rows[1]["path"]]})


def merged_neighbours(common: np.ndarray, depth: np.ndarray, conv: np.ndarray) -> np.ndarray:
    """Unite sorted neighbours, deepest common beginning first.

    ``common[i]`` is what row i shares with the row before it, for one row past the end too.
    Components are runs of rows, known by their first and last row.  Returns a row
    (start, end, low, high, least) for each component that is a node of its own: its rows are the
    members of one node at every depth from low + 1 to high, and least is its smallest conversation.
    """
    rows = len(depth)
    edge = common.copy()
    edge[[0, rows]] = -1
    alone = np.maximum(edge[:-1], edge[1:])
    single = np.flatnonzero(alone < depth)
    found = [np.column_stack([single, single + 1, alone[single], depth[single], conv[single]])]
    start, end, least, limit = list(range(rows)), list(range(1, rows + 1)), conv.tolist(), edge.tolist()
    merges = []
    for at in (np.argsort(-common[1:rows], kind="stable") + 1).tolist():
        high, first, stop = limit[at], start[at - 1], end[at]
        start[stop - 1], end[first] = first, stop
        least[first] = min(least[first], least[at])
        low = max(limit[first], limit[stop])
        if low < high:
            merges.append((first, stop, low, high, least[first]))
    return np.concatenate([*found, np.array(merges, np.int64).reshape(-1, 5)])


def occurrences(values: np.ndarray, chosen: np.ndarray, value: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many chosen rows from start to before end have each value."""
    scale = len(values) + 2
    keys = np.sort(values[chosen] * scale + np.flatnonzero(chosen))
    return np.searchsorted(keys, value * scale + end) - np.searchsorted(keys, value * scale + start)


def prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A name for each beginning of the path, from no turns to ``depth`` turns."""
    so_far, keys = hashlib.sha256(), []
    for at in range(depth + 1):
        keys.append(so_far.digest())
        so_far.update(path[at * TURN:(at + 1) * TURN])
    return keys


def forest(batches: Iterator[pd.DataFrame], borders: dict[int, tuple[int, int]]) -> Iterator[pd.DataFrame]:
    """The trie of one sorted piece of the conversations.

    Nodes that a neighbouring piece may share stay open: they carry a key and the ids of the
    conversations that end there, and their counts are over this piece's members, so that
    they add up over the pieces.
    """
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    rows = pd.concat(batches)
    path, conv = rows["path"].tolist(), rows["conv"].to_numpy(np.int64)
    before, after = borders[rows["piece"].iloc[0]]
    depth = np.array([len(p) // TURN for p in path])
    common = np.array([before, *map(common_turns, path[:-1], path[1:]), after])
    # Bytes of text up to each turn, all conversations in one row, and where each begins in it.
    total = np.append(0, np.cumsum(np.fromiter(chain.from_iterable(rows["sizes"]), np.int64)))
    base = np.append(0, np.cumsum(depth))[:-1]

    runs = merged_neighbours(common, depth, conv)
    levels = runs[:, 3] - runs[:, 2]
    start, end, low, high, least = np.repeat(runs, levels, axis=0).T
    at = high - (np.arange(len(high)) - np.repeat(np.cumsum(levels) - levels, levels))
    bottom = at == high

    # A run's top hangs from the bottom of the run around it; every other node from the one above.
    order = np.lexsort((runs[:, 0], runs[:, 3]))
    places = runs[order, 3] * (len(conv) + 1) + runs[order, 0]
    around = runs[order[np.searchsorted(places, low * (len(conv) + 1) + start, "right") - 1]]
    parent = np.where((at == low + 1)[:, None], around, np.column_stack([start, end, low, high, least]))

    new = common[start] <= at
    forks = occurrences(common[:-1], depth > common[:-1], high, start + 1, end)
    # A member saves the texts that it has in common with the one before it, from this node down.
    reach = total[base + np.maximum(common[:-1], 0)] - total[base]
    saves = np.append(0, np.cumsum(reach))
    above = total[base[start] + np.maximum(at - 1, 0)] - total[base[start]]
    saved = saves[end] - saves[start + 1] - (end - start - 1) * above + np.where(common[start] >= at, reach[start] - above, 0)
    leaves = np.append(0, np.cumsum(common[1:] < depth))

    left, right = prefix_keys(path[0], before), prefix_keys(path[-1], after)

    def keys(first, stop, level):
        return [left[d] if s == 0 and 0 <= d <= before else right[d] if e == len(conv) and 0 <= d <= after else None
                for s, e, d in zip(first.tolist(), stop.tolist(), level.tolist())]

    ending = np.where(bottom, occurrences(depth, depth >= 0, high, start, end), 0)
    ends = [",".join(map(str, conv[s:s + n].tolist())) if n else "" for s, n in zip(start.tolist(), ending.tolist())]
    key, parent_key = keys(start, end, at), keys(parent[:, 0], parent[:, 1], at - 1)
    yield pd.DataFrame({
        "piece": rows["piece"].iloc[0], "key": key, "parent_key": parent_key, "depth": at, "conv_id": least,
        "parent_conv_id": pd.array(parent[:, 4], "Int64"), "n_convs": end - start,
        "n_children": np.where(bottom, forks + (new & (depth[start] > at)), new), "n_leaves": leaves[end] - leaves[start],
        "saved_tokens": saved, "ends": [e if k else None for e, k in zip(ends, key)],
        "ends_sha256": [None if k else hashlib.sha256(e.encode()).hexdigest() if e else NO_ENDS for e, k in zip(ends, key)],
    }).assign(parent_conv_id=lambda f: f["parent_conv_id"].mask(f["parent_key"].notna() | (f["depth"] == 0)))


def hashed_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per key over its pieces' ids, which arrive in order; only one piece is held at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch["key"], batch["ends"]):
            if name == key:
                digest.update(b",")
            else:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = name, hashlib.sha256()
            digest.update(ends.encode())
        yield pd.DataFrame(done, columns=["named", "ends_sha256"])
    if digest:
        yield pd.DataFrame({"named": [key], "ends_sha256": [digest.hexdigest()]})


def piece_borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """What each piece's first and last conversation have in common with their neighbours outside it; -1 for none."""
    borders, last = {}, None
    for row in ordered.mapInPandas(first_and_last, "piece int, first binary, last binary").orderBy("piece").toLocalIterator():
        shared = -1 if last is None else common_turns(last["last"], row["first"])
        if last is not None:
            borders[last["piece"]] = (borders[last["piece"]][0], shared)
        borders[row["piece"]], last = (shared, -1), row
    return borders


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, conversation: str = "conv_id", order: str = "turn",
                speaker: str = "role", text: str = "text", piece_turns: int = 1 << 19) -> DataFrame:
    """Every distinct beginning of the conversations, as the nodes of a trie.

    ``members`` lists conversations, so that those without turns count too; it defaults to
    those in ``turns``.  Sorted conversations are cut into pieces of about ``piece_turns`` turns.
    Each becomes a forest in one task, and only nodes that touch its edges are merged with others.

    Result, one row per node: conversation (smallest member), depth (turns; 0 is the root),
    parent_conv_id (its parent's smallest member), n_convs (members), n_children, n_leaves
    (nodes below it, or itself, without children), saved_tokens (bytes of text that members
    at or below it need not repeat), ends_sha256 (digest of the ids, ascending and joined by commas,
    of the members that end here).

    Turns follow by ``order`` (null first), speaker and text.  A null speaker or text is empty.
    A repeated row is a turn of its own.  Rows without a conversation id are left out, and an
    empty table has no nodes.  A conversation's digests, 24 bytes a turn, are one row.
    Other columns are ignored.
    """
    spark = turns.sparkSession
    shared_root(spark)
    paths = staged(turn_paths(turns, turns if members is None else members, conversation, order, speaker, text), "turn-paths")
    size = paths.agg(F.sum(1 + F.octet_length("path") / TURN)).first()[0] or 0
    ordered = (paths.repartitionByRange(1 + int(size) // piece_turns, "path", "conv").sortWithinPartitions("path", "conv")
               .withColumn("piece", F.spark_partition_id()).checkpoint())
    nodes = staged(ordered.mapInPandas(partial(forest, borders=piece_borders(ordered)), NODE), "trie-nodes")

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.where("key IS NOT NULL")
    ends = (parts.where("ends <> ''").select("key", "piece", "ends").repartition("key").sortWithinPartitions("key", "piece")
            .mapInPandas(hashed_ends, "named binary, ends_sha256 string"))
    whole = (parts.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"),
                                      F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counts])
             .join(ends, F.col("key") == F.col("named"), "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
    whole = staged(whole.select("key", "parent_key", "depth", "conv_id", *counts, "ends_sha256"), "trie-borders")
    names = whole.select(F.col("key").alias("named"), F.col("conv_id").alias("parent_conv_id"))

    def result(frame):
        return frame.select(F.col("conv_id").alias(conversation), "depth", "parent_conv_id", *counts, "ends_sha256")

    closed = nodes.where("key IS NULL")
    hanging = closed.where("parent_key IS NOT NULL").select(whole.columns).unionByName(whole)
    return (result(closed.where("parent_key IS NULL"))
            .unionByName(result(hanging.join(names, F.col("parent_key") == F.col("named"), "left"))))
