"""The trie of conversations against one built turn by turn."""

import hashlib
from collections import defaultdict

import numpy as np

from fareway.llm.prefix_trie import prefix_trie


def trie_by_hand(turns, members):
    """Nodes as tuples in the operator's order of columns."""
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(said.get(c, []))) for c in members if c is not None}
    nodes = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            nodes[path[:d]].append(conv)
    below = {p: [q for q in nodes if q[:len(p)] == p] for p in nodes}
    inner = {q[:-1] for q in nodes if q}
    return sorted((min(convs), len(p), min(nodes[p[:-1]]) if p else -1, len(convs), sum(q[:-1] == p and q != p for q in below[p]),
                   sum(q not in inner for q in below[p]), sum((len(nodes[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q),
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if paths[c] == p).encode()).hexdigest())
                  for p, convs in nodes.items())


def built(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


def made_up(draw, conversations, texts=("yes", "no", "é", None, "")):
    """Made-up chat turns over few texts, so that many conversations begin alike."""
    return [(c, None if draw.random() < 0.05 else t, str(draw.choice(["user", "bot"])) if t % 3 else None,
             texts[draw.integers(len(texts))] if draw.random() < 0.4 else "yes")
            for c in range(conversations) for t in range(draw.integers(1, 7))]


def test_nodes_equal_those_built_by_hand(spark):
    turns = made_up(np.random.default_rng(7), 150)
    turns += [(c, t, "user", "same") for c in range(300, 340) for t in range(3)] + turns[:3] + [(500, t, "bot", "deep") for t in range(120)]
    members = sorted({t[0] for t in turns}) + [900, 901, None]
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = spark.createDataFrame([*turns, (None, 0, "user", "lost")], schema).selectExpr("*", "1 AS depth")
    ids = spark.createDataFrame([(m,) for m in members], "conv_id bigint")
    expected = trie_by_hand(turns, members)
    # In one piece, and in pieces so small that equal conversations lie across many borders.
    for piece_turns in (1 << 19, 30):
        assert built(prefix_trie(rows, ids, piece_turns=piece_turns)) == expected


def test_small_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    one = [(7, 0, "user", "word " * 100000)]
    assert built(prefix_trie(spark.createDataFrame(one, schema))) == trie_by_hand(one, [7])
    without_turns = spark.createDataFrame([(3,), (2,)], "conv_id bigint")
    assert built(prefix_trie(spark.createDataFrame([], schema), without_turns)) == trie_by_hand([], [2, 3])
