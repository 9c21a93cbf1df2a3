"""Operators on whole corpora, each against brute force on made-up rows."""

from collections import Counter, defaultdict

import numpy as np

from fareway.llm import components, embedding_dedup, jaccard_join, mixing, packing


def words(draw, n):
    return " ".join(f"w{i}" for i in draw.integers(0, 5000, n))


def reached(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain_and_single_nodes(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (7, 7), (200, 200)]
    got = components.connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == reached(pairs, {n for p in pairs for n in p}) and len(got) == 44


def test_bins_stay_small_in_a_large_group(spark):
    members = spark.range(1200).selectExpr("id AS member", "0 AS group")
    bins = components.paired_blocks(members, ["group"], "member", side=16, rows=200).groupBy("bin").count().collect()
    assert sum(r["count"] for r in bins) == 1200 * 75 and max(r["count"] for r in bins) < 1000


def test_near_copies_link_as_in_brute_force(spark):
    draw = np.random.default_rng(3)
    texts = [words(draw, 60) for _ in range(30)]
    for base in texts[:6]:
        for change in (1, 2, 5, 25):
            near = base.split()
            near[-change:] = words(draw, change).split()
            texts.append(" ".join(near))
    texts += [texts[0].upper(), texts[0], None, "", "two words", "Two  words", "other words"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, class_id string")
    sets = [set(jaccard_join.ngrams(t, 5).tolist()) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    degree, root = Counter(n for p in pairs for n in p), reached(pairs, range(len(texts)))
    got = jaccard_join.join_similar(rows, side=4).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (root[i], degree[i]) for i in range(len(texts))}
    assert len(pairs) > 20 and jaccard_join.join_similar(rows.limit(0)).count() == 0


def test_bands_reach_the_wanted_recall():
    for similarity, recall in ((0.8, 0.999), (0.5, 0.9), (0.95, 0.99)):
        bands, rows = jaccard_join.band_plan(similarity, recall)
        assert 1 - (1 - similarity**rows) ** bands >= recall


def test_close_vectors_link_as_in_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 32))
    near = np.repeat(base[:5], 8, axis=0) + draw.normal(size=(40, 32)) * 0.1
    vectors = [*np.concatenate([base, near]).tolist(), base[0].tolist(), (2 * base[0]).tolist(),
               None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], []]
    labels = [i % 2 if i < 40 else 0 for i in range(len(vectors))]
    labels[3] = None
    rows = spark.createDataFrame([(i, v, x) for i, (v, x) in enumerate(zip(vectors, labels))],
                                 "vec_id bigint, embedding array<double>, label int")
    unit = np.array(vectors[:82]) / np.linalg.norm(vectors[:82], axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    pairs = [(i, j) for i in range(82) for j in range(i) if close[i, j] and labels[i] is not None and labels[i] == labels[j]]
    degree, root = Counter(n for p in pairs for n in p), reached(pairs, range(len(vectors)))
    got = {r.vec_id: r for r in embedding_dedup.duplicate_embeddings(rows, side=6).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (degree[i], root[i]) for i in range(len(vectors))}


def corpus(spark, draw, n):
    sources = ["big" if i % 3 == 0 else [None, "a", "b", "c"][i % 4] for i in range(n)]
    rows = [(i, words(draw, int(draw.integers(1, 80))), s) for i, s in enumerate(sources)]
    return spark.createDataFrame([*rows, (n, None, "a"), (n + 1, " ", None)], "doc_id bigint, text string, source string")


def test_mix_meets_its_targets_and_repeats_itself(spark):
    docs = corpus(spark, np.random.default_rng(5), 900)
    got = mixing.mix_sources(docs, width=8).join(docs, "doc_id").collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(7), width=8).collect()}
    assert {r.doc_id: r.taken for r in got} == again and len(got) == 902
    taken, size = defaultdict(int), defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        size[r.source] += r.size
        assert r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0
    # Shares by weight 1, 2, 3, 1, 2 in code-point order with null last; what exceeds three times a source is shared again.
    weights, full, total = dict(zip(["a", "b", "big", "c", None], [1, 2, 3, 1, 2])), set(), sum(size.values())
    while True:
        left = total - sum(3 * size[s] for s in full)
        share = {s: 3 * size[s] if s in full else left * w / sum(v for t, v in weights.items() if t not in full) for s, w in weights.items()}
        over = {s for s in weights if share[s] > 3 * size[s]} - full
        if not over:
            break
        full |= over
    assert all(abs(r.target - share[r.source]) < 1e-6 for r in got)
    assert all(abs(taken[s] - share[s]) <= 40 for s in share)


def test_packing_keeps_every_word_and_every_constraint(spark):
    docs = corpus(spark, np.random.default_rng(6), 300)
    long = spark.createDataFrame([(1000, "long " * 450, "a"), (1001, "long " * 450, "b")], docs.schema)
    got = packing.pack_documents(docs.unionByName(long), capacity=100, shard_rows=80).join(
        docs.unionByName(long).select("doc_id", "source", "text"), "doc_id").collect()
    covered, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        covered[r.doc_id].append((r.start, r.size))
        if r.size:
            sequences[r.sequence].append(r)
    for r in got:
        spans = sorted(covered[r.doc_id])
        assert len(spans) == r.n_pieces and sum(n for _, n in spans) == len((r.text or "").split())
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
    for rows in sequences.values():
        assert sum(r.size for r in rows) <= 100
        assert len({r.text for r in rows}) == len(rows)
        assert max(Counter(r.source for r in rows if r.source != "big").values(), default=0) <= 2


def test_best_fit_takes_the_tightest_bin_without_a_conflict():
    # Sizes with source bits 1 and 2: the third piece fits bin 0 best but shares its source.
    assert list(packing.best_fit([(6, 1, 0), (5, 2, 0), (4, 1, 0), (3, 2, 0)], 10)) == [0, 1, 1, 0]


def test_texts_that_share_a_template_form_no_large_group(spark):
    draw = np.random.default_rng(12)
    # Made-up pages: 57 words of one template, then as many of their own; some come again, a little changed.
    template = words(draw, 60)
    texts = [f"{template} {words(draw, 43)}" for _ in range(3000)]
    texts += [t.rsplit(" ", 1)[0] + " changed" for t in texts[:50]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    plan = jaccard_join.band_plan(0.8, 0.999)
    signer, sets = jaccard_join.Signer(*plan), [jaccard_join.ngrams(t, 5) for t in texts]
    signed = [(i, *signer.bands(s)) for i, s in enumerate(sets)]
    classes = spark.createDataFrame([(i, bands.tolist(), bytearray(sketch)) for i, bands, sketch in signed],
                                    "member bigint, bands array<bigint>, sketch binary")
    groups = jaccard_join.candidate_groups(classes, 0.8, 256).groupBy("component").count().collect()
    assert max(g["count"] for g in groups) <= 10
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.join_similar(rows).collect()}
    assert got == {i: (i - 3000, 1) if i >= 3000 else (i, int(i < 50)) for i in range(3050)}


def test_components_of_a_star_and_its_leaves(spark):
    # One node with most edges, which several tasks share.
    pairs = [(5000, i) for i in range(1, 3000)] + [(i, i + 10_000) for i in range(1, 100)] + [(7001, 7000)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == {**{n: 1 for p in pairs[:-1] for n in p}, 7000: 7000, 7001: 7000}


def test_vectors_of_extreme_size_link(spark):
    vectors = [[1e200, 1.0], [1e200, 1.0], [1e-200, 1e-202], [2.0, 0.02], [float("inf"), 1.0], [float("inf"), 1.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.component_id, r.n_links) for r in embedding_dedup.duplicate_embeddings(rows).collect()}
    assert got == {0: (0, 3), 1: (0, 3), 2: (0, 3), 3: (0, 3), 4: (4, 0), 5: (5, 0)}
    assert embedding_dedup.duplicate_embeddings(rows.limit(0)).count() == 0
