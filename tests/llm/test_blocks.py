"""Large groups in blocks, and lists of vectors that keep their size."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np

from cohortflow.llm import embedding_dedup
from cohortflow.llm.blocks import meeting_blocks


def test_all_members_of_a_large_group_meet_in_bounded_blocks(spark):
    members = spark.range(130).selectExpr("if(id < 100, 'hot', concat('few', id % 10)) as k", "id")
    blocks = {}
    for r in meeting_blocks(members, ["k"], "id", 20).collect():
        blocks.setdefault((r.k, r.left, r.right), []).append((r.part, r.id))
    assert max(map(len, blocks.values())) < 70
    met = Counter()
    for (_, left, right), rows in blocks.items():
        # As its users do, count members of one part in that part's own block only.
        met.update((a, b) for (p, a), (q, b) in combinations(sorted(rows, key=lambda r: r[1]), 2) if left == right or p != q)
    keys = {i: "hot" if i < 100 else i % 10 for i in range(130)}
    assert met == Counter(pair for pair in combinations(range(130), 2) if keys[pair[0]] == keys[pair[1]])


def test_lists_keep_their_size_and_near_vectors_share_one():
    random = np.random.default_rng(3)
    far = embedding_dedup.unit(random.normal(size=(40_000, 32)))
    off = random.normal(size=(1000, 32))
    off -= (off * far[:1000]).sum(1, keepdims=True) * far[:1000]
    near = 0.935 * far[:1000] + np.sqrt(1 - 0.935 ** 2) * embedding_dedup.unit(off)
    for n in (4_000, 40_000):
        model = embedding_dedup.Quantiser(far[-5_000:], n // 20)
        sizes = np.bincount(model.lists(far[:n]).ravel())
        assert sizes.max() < 8 * 20 * embedding_dedup.PROBES
        shared = [len(np.intersect1d(a, b)) > 0 for a, b in zip(model.lists(far[:1000]), model.lists(near))]
        assert np.mean(shared) > 0.95


def test_links_over_two_levels_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LIST_SIZE", 10)
    monkeypatch.setattr(embedding_dedup, "MOST_COARSE", 8)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    random = np.random.default_rng(4)
    heart = np.repeat(random.normal(size=(60, 16)), 10, 0)
    vectors = embedding_dedup.unit(heart + 0.25 * random.normal(size=heart.shape))
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_embeddings(
        spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    labels = np.arange(len(vectors)) % 2
    near = (vectors @ vectors.T >= embedding_dedup.SIMILARITY) & (labels[:, None] == labels)
    want = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert want.sum() > 500 and (found <= want).all() and found.sum() >= 0.97 * want.sum()
