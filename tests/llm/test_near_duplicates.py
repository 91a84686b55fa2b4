"""Near-duplicate documents and vectors against brute force over all pairs."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from airpulse.llm import simhash, vectors
from airpulse.llm.components import connected_components


def smallest_reachable(ids, linked):
    """Component of each id, by joining all pairs that ``linked`` accepts."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and linked(i, j):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in ids}


def plain_simhash(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    draw = random.Random(5)
    words = ["w%d" % k for k in range(400)] + ["Éa", "LÀ", "x y"]
    texts = []
    for _ in range(60):
        base = [draw.choice(words) for _ in range(draw.choice([1, 2, 3, 80, 400]))]
        texts.append(" ".join(base))
        for _ in range(draw.choice([0, 0, 1, 4])):
            near = list(base)
            near[draw.randrange(len(near))] = draw.choice(words)
            texts.append("\t ".join(near))
    return [*texts, *texts[:7], None, "", "  \n", "one", "ONE"]


def test_simhash_groups_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(k * 3 + 5, text, "extra", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, fp int")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r[0]: plain_simhash(r[1], 3) for r in rows}
    assert {i: r.fp % 2 ** 64 for i, r in found.items()} == prints
    expected = smallest_reachable(sorted(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == expected


@pytest.mark.parametrize("thresholds", [[1, 1], [0, 0, 1]])
def test_every_threshold_allocation_finds_all_links(spark, monkeypatch, thresholds):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2 ** 62, 150)
    flips = [sum(1 << int(b) for b in rng.choice(62, k, replace=False)) for k in rng.integers(0, 6, 150)]
    prints = sorted({*base.tolist(), *(base ^ np.array(flips)).tolist()})
    monkeypatch.setattr(simhash, "plan_partitions", lambda _, distance: (
        simhash.group_bits(np.eye(64), len(thresholds)), thresholds))
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 40)
    table = spark.createDataFrame([(k, fp) for k, fp in enumerate(prints)], "node long, fp long")
    groups = {r.node: r.component_id for r in connected_components(simhash.near_links(table, 3)).collect()}
    expected = smallest_reachable(range(len(prints)), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {k: groups.get(k, k) for k in range(len(prints))} == expected


def test_thresholds_follow_estimated_candidates():
    cost, chosen = simhash.allocate_thresholds([16] * 4, [10.0] * 4, 1000, 3)
    assert chosen == [0, 0, 0, 0]
    _, skewed = simhash.allocate_thresholds([22, 21, 21], [1e12, 1.0, 1.0], 1000, 3)
    assert skewed[0] == -1 and sum(t + 1 for t in skewed) == 4


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (159, 160)]
    found = {r.node: r.component_id for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 161)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def made_up_vectors():
    rng = np.random.default_rng(9)
    points = [rng.standard_normal(32) for _ in range(120)]
    group = [points[0] + 0.05 * rng.standard_normal(32) for _ in range(150)]
    pairs = [p + 0.25 * rng.standard_normal(32) for p in points[1:40]]
    vectors_ = [x.astype(np.float32).tolist() for x in (*points, *group, *pairs, *points[:5], 2 * points[7])]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31,
           [1.0, 0.0], [1.0, 0.1]]
    return [*vectors_, *odd]


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 64)
    data = made_up_vectors()
    table = spark.createDataFrame([(k, v, "x", 0) for k, v in enumerate(data)],
                                  "vec_id long, embedding array<float>, component_id string, links int")
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}

    def cosine(i, j):
        a, b = data[i], data[j]
        if not a or not b or len(a) != len(b) or None in a or None in b:
            return 0.0
        a, b = np.array(a, np.float64), np.array(b, np.float64)
        if not (np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any()):
            return 0.0
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    ids = range(len(data))
    expected = {i: sum(i != j and cosine(i, j) >= 0.9 for j in ids) for i in ids}
    got = {i: r.n_links for i, r in found.items()}
    assert all(got[i] <= expected[i] for i in ids)
    assert sum(got.values()) >= 0.98 * sum(expected.values())
    groups = smallest_reachable(ids, lambda i, j: cosine(i, j) >= 0.93)
    assert np.mean([found[i].component_id == groups[i] for i in ids]) > 0.98
    assert [found[i].n_links for i in list(ids)[-8:-2]] == [0] * 6


def test_nothing_to_compare(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vectors.near_vectors(none).collect()[0][1:] == (0, 1)
    assert vectors.near_vectors(none.where("false")).count() == 0
