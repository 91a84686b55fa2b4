"""The Merkle manifest against plain trees built in one place."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from airpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, tree int"


def plain_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and the siblings of each leaf from the lowest level up."""
    siblings = [[] for _ in leaves]
    places, level = list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(places):
            start = place - place % 3
            siblings[leaf] += [level[k] for k in range(start, min(start + 3, len(level))) if k != place]
        level = [plain_hash(*level[k:k + 3]) for k in range(0, len(level), 3)]
        places = [place // 3 for place in places]
    return level[0], siblings


def plain_manifest(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0], plain_hash(*map(plain_field, row[:5]))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    found, roots = [], []
    for name in names:
        leaves = sorted(trees[name], key=lambda leaf: (leaf[0] is not None, leaf))
        root, siblings = plain_tree([digest for _, digest in leaves])
        roots.append(root)
        found.append((leaves, root, siblings))
    top, upper = plain_tree(roots)
    return sorted((doc_id or 0, leaf, subroot, top, plain_hash(*own, *above))
                  for (leaves, subroot, siblings), above in zip(found, upper)
                  for (doc_id, leaf), own in zip(leaves, siblings))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "é": 4, None: 1, "": 2}, {"hot": 3000, "B": 1, "a": 28, None: 82}])
def test_matches_plain_trees(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "PARTITION_LEAVES", 200)
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            text = [None, "", f"text {n}\nline", "é" * 9, "long " * 40_000][n % 4 if n > 5 else n % 5]
            rows.append((n * 7 % 5003, source, [None, "en"][n % 2], [None, n][n % 3 > 0], text, "x", 1))
    if len(rows) > 1:
        rows += [rows[0], (None, None, None, None, None, "x", 1), (rows[0][0], *rows[1][1:])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proofs = manifest.manifest(docs, same=manifest.leaf_digest(F.col("text")))
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = proofs.select("*", F.sha2(beside, 256).alias("checked"),
                          manifest.folded_root(F.col("same"), F.col("proof")).alias("folded")).collect()
    assert all(r.folded == r.root for r in found)
    assert sorted((r.doc_id or 0, r.leaf, r.subroot, r.root, r.checked) for r in found) == plain_manifest(rows)


def test_changed_text_fails_and_empty_table_is_empty(spark):
    rows = [(k, "a", "en", 1, f"line {k}\nmore", "x", 1) for k in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = manifest.leaf_digest(F.when(F.col("doc_id") == 4, F.lit("other")).otherwise(F.col("text")))
    proofs = manifest.manifest(docs, received=changed)
    ok = proofs.select("doc_id", (manifest.folded_root(F.col("received"), F.col("proof")) == F.col("root")).alias("ok"))
    assert {r.doc_id for r in ok.collect() if not r.ok} == {4}
    assert manifest.manifest(docs.limit(0)).count() == 0
