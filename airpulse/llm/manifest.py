"""Merkle manifest of a dataset, with a proof for every document.

Every document is a leaf of its source's hash tree, and the roots of the sources are the
leaves of one more tree. Any change to a document, its order or its number changes the
root. A document's proof holds the digests beside its path; with them, anyone who has the
document and the root can check it without the rest of the dataset.

Proofs are made for whole leaf partitions at a time. A partition lists the nodes that
its leaves' paths need and that it can't derive itself, each once however many leaves
need it; fetches them in one join; derives the inner nodes that its leaves share; and
then writes out the proof of each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.llm.common import corpus, id_bucket, stored

#: Nodes that are hashed together into one of the next level.
ARITY = 3
#: Levels that a partition climbs by itself, and the leaves of such a subtree.
CLIMB = 6
WIDTH = ARITY ** CLIMB
#: Leaves that a partition holds on average, as whole subtrees.
PARTITION_LEAVES = 4096
NODE = "part long, tree string, level int, index long, size long, digest string, top boolean"
NODE_TYPES = pa.schema([("part", pa.int64()), ("tree", pa.string()), ("level", pa.int32()), ("index", pa.int64()),
                        ("size", pa.int64()), ("digest", pa.string()), ("top", pa.bool_())])
PROOF = "array<struct<before:string,after:string>>"
PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def runs(digests: list[str]) -> Iterator[list[str]]:
    return (digests[k:k + ARITY] for k in range(0, len(digests), ARITY))


def climb(digests: list[str], size: int) -> list[list[str]]:
    """The levels of a subtree from its lowest up to CLIMB levels above, or to the root.

    ``size`` is the number of nodes that the whole tree has on the lowest level."""
    levels = [digests]
    while size > 1 and len(levels) <= CLIMB:
        levels.append([digest("".join(run)) for run in runs(levels[-1])])
        size = ceil(size / ARITY)
    return levels


def beside(run: list[str]) -> list[dict[str, str]]:
    """For each node of a run, the digests before and after it."""
    return [{"before": "".join(run[:k]), "after": "".join(run[k + 1:])} for k in range(len(run))]


def subtrees(rows: list[dict]) -> Iterator[tuple[dict, list[dict]]]:
    """Rows (tree, index, ...) as whole subtrees in order, each with its first row."""
    rows.sort(key=lambda row: (row["tree"], row["index"]))
    for _, members in groupby(rows, key=lambda row: (row["tree"], row["index"] // WIDTH)):
        members = list(members)
        yield members[0], members


def climber(inner: bool):
    """Raise subtrees by up to CLIMB levels; ``inner`` also returns the levels between."""
    def raised(table: pa.Table) -> pa.Table:
        found = []
        for first, members in subtrees(table.to_pylist()):
            levels, size, start = climb([row["digest"] for row in members], first["size"]), first["size"], first["index"]
            for k, level in enumerate(levels):
                top = k == len(levels) - 1
                if top or inner and k:
                    found += [{"part": first["part"], "tree": first["tree"], "level": first["level"] + k, "size": size,
                               "index": start + i, "digest": d, "top": top} for i, d in enumerate(level)]
                size, start = ceil(size / ARITY), start // ARITY
        return pa.Table.from_pylist(found, schema=NODE_TYPES)

    return raised


def missing_nodes(table: pa.Table) -> pa.Table:
    """The nodes that a partition needs for its paths to the roots and can't derive from its own."""
    found = []
    for (tree, level, size), rows in groupby(
            sorted(table.to_pylist(), key=lambda row: row["tree"]), key=lambda row: (row["tree"], row["level"], row["size"])):
        known = {row["index"] for row in rows}
        while size > 1:
            parents = {i // ARITY for i in known}
            found += [{"part": table["part"][0].as_py(), "tree": tree, "level": level, "index": i}
                      for p in sorted(parents) for i in range(p * ARITY, min(p * ARITY + ARITY, size)) if i not in known]
            known, size, level = parents, ceil(size / ARITY), level + 1
    return pa.Table.from_pylist(found, schema=pa.schema([NODE_TYPES.field(k) for k in ("part", "tree", "level", "index")]))


def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Add the proof of each leaf and the root of its tree, from the partition's leaves and the fetched nodes."""
    nodes = {(row["tree"], row["level"], row["index"]): row["digest"] for row in fetched.to_pylist()}
    rows = leaves.select(["tree", "index", "size", "digest"]).to_pylist()
    for place, row in enumerate(rows):
        row["place"] = place
    paths: list = [None] * len(rows)
    roots: list = [None] * len(rows)
    held = [(first, members, climb([row["digest"] for row in members], first["size"]))
            for first, members in subtrees(rows)]
    for tree, parts in groupby(held, key=lambda part: part[0]["tree"]):
        parts = list(parts)
        level, size = len(parts[0][2]) - 1, parts[0][0]["size"]
        size = ceil(size / ARITY ** level)
        known = {first["index"] // ARITY ** level: levels[-1][0] for first, _, levels in parts}
        upper: list[dict] = []
        while size > 1:
            steps, parents = {}, {}
            for p in {i // ARITY for i in known}:
                run = [known.get(i) or nodes[tree, level, i] for i in range(p * ARITY, min(p * ARITY + ARITY, size))]
                steps.update(zip(range(p * ARITY, size), beside(run)))
                parents[p] = digest("".join(run))
            upper.append(steps)
            known, size, level = parents, ceil(size / ARITY), level + 1
        for first, members, levels in parts:
            lower = [[step for run in runs(nodes_) for step in beside(run)] for nodes_ in levels[:-1]]
            at = first["index"] // ARITY ** len(lower)
            above = [steps[at // ARITY ** k] for k, steps in enumerate(upper)]
            for i, row in enumerate(members):
                paths[row["place"]] = [steps[i // ARITY ** k] for k, steps in enumerate(lower)] + above
                roots[row["place"]] = known[0]
    return leaves.drop_columns(["part"]).append_column("proof", pa.array(paths, PROOF_TYPE)) \
        .append_column("root", pa.array(roots, pa.string()))


def partitioned(nodes: DataFrame, n_parts: int) -> DataFrame:
    """Deal nodes to partitions, subtrees whole."""
    return nodes.withColumn("part", F.pmod(F.xxhash64("tree", F.floor(F.col("index") / WIDTH)), F.lit(n_parts)))


def numbered(leaves: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each leaf's ``index`` in its tree and the tree's ``size``. No tree is gathered in one task."""
    n = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(leaves.repartitionByRange(n, "tree", *order).withColumn("range", F.spark_partition_id()), name)
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("tree", "range").count().select(
        "tree", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"), F.sum("count").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return (ranged.withColumn("index", place.cast("long") - 1).join(starts, ["tree", "range"])
            .withColumn("index", F.col("index") + F.col("start")).drop("range", "start"))


def prove(leaves: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``proof`` and ``root`` to leaves (tree, digest, and further columns).

    Leaves of a tree stand in the given order. A proof has one step for each level:
    the digests of the run before and after the node on the leaf's path."""
    leaves = stored(numbered(leaves, order, f"{name}-order"), f"{name}-leaves")
    n_parts = max(1, ceil(leaves.count() / PARTITION_LEAVES))
    held = partitioned(leaves, n_parts)
    lowest = held.select("part", "tree", F.lit(0).alias("level"), "index", "size", "digest")
    own = stored(lowest.groupBy("part").applyInArrow(climber(inner=False), NODE), f"{name}-subtrees")
    nodes, tops = own, own.where("size > 1")
    while tops.take(1):
        above = stored(partitioned(tops, n_parts).groupBy("part").applyInArrow(climber(inner=True), NODE), f"{name}-nodes")
        nodes, tops = nodes.unionByName(above), above.where("top and size > 1")
    wanted = own.groupBy("part").applyInArrow(missing_nodes, "part long, tree string, level int, index long")
    fetched = wanted.join(nodes.drop("part"), ["tree", "level", "index"]).select("part", "tree", "level", "index", "digest")
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in leaves.schema)
    return held.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(expand, f"{kinds}, proof {PROOF}, root string")


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows run together; null as a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column) -> Column:
    """The digest of a document whose text is ``text``."""
    return F.sha2(F.concat(*[field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field(text)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """One row (doc_id, source, leaf, proof, subroot, root) per document.

    ``docs`` has doc_id, source, lang, n_chars and text, all of which may be null; other
    columns are ignored. ``carried`` names columns to compute from the documents and return
    as well. Leaves stand in order of doc_id within their source, null first; rows that
    share an id are ordered by digest, so repeated rows are leaves of their own and their
    order doesn't matter. Null sources form the first tree. An empty table gives an empty one."""
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), "doc_id", "source", leaf_digest(F.col("text")).alias("digest"),
                         *[column.alias(name) for name, column in carried.items()])
    leaves = stored(leaves, "manifest-digests")
    proved = stored(prove(leaves, ["doc_id", "digest"], "manifest"), "manifest-proofs")
    sources = proved.select(F.col("tree").alias("label"), F.col("root").alias("digest")).distinct()
    above = stored(prove(sources.withColumn("tree", F.lit("")), ["label"], "manifest-sources"), "manifest-root")
    return (proved.withColumnsRenamed({"digest": "leaf", "root": "subroot", "tree": "label"})
            .join(above.select("label", "root", F.col("proof").alias("upper")), "label")
            .select("doc_id", "source", "leaf", F.concat("proof", "upper").alias("proof"), "subroot", "root", *carried))


def manifest_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which half lost their line breaks."""
    received = F.when(id_bucket("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = manifest(corpus(spark, sf_dir), received=leaf_digest(received))
    beside_path = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside_path, 256).alias("proof_sha256"),
        folded_root(F.col("received"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
