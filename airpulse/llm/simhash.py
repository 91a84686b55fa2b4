"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Pairs are found by the generalised pigeonhole principle. The 64 bits are cut
into partitions that keep correlated bits together, and each partition i gets a
threshold t_i with sum(t_i + 1) = distance + 1: two fingerprints within the
distance must then agree up to t_i bits in at least one partition. Thresholds
are allocated by dynamic programming on candidate counts estimated from all
fingerprints. Partition values are probed up to their threshold, candidates are
verified on all 64 bits, and each task passes on only the links that join its
groups, never all pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import ceil, comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import bound, corpus, pair_blocks, spread_join, stored
from airpulse.llm.components import connected_components

BITS = 64
HASH_SEED = 42
#: Rows that one comparing task takes from a group; larger groups are cut into blocks.
BLOCK_ROWS = 8192
#: Cost of shuffling one probe, and of comparing one candidate pair, in the same unit.
PROBE_COST, PAIR_COST = 1.0, 0.002


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A bit
    is set if it is set in over half of the shingles' hashes, repeats included.
    A text with fewer words is one shingle; without words the result is 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = min(shingle_words, len(words))
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e - 1], HASH_SEED) for s, e in zip(starts, ends[n - 1:])),
                         "<u8", len(words) - n + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = ones.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp) of every document."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fp"))


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of each two of the 64 bits over all fingerprints."""
    def products(batches):
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.unpackbits(batch.fp.to_numpy("<i8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float64)
            bits = np.hstack([bits, np.ones((len(bits), 1))])
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(total.size), "total": total.ravel()})

    cells = prints.select("fp").mapInPandas(products, "cell int, total double")
    sums = np.zeros((BITS + 1) ** 2)
    for row in cells.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[row.cell] = row.total
    sums = sums.reshape(BITS + 1, BITS + 1)
    n = max(sums[-1, -1], 1)
    mean = sums[-1, :-1] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs((sums[:-1, :-1] / n - np.outer(mean, mean)) / np.outer(spread, spread))


def group_bits(correlation: np.ndarray, n_groups: int) -> list[list[int]]:
    """Cut the bits into groups of near-equal size, each gathered around correlated bits."""
    left, groups = set(range(BITS)), []
    for k in range(n_groups):
        size = ceil(len(left) / (n_groups - k))
        group: list[int] = []
        while len(group) < size:
            near = group or sorted(left)
            best = max(sorted(left), key=lambda bit: correlation[bit, near].sum())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(widths: list[int], collisions: list[float], n_prints: int, distance: int
                        ) -> tuple[float, list[int]]:
    """The cheapest thresholds with sum(t + 1) = distance + 1, and their cost.

    ``collisions`` is each partition's number of pairs with equal values. A
    threshold of -1 leaves a partition out."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for width, equal in zip(widths, collisions):
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                reach = sum(comb(width, j) for j in range(t + 1))
                total = cost + reach * (n_prints * PROBE_COST + equal * PAIR_COST)
                if used + t + 1 not in step or total < step[used + t + 1][0]:
                    step[used + t + 1] = (total, [*chosen, t])
        best = step
    return best[distance + 1]


def _value(bits: list[int]):
    """The partition value of a fingerprint: its chosen bits, packed."""
    packed = F.lit(0).cast("long")
    for place, bit in enumerate(bits):
        one = F.shiftrightunsigned("fp", bit).bitwiseAND(F.lit(1).cast("long"))
        packed = packed.bitwiseOR(F.shiftleft(one, place))
    return packed


def _probes(number: int, bits: list[int], threshold: int):
    """The partition's value with up to ``threshold`` bits flipped; ``home`` marks the value itself."""
    flips = [sum(1 << place for place in places)
             for t in range(threshold + 1) for places in combinations(range(len(bits)), t)]
    return bound(_value(bits), lambda value: F.transform(F.lit(np.array(flips, np.int64)), lambda flip: F.struct(
        F.xxhash64(F.lit(number), value.bitwiseXOR(flip)).alias("value"), (flip == 0).alias("home"))))


def plan_partitions(prints: DataFrame, distance: int) -> tuple[list[list[int]], list[int]]:
    """Choose the bit partitions and their thresholds for these fingerprints."""
    correlation = bit_correlation(prints)
    layouts = {m: group_bits(correlation, m) for m in range(max(1, (distance + 1) // 2), distance + 2)}
    values = [F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), _value(bits).alias("value"))
              for m, groups in layouts.items() for i, bits in enumerate(groups)]
    counts = (prints.select(F.explode(F.array(*values)).alias("v")).groupBy("v.m", "v.i", "v.value")
              .count().groupBy("m", "i")
              .agg(F.sum("count").alias("n"), F.sum(F.col("count") * (F.col("count") - 1) / 2).alias("equal")))
    found = {(r.m, r.i): r for r in counts.collect()}
    if not found:
        return layouts[distance + 1], [0] * (distance + 1)
    plans = []
    for m, groups in layouts.items():
        cost, chosen = allocate_thresholds([len(g) for g in groups], [found[m, i].equal for i in range(m)],
                                           found[m, 0].n, distance)
        plans.append((cost, -m, groups, chosen))
    _, _, groups, chosen = min(plans)
    return groups, chosen


class Forest:
    """Sets of row numbers that links join; keeps only the links that joined two sets."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.kept: list[tuple[int, int]] = []

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            if not len(a):
                return
            high, low = np.maximum(a, b), np.minimum(a, b)
            # One link for each upper root, so that every kept link joins two sets.
            upper, first = np.unique(high, return_index=True)
            self.kept += zip(left[first].tolist(), right[first].tolist())
            onto = np.arange(len(self.root))
            onto[upper] = low[first]
            while not np.array_equal(onto, onto[onto]):
                onto = onto[onto]
            self.root = onto[self.root]


def link_block(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that join the fingerprints of one block which lie within the distance."""
    rows = rows.sort_values(["value", "home"], ascending=[True, False], ignore_index=True)
    value, home = rows.value.to_numpy(), rows.home.to_numpy()
    fp = rows.fp.to_numpy(np.int64).view(np.uint64)
    forest, at, step = Forest(len(rows)), np.arange(len(rows)), 1
    # Home rows come first in their run: a row that isn't home only meets rows before it.
    while True:
        at = at[at + step < len(rows)]
        at = at[(value[at] == value[at + step]) & home[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= distance]
        forest.add(near, near + step)
        step += 1
    node = rows.node.to_numpy()
    a, b = np.array(forest.kept, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": node[a], "b": node[b]})


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (node, fp) within the bit distance."""
    partitions, thresholds = plan_partitions(prints, distance)
    probes = [_probes(i, bits, threshold) for i, (bits, threshold) in enumerate(zip(partitions, thresholds))
              if threshold >= 0]
    keyed = prints.select("node", "fp", F.explode(F.concat(*probes)).alias("probe")) \
        .select("node", "fp", "probe.value", "probe.home")
    n_groups = max(1, ceil(prints.count() * len(probes) / (BLOCK_ROWS // 4)))
    keyed = keyed.withColumn("bin", F.pmod(F.xxhash64("value"), F.lit(n_groups)))
    blocks = pair_blocks(keyed, "bin", "node", BLOCK_ROWS)
    return blocks.groupBy("bin", "low", "high").applyInPandas(
        lambda rows: link_block(rows, distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns (doc_id, fp, component_id) per row of ``docs`` (columns doc_id and
    text; others are ignored); component_id is the smallest doc_id of the group.
    Texts without words share fingerprint 0 and are linked like any other. A row
    without doc_id keeps a null component unless equal texts have an id. Repeated
    rows stay repeated; an empty table gives an empty result."""
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(found.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"),
                    "distinct-fingerprints")
    groups = connected_components(near_links(prints, distance))
    named = prints.join(groups, "node", "left").select(
        "fp", F.coalesce("component_id", "node").alias("component_id"))
    return spread_join(found, named, "fp", "left").select("doc_id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(corpus(spark, sf_dir), shingle_words=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
