"""Removal of long strings that occur more than once, anywhere in a corpus.

A sparse suffix array finds the repeats. Each string of the wanted length names one of its
positions, its anchor, by content alone, so that equal strings have their anchors at the
same place. The suffixes that start at anchors are sorted and merged over the cluster:

1. Anchors whose next bytes occur once in the corpus can't belong to a repeat and are left out.
2. Each task sorts the suffixes of its texts into a run. Runs are front-coded: a suffix holds
   only what it doesn't share with the one before it.
3. Runs are cut at common boundaries and exchanged. Loser trees merge them; as they know how
   much each head shares with the last suffix put out, they never compare those bytes again.
4. The shared lengths that come with the merged order tell which strings around
   neighbouring anchors are equal.

Groups of alike suffixes that reach over a boundary, or are very large, are judged in parts.
Each part also names the different strings that may have a twin in another part; their hashes
are counted over the whole cluster, so that no group has to fit in one task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import corpus, spread_join, stored
from airpulse.session import work_dir

#: Suffixes sorted together into one run, and those that one merging task takes on average.
RUN_SUFFIXES, RANGE_SUFFIXES = 50_000, 30_000
#: Suffixes drawn for each boundary between merging tasks.
SAMPLES = 20
#: Alike suffixes that are compared in one place; larger groups are judged in parts.
GROUP_SUFFIXES = 4096
ANCHORS = "key binary, place int, head long"
RUN = ("run long, shared array<int>, rest array<binary>, left array<binary>, twice array<boolean>, "
       "keys array<binary>, places array<int>, entries array<int>")
SEGMENT = "range int, run long, first int, shared array<int>, rest array<binary>, left array<binary>, twice array<boolean>"
FOUND = "run long, entry int, low int, high int, offsets array<int>, text binary"


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split(" ") for column in ddl.split(", "))])


def gram_and_window(length: int) -> tuple[int, int]:
    """The bytes that rank a position as an anchor, and how many positions of a string compete."""
    window = 1 << (2 * length // 3).bit_length() - 1
    return min(16, length // 3), window


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of bytes, and the powers of an odd number and of its inverse modulo 2 ** 64."""
    draw = np.random.default_rng(1)
    base = int(draw.integers(1 << 62, 1 << 63)) * 8 + 3 & (1 << 64) - 1
    steps = [np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64))]
    for step in steps:
        step[0] = 1
        np.cumprod(step, out=step)
    return draw.integers(0, 1 << 64, 256, np.uint64), *steps


class Hashes:
    """Hashes of all substrings of a text, each in constant time."""

    def __init__(self, data: np.ndarray):
        values, up, self.down = powers(1 << max(16, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: int) -> np.ndarray:
        found = (self.sums[start + size] - self.sums[start]) * self.down[start]
        return found ^ found >> np.uint64(32)

    def all(self, size: int) -> np.ndarray:
        found = (self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size]
        return found ^ found >> np.uint64(32)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Hashes]:
    """The anchors of a text, with the first and last start of the strings that name them.

    A string's anchor is the first of its leading positions whose next bytes hash lowest."""
    gram, window = gram_and_window(length)
    hashes = Hashes(data)
    rank = hashes.all(gram) << np.uint64(32) | np.arange(len(data) - gram + 1, dtype=np.uint64)
    step = 1
    while step < window:
        rank = np.minimum(rank[:-step], rank[step:])
        step *= 2
    named = (rank[:len(data) - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.flatnonzero(np.diff(named))
    return named[np.append(change, -1)], np.append(0, change + 1), np.append(change, len(named) - 1), hashes


def anchor_finder(length: int):
    """Each anchor of texts (key, text), with a hash of the bytes that all its strings have after it."""
    reach = length - gram_and_window(length)[1] + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, heads = [], [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                place, _, _, hashes = anchors(np.frombuffer(text.as_buffer(), np.uint8), length)
                keys += [key] * len(place)
                places.append(place)
                heads.append(hashes.of(place, reach).view(np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(np.concatenate(places), pa.int32()),
                                                  pa.array(np.concatenate(heads))], schema=arrow_schema(ANCHORS))

    return find


def shared_length(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes two strings share, of which ``known`` needn't be looked at."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    shared = [0, *(shared_length(a, b) for a, b in pairwise(suffixes))]
    return shared, [suffix[n:] for suffix, n in zip(suffixes, shared)]


def decoded(shared: list[int], rest: list[bytes]) -> Iterator[tuple[int, bytes]]:
    last = b""
    for n, more in zip(shared, rest):
        last = last[:n] + more
        yield n, last


def run_sorter(length: int):
    """Sorted, front-coded runs of the suffixes at the wanted places of texts (key, text, places).

    A suffix ends where the last string of its anchor ends; ``left`` is what the first such
    string has before the anchor. Suffixes that are equal in both share an entry."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        waiting: list[tuple[bytes, bytes, bytes, int]] = []

        def run() -> pa.RecordBatch:
            waiting.sort()
            rights, lefts, twice, entries = [], [], [], []
            for right, left, _, _ in waiting:
                if rights and right == rights[-1] and left == lefts[-1]:
                    twice[-1] = True
                else:
                    rights.append(right)
                    lefts.append(left)
                    twice.append(False)
                entries.append(len(rights) - 1)
            shared, rest = front_coded(rights)
            row = [next(numbers), shared, rest, lefts, twice, [w[2] for w in waiting], [w[3] for w in waiting], entries]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array([value], kind.type) for value, kind in zip(row, arrow_schema(RUN))],
                                              schema=arrow_schema(RUN))

        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"]
                place, first, last, _ = anchors(np.frombuffer(text, np.uint8), length)
                chosen = np.isin(place, row["places"])
                for x, low, high in zip(place[chosen].tolist(), first[chosen].tolist(), last[chosen].tolist()):
                    waiting.append((text[x:high + length], text[low:x], row["key"], x))
                    if len(waiting) == RUN_SUFFIXES:
                        yield run()
        if waiting:
            yield run()

    return sort


def cutter(bounds: list[bytes]):
    """Cut runs at the boundaries, one front-coded segment for each range."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                suffixes = [suffix for _, suffix in decoded(row["shared"], row["rest"])]
                edges = [0, *(bisect_left(suffixes, bound) for bound in bounds), len(suffixes)]
                for number, (a, b) in enumerate(pairwise(edges)):
                    if a < b:
                        segment = {"range": number, "run": row["run"], "first": a, "shared": [0, *row["shared"][a + 1:b]],
                                   "rest": [suffixes[a], *row["rest"][a + 1:b]], "left": row["left"][a:b], "twice": row["twice"][a:b]}
                        yield pa.RecordBatch.from_pylist([segment], schema=arrow_schema(SEGMENT))

    return cut


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of (length shared with the one before, suffix) by a loser tree.

    Yields (length shared with the last one put out, number of the run, suffix). Of two heads,
    the one that shares more with the last suffix put out comes first; only where both share
    equally much are they compared, from there on."""
    size = 1 << max(0, (len(runs) - 1).bit_length())
    heads: list[tuple[int, bytes]] = [next(run, (-1, b"")) for run in runs] + [(-1, b"")] * (size - len(runs))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        (known_a, suffix_a), (known_b, suffix_b) = heads[a], heads[b]
        if known_a != known_b:
            return (a, b) if known_a > known_b else (b, a)
        if known_a < 0:
            return a, b
        known = shared_length(suffix_a, suffix_b, known_a)
        if suffix_a[known:known + 1] <= suffix_b[known:known + 1]:
            heads[b] = known, suffix_b
            return a, b
        heads[a] = known, suffix_a
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while heads[best][0] >= 0:
        yield heads[best][0], best, heads[best][1]
        heads[best] = next(runs[best], (-1, b""))
        node = best + size >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def repeated_strings(group: list[tuple], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For alike suffixes in order, which strings around their anchors occur more than once.

    ``group`` has (shared length, suffix, left part, whether twice in its run). Returns a table
    with a row for each suffix and a column for each number of bytes before the anchor, and one
    that marks each different string once."""
    widest = max(len(left) for _, _, left, _ in group)
    offsets = np.arange(widest + 1)
    before = np.zeros((len(group), widest), np.uint8)
    for k, (_, _, left, _) in enumerate(group):
        before[k, :len(left)] = np.frombuffer(left, np.uint8)[::-1]
    values, up, _ = powers(1 << 16)
    key = np.zeros((len(group), widest + 1), np.uint64)
    np.cumsum(values[before] * up[:widest], axis=1, out=key[:, 1:])
    breaks = np.array([shared for shared, *_ in group])[:, None] < length - offsets
    key ^= np.cumsum(breaks, axis=0).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    least = np.array([length - len(suffix) for _, suffix, _, _ in group])[:, None]
    most = np.array([len(left) for _, _, left, _ in group])[:, None]
    valid = (offsets >= least) & (offsets <= most)
    found = valid & np.array([twice for *_, twice in group])[:, None]
    order = np.lexsort((key, valid), axis=0)
    ranked, real = np.take_along_axis(key, order, 0), np.take_along_axis(valid, order, 0)
    same = (ranked[1:] == ranked[:-1]) & real[1:] & real[:-1]
    twin, new = np.zeros_like(valid), real.copy()
    twin[1:] |= same
    twin[:-1] |= same
    new[1:] &= ~same
    again, first = np.zeros_like(valid), np.zeros_like(valid)
    np.put_along_axis(again, order, twin, 0)
    np.put_along_axis(first, order, new, 0)
    return found | again, first


def merger(bounds: list[bytes], length: int):
    """Merge a range's segments and report the repeated strings around each suffix's anchor.

    Returns rows (run, entry, low, high): strings that start from ``low`` to ``high`` bytes before
    the anchor are repeated. For a group that is judged in parts, there are also rows (run, entry,
    low, offsets, text): the strings ``offsets`` bytes before the anchor, which is ``low`` bytes into
    the text, differ from each other and may have twins in other parts."""
    reach = length - gram_and_window(length)[1] + 1

    def settle(group: list[tuple], rows: list[tuple], whole: bool) -> None:
        if whole and len(group) == 1 and not group[0][4]:
            return
        if whole and all(group[0][2:4] == other[2:4] for other in group):
            rows += [(*at, length - len(suffix), len(left), None, None) for _, at, suffix, left, _ in group]
            return
        table, first = repeated_strings([(g[0], *g[2:]) for g in group], length)
        for k, (_, at, _, _, _) in enumerate(group):
            edges = np.flatnonzero(np.diff(table[k], prepend=False, append=False)).tolist()
            rows += [(*at, low, high - 1, None, None) for low, high in zip(edges[::2], edges[1::2])]
        near = [length, *(shared for shared, *_ in group[1:]), length]
        for k, (_, at, suffix, left, _) in enumerate(group if not whole else ()):
            offsets = np.flatnonzero(first[k])
            offsets = offsets[offsets >= length - max(near[k:k + 2])]
            if len(offsets):
                rows.append((*at, len(left), None, offsets.tolist(), left + suffix))

    def merge(table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        ends = [bound[:reach] for bound in bounds[max(0, number - 1):number + 1]]
        segments = table.to_pylist()
        rows: list[tuple] = []
        group: list[tuple] = []
        large = False

        def close() -> None:
            if group:
                settle(group, rows, whole=not large and group[0][2][:reach] not in ends)
            group.clear()

        taken = [0] * len(segments)
        for shared, k, suffix in merged([decoded(s["shared"], s["rest"]) for s in segments]):
            if shared < reach:
                close()
                large = False
            elif len(group) == GROUP_SUFFIXES:
                large = True
                close()
            place, taken[k] = taken[k], taken[k] + 1
            group.append((shared, (segments[k]["run"], segments[k]["first"] + place), suffix,
                          segments[k]["left"][place], segments[k]["twice"][place]))
        close()
        return pa.Table.from_arrays([pa.array(column, kind.type) for column, kind in zip(
            zip(*rows) if rows else [[]] * 6, arrow_schema(FOUND))], schema=arrow_schema(FOUND))

    return merge


def spans(ranges: list[dict], size: int, whole: bool) -> list[tuple[int, int]]:
    """Ranges of removed bytes, joined where they touch or overlap."""
    if whole:
        return [(0, size)]
    joined: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def remover(length: int):
    """What is left of texts (key, text, copies, ranges) without the bytes in their ranges."""
    kinds = pa.schema([("key", pa.binary()), ("kept", pa.binary()),
                       ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["text"]
                gone = spans(row["ranges"], len(text), row["copies"] > 1 and len(text) >= length)
                edges = [0, *(edge for span in gone for edge in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append({"key": row["key"], "kept": kept, "removed": [{"start": a, "end": b} for a, b in gone]})
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return remove


def by_key(texts: DataFrame, name: str) -> DataFrame:
    """Store texts in buckets by key, so that joining them moves only the other side."""
    spark, table = texts.sparkSession, f"{name}_{uuid4().hex}"
    (texts.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
     .option("path", work_dir(spark, name)).mode("overwrite").saveAsTable(table))
    return spark.table(table)


def boundaries(runs: DataFrame, n: int) -> list[bytes]:
    """At most ``n`` - 1 suffixes that cut the sorted whole into ranges of similar size."""
    total = runs.agg(F.sum(F.size("rest"))).first()[0] or 0
    every = max(1, total // (n * SAMPLES))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                some = [suffix for k, (_, suffix) in enumerate(decoded(row["shared"], row["rest"])) if (k + row["run"]) % every == 0]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], names=["suffix"])

    drawn = sorted(bytes(row.suffix) for row in runs.select("run", "shared", "rest").mapInArrow(draw, "suffix binary").collect())
    return sorted({drawn[len(drawn) * k // n] for k in range(1, n)}) if drawn else []


def twins(parts: DataFrame, length: int) -> DataFrame:
    """Strings that are repeated in other parts of their group, as rows (run, entry, low, high).

    First, 1, 2, 4 and so on bytes before the anchor are looked up with the bytes after it, which
    shows how far back a string can start and still have a twin. Only such strings are looked up."""
    window = gram_and_window(length)[1]
    before = F.explode(F.filter(F.array(*[F.lit(1 << k) for k in range(window.bit_length() - 1)]), lambda n: n <= F.col("low")))
    tried = parts.select("run", "entry", "low", "text", before.alias("n")).select(
        "run", "entry", "n", F.xxhash64("n", F.substring("text", F.col("low") - F.col("n") + 1, F.col("n") + length - window + 1)).alias("bytes"))
    shared = spread_join(tried, tried.groupBy("bytes").count().where("count > 1").select("bytes"), "bytes")
    reach = shared.groupBy("run", "entry").agg((2 * F.max("n")).alias("reach"))
    near = F.explode(F.filter("offsets", lambda d: d < F.coalesce(F.col("reach"), F.lit(1))))
    strings = parts.join(reach, ["run", "entry"], "left").select("run", "entry", "low", "text", near.alias("d")).select(
        "run", "entry", "d", F.md5(F.substring("text", F.col("low") - F.col("d") + 1, F.lit(length))).alias("string"))
    again = strings.join(strings.groupBy("string").count().where("count > 1"), "string", "left_semi")
    return again.select("run", "entry", F.col("d").alias("low"), F.col("d").alias("high"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Texts count as UTF-8 bytes. Strings are judged on the input, in the same text too, and may
    overlap; they never cross texts. Returns ``docs`` as ``doc`` with ``n_bytes``, ``removed``
    (ranges of bytes, apart from each other) and ``kept`` (what remains, as bytes, since a range
    may end within a character). A null text counts as empty. A text that occurs more than once
    goes whole if it has ``length`` bytes. An empty table gives an empty one."""
    spark = docs.sparkSession
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed = docs.select(F.struct("*").alias("doc"), F.octet_length(content).cast("long").alias("n_bytes"),
                        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("key"))
    texts = by_key(keyed.groupBy("key").agg(F.first(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text"),
                                            F.count("*").alias("copies")), "distinct_texts")
    found = texts.where(F.octet_length("text") >= length).select("key", "text").mapInArrow(anchor_finder(length), ANCHORS)
    repeated = found.groupBy("head").count().where("count > 1").select("head")
    places = spread_join(found, repeated, "head").groupBy("key").agg(F.collect_list("place").alias("places"))
    runs = stored(texts.join(places, "key").select("key", "text", "places").mapInArrow(run_sorter(length), RUN), "suffix-runs")

    total = runs.agg(F.sum(F.size("rest"))).first()[0] or 0
    bounds = boundaries(runs, ceil(total / RANGE_SUFFIXES) or 1)
    merged_rows = stored(runs.select("run", "shared", "rest", "left", "twice").mapInArrow(cutter(bounds), SEGMENT)
                         .groupBy("range").applyInArrow(merger(bounds, length), FOUND), "repeated-strings")
    alone = merged_rows.where("text is null").select("run", "entry", "low", "high")
    members = runs.select("run", F.explode(F.arrays_zip("entries", "keys", "places")).alias("m")).select(
        "run", F.col("m.entries").alias("entry"), F.col("m.keys").alias("key"), F.col("m.places").alias("place"))
    ranges = (alone.unionByName(twins(merged_rows.where("text is not null"), length)).join(members, ["run", "entry"])
              .groupBy("key").agg(F.collect_list(F.struct(
                  (F.col("place") - F.col("high")).alias("start"), (F.col("place") - F.col("low") + length).alias("end"))).alias("ranges")))
    left = stored(texts.join(ranges, "key", "left").select("key", "text", "copies", "ranges")
                  .mapInArrow(remover(length), "key binary, kept binary, removed array<struct<start:int,end:int>>"), "kept-texts")
    return keyed.join(left, "key").select("doc", "n_bytes", "removed", "kept")


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, with a checksum of the rest."""
    cleaned = remove_repeats(corpus(spark, sf_dir).select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select("doc.doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
