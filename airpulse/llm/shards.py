"""Shards of near-equal size by a distributed histogram sort.

Rows are ordered by a hash of their id and text. The bytes below candidate boundaries are
counted exactly over all rows; candidates near each wanted boundary are refined
until the boundary meets the tolerance. Then the rows are exchanged once, straight
to their place in the order.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airpulse.llm.common import corpus, stored

KEY_BITS = 63
#: Each round splits the range around a boundary into 2 ** PROBE_BITS candidates.
PROBE_BITS = 10


@dataclass
class Probe:
    """A range of keys (those whose first ``bits`` bits are ``prefix``) that holds a wanted boundary."""

    target: float
    bits: int = 0
    prefix: int = 0
    below: int = 0
    inside: int = 0

    def boundary(self) -> tuple[int, float]:
        """The nearer end of the range as a key, and its distance in bytes from the target."""
        shift = KEY_BITS - self.bits
        under, over = self.target - self.below, self.below + self.inside - self.target
        return (self.prefix << shift, under) if under <= over else ((self.prefix + 1) << shift, over)


def splitters(rows: DataFrame, n_shards: int, tolerance: float) -> tuple[list[int], int]:
    """Keys that cut ``rows`` (key, size) into shards of near-equal bytes, and the total bytes.

    ``tolerance`` is the allowed distance from the exact boundary as a share of a
    shard. Only sums of the candidate ranges reach the driver."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    probes = [Probe(total * k / n_shards, inside=total) for k in range(1, n_shards)]
    while True:
        open_ = [p for p in probes if p.bits < KEY_BITS and p.boundary()[1] > tolerance * total / n_shards]
        if not open_:
            return [p.boundary()[0] for p in probes], total
        bits = open_[0].bits
        finer = min(bits + PROBE_BITS, KEY_BITS)
        wanted = sorted({p.prefix for p in open_})
        sums = (rows.where(F.shiftright("key", KEY_BITS - bits).isin(wanted) if bits else F.lit(True))
                .groupBy(F.shiftright("key", KEY_BITS - finer).alias("prefix"))
                .agg(F.sum("size").alias("size")).collect())
        for probe in open_:
            below, own = probe.below, sorted(r for r in sums if r.prefix >> (finer - bits) == probe.prefix)
            for row in own:
                probe.prefix, probe.below, probe.inside = row.prefix, below, row["size"]
                below += row["size"]
                if below >= probe.target:
                    break
            probe.bits = finer


def order_key() -> Column:
    """A hash of id and text from 0 to 2 ** 63 - 1, by which rows are ordered.

    With the text in it, many rows that share an id or have none still spread out."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("order"), "doc_id", "text"), 1)


def shard_by_bytes(docs: DataFrame, n_shards: int = 8, tolerance: float = 0.001,
                   part_bytes: int = 128 << 20) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Shards have near-equal sums of text bytes plus one per row, so null and empty
    texts count too. The order depends on doc_id and text alone: repeated rows are
    neighbours in one shard, in either order. Columns of the input named shard or
    slot are replaced. An empty table gives an empty result.

    Shards are written by several tasks each, of about ``part_bytes`` or less."""
    rows = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keys = stored(rows.select(order_key().alias("key"), size.alias("size")), "shard-keys")
    cuts, total = splitters(keys, n_shards, tolerance)
    n_parts = max(4, ceil(total / n_shards / part_bytes))
    edges = [0, *cuts, 1 << KEY_BITS]

    def place(key: Column) -> Column:
        """Shard, and part of the shard: even steps through the shard's range of keys."""
        found = F.lit(None)
        for shard in reversed(range(n_shards)):
            step = max(1, ceil((edges[shard + 1] - edges[shard]) / n_parts))
            part = F.floor((key - F.lit(edges[shard])) / F.lit(float(step)))
            here = F.struct(F.lit(shard).alias("shard"), F.least(part, F.lit(n_parts - 1)).cast("int").alias("part"))
            found = here if shard == n_shards - 1 else F.when(key < F.lit(edges[shard + 1]), here).otherwise(found)
        return found

    counts = keys.groupBy(place(F.col("key")).alias("place")).count()
    before = Window.partitionBy("place.shard").orderBy("place.part").rowsBetween(Window.unboundedPreceding, -1)
    # A few bytes for each part of the output: small enough to send everywhere at any size.
    offsets = counts.select("place", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    in_part = Window.partitionBy("place").orderBy("key")
    return (rows.select(F.struct("*").alias("doc"), order_key().alias("key"))
            .withColumn("place", place(F.col("key")))
            .withColumn("number", F.row_number().over(in_part))
            .join(F.broadcast(offsets), "place")
            .select("doc.*", F.col("place.shard").alias("shard"),
                    (F.col("offset") + F.col("number") - 1).alias("slot")))


def shard_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, with size and checksum of the text that arrived there."""
    placed = shard_by_bytes(corpus(spark, sf_dir), n_shards=8)
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
