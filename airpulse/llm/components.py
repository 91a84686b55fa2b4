"""Connected components of a link table, by alternating stars.

The links stay distributed: a large-star step hangs the larger neighbours of
every node on its smallest neighbour, a small-star step does the same with the
smaller ones, until every component is one star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpulse.llm.common import spread_join
from airpulse.session import checkpoint_root


def _rehang(links: DataFrame, neighbours: DataFrame, keep_node: bool) -> DataFrame:
    """Hang each link's far end (and, if asked, the node itself) on the node's smallest neighbour."""
    lowest = neighbours.groupBy("node").agg(F.min("other").alias("low"))
    hung = spread_join(links, lowest, "node")
    low = F.least("low", "node")
    moved = hung.select(F.col("other").alias("node"), low.alias("other"))
    if keep_node:
        moved = moved.unionByName(hung.select("node", low.alias("other")))
    return moved.where("node <> other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected ``links`` (columns a, b of long ids).

    Returns one row (node, component_id) per linked node that isn't itself the
    smallest of its component; component_id is that smallest node. Self-links
    and repeated links change nothing; no links give no rows."""
    checkpoint_root(links.sparkSession)
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")) \
        .where("node <> other").distinct().checkpoint()
    seen = None
    while True:
        mark = tuple(down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
        if mark == seen or not mark[0]:
            return down.select("node", F.col("other").alias("component_id"))
        seen = mark
        up = down.select(F.col("other").alias("node"), F.col("node").alias("other"))
        down = _rehang(up, up.unionByName(down), keep_node=False).checkpoint()
        down = _rehang(down, down, keep_node=True).checkpoint()
