"""Mix a corpus to target shares of sources, languages and topics.

Token counts are summed per (source, language, topic) cell. Iterative
proportional fitting scales the cells until the sums over each margin meet its
target; the share of a cell's tokens that remains is the probability with which
its documents are drawn. Every value of a margin has a target of its own.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import corpus, stored
from airpulse.llm.terms import words

MARGINS = ("source", "lang", "topic")
N_TOPICS, N_BUCKETS, TOPIC_ROUNDS = 8, 2048, 8
#: Documents among which the first topic centres are chosen.
N_SEEDS = 64
#: A hashed word and its damped count.
TERM = np.dtype([("bucket", "<u2"), ("weight", "<f4")])


def packed_terms(text: str | None) -> tuple[int, bytes]:
    """The number of words of a text, and its hashed words with the square roots of their counts."""
    found = words(text)
    counts = Counter(found)
    buckets = np.fromiter((crc32(word) % N_BUCKETS for word in counts), np.int64, len(counts))
    damped = np.bincount(buckets, np.sqrt(np.fromiter(counts.values(), np.float64, len(counts))), N_BUCKETS)
    terms = np.empty(np.count_nonzero(damped), TERM)
    terms["bucket"] = np.flatnonzero(damped)
    terms["weight"] = damped[terms["bucket"]]
    return len(found), terms.tobytes()


def unit_terms(packed: pd.Series, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and weight of all terms; the weights of a row form a vector of length one."""
    rows = np.repeat(np.arange(len(packed)), [len(x) // TERM.itemsize for x in packed])
    terms = np.frombuffer(b"".join(packed), TERM)
    weights = terms["weight"] * rarity[terms["bucket"]]
    lengths = np.sqrt(np.bincount(rows, weights ** 2, len(packed)))
    return rows, terms["bucket"].astype(np.int64), weights / np.maximum(lengths, 1e-12)[rows]


def nearest_topics(packed: pd.Series, rarity: np.ndarray, centres: np.ndarray) -> np.ndarray:
    rows, buckets, weights = unit_terms(packed, rarity)
    return np.array([np.bincount(rows, weights * centre[buckets], len(packed)) for centre in centres]).argmax(axis=0)


def word_rarity(terms: DataFrame) -> np.ndarray:
    """The logarithm of how few documents hold each hashed word, over all documents."""
    def count(batches):
        found = np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch.terms), TERM)["bucket"], minlength=N_BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(N_BUCKETS), "n": found})

    held = terms.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    numbers = np.zeros(N_BUCKETS)
    for bucket, n in held:
        numbers[bucket] = n
    return np.log((1 + terms.count()) / (1 + numbers))


def learn_topics(terms: DataFrame, n_topics: int = N_TOPICS) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and topic centres, by spherical k-means over all documents (column terms).

    The first centres are documents far apart from each other."""
    rarity = word_rarity(terms)
    key = F.xxhash64("terms")
    filled = terms.where(F.length("terms") > 0)
    first = [r[0] for r in filled.groupBy(F.pmod(key, F.lit(N_SEEDS))).agg(F.min(key)).select("min(xxhash64(terms))")
             .collect()]
    seeds = pd.Series(sorted(bytes(r.terms) for r in filled.where(key.isin(first)).distinct().collect()), dtype="object")
    if not len(seeds):
        return rarity, np.zeros((1, N_BUCKETS))
    rows, buckets, weights = unit_terms(seeds, rarity)
    points = np.bincount(rows * N_BUCKETS + buckets, weights, len(seeds) * N_BUCKETS).reshape(-1, N_BUCKETS)
    chosen = [0]
    while len(chosen) < min(n_topics, len(points)):
        chosen.append(int((points @ points[chosen].T).max(axis=1).argmin()))
    centres = points[chosen]

    def sums(batches):
        total = np.zeros(centres.size)
        for batch in batches:
            topics = nearest_topics(batch.terms, rarity, centres)
            rows, buckets, weights = unit_terms(batch.terms, rarity)
            total += np.bincount(topics[rows] * N_BUCKETS + buckets, weights, centres.size)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "weight": total[at]})

    for _ in range(TOPIC_ROUNDS):
        total = np.zeros(centres.size)
        for at, weight in filled.mapInPandas(sums, "at long, weight double").groupBy("at").agg(F.sum("weight")).collect():
            total[at] = weight
        total = total.reshape(centres.shape)
        lengths = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(lengths > 0, total / np.maximum(lengths, 1e-12), centres)
    return rarity, centres


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float, sweeps: int = 50,
         tolerance: float = 1e-3) -> DataFrame:
    """Scale the ``tokens`` of cells to a total of ``budget`` with the target shares on each margin.

    ``targets`` has for each margin, a column of ``cells``, the ``share`` of each of its
    values; values without one get nothing. Adds ``fitted``. A cell never gets more tokens
    than it has; where targets ask for more, the other cells of the value make up for it as
    far as they can. Sweeps end when less than ``tolerance`` of the budget moves."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = cells.withColumn("fitted", F.col("tokens") * min(1.0, budget / max(total, 1)))
    for margin, shares in targets.items():
        fitted = fitted.join(shares.select(margin, F.col("share").alias(f"{margin}_share")), margin, "left") \
            .fillna(0.0, [f"{margin}_share"])
    fitted = stored(fitted, "cells")
    for _ in range(sweeps):
        swept = fitted.withColumn("before", F.col("fitted"))
        for margin in targets:
            now = swept.groupBy(margin).agg(F.sum("fitted").alias("now"))
            scale = F.col(f"{margin}_share") * budget / F.greatest("now", F.lit(1e-12))
            swept = swept.join(now, margin).withColumn("fitted", F.least(F.col("fitted") * scale, "tokens")).drop("now")
        swept = stored(swept, "cells")
        moved = swept.agg(F.sum(F.abs(F.col("fitted") - F.col("before")))).first()[0] or 0
        fitted = swept.drop("before")
        if moved <= tolerance * budget:
            break
    return fitted.select(*cells.columns, "fitted")


def tempered_shares(cells: DataFrame, margin: str, tempering: float) -> DataFrame:
    """The share of each value of a margin in all tokens, to the power ``tempering`` and scaled to a sum of one."""
    powers = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(tempering)).alias("power"))
    total = powers.agg(F.sum("power")).first()[0] or 1.0
    return powers.select(margin, (F.col("power") / total).alias("share"))


def mix(docs: DataFrame, fraction: float = 0.5, tempering: float = 0.5,
        targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Draw about ``fraction`` of the tokens of ``docs`` so that the margins meet their targets.

    ``targets`` maps source, lang or topic to the wanted share of each value; other
    margins are then left free. Without targets, each margin aims at its present
    shares to the power ``tempering``, which lifts small values. Null values form a
    category of their own. Returns (doc, topic, n_tokens, probability, chosen): the whole
    row and its draw, which depends on doc_id and text, so only rows equal in both go or
    stay together. Texts without words have no tokens to balance and are drawn with
    probability ``fraction``."""
    @F.pandas_udf("n_tokens long, terms binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([packed_terms(text) for text in texts], columns=["n_tokens", "terms"])

    described = stored(docs.select(F.struct("*").alias("doc"), describe("text").alias("about"))
                       .select("doc", "about.*"), "described")
    rarity, centres = learn_topics(described.select("terms"))

    @F.pandas_udf("string")
    def topic(terms: pd.Series) -> pd.Series:
        return pd.Series(nearest_topics(terms, rarity, centres)).astype(str)

    rows = described.select(
        "doc", F.coalesce("doc.source", F.lit("")).alias("source"), F.coalesce("doc.lang", F.lit("")).alias("lang"),
        topic("terms").alias("topic"), "n_tokens")
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "cells")
    if targets:
        wanted = {margin: docs.sparkSession.createDataFrame(
            [(value, share / sum(shares.values())) for value, share in shares.items()], f"{margin} string, share double")
            for margin, shares in targets.items()}
    else:
        wanted = {margin: tempered_shares(cells, margin, tempering) for margin in MARGINS}
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    drawable = rake(cells, wanted, fraction * total).select(*MARGINS, (F.col("fitted") / F.col("tokens")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    return (rows.join(drawable, list(MARGINS), "left")
            .withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("share")).otherwise(fraction))
            .select("doc", "topic", "n_tokens", "probability", (drawn < F.col("probability")).alias("chosen")))


def mixing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topic, token count, calibrated probability and draw of every document."""
    return mix(corpus(spark, sf_dir)).select(
        "doc.doc_id", "doc.source", "doc.lang", "topic", "n_tokens", "probability", "chosen")
