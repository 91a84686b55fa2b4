"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the machine learns a short vector per term; the
product of two vectors weighs the pair, so an insult next to a mention of a group
can count for more than the two words on their own. The model is fitted on a
bounded sample of labelled documents and scores every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import bounded_sample, corpus, id_bucket, stored
from airpulse.llm.terms import word_terms

#: Term buckets; the most telling ones of the sample enter the model.
N_BUCKETS, N_TERMS = 1 << 20, 1500
#: Documents of each label that the model is fitted on, at most (about).
SAMPLE_PER_LABEL = 6000


@dataclass
class FactorizationMachine:
    """``terms`` are the sorted buckets in the model; row i of the weights belongs to terms[i]."""

    terms: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def known(self, buckets: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.terms, buckets)
        at[at == len(self.terms)] = 0
        return at[self.terms[at] == buckets] if len(self.terms) else at[:0]

    def logit(self, rows: np.ndarray) -> float:
        v = self.factors[rows]
        pairs = 0.5 * (v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum()
        return self.bias + self.linear[rows].sum() + pairs

    def score(self, text: str | None) -> float:
        logit = self.logit(self.known(word_terms(text, N_BUCKETS)))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def telling_terms(buckets: list[np.ndarray], labels: np.ndarray, n_terms: int) -> np.ndarray:
    """The buckets whose presence says most about the label (chi-squared), in ascending order."""
    seen = np.zeros((2, N_BUCKETS))
    docs = np.zeros(2)
    for found, label in zip(buckets, labels):
        seen[label, found] += 1
        docs[label] += 1
    total = seen.sum(axis=0)
    expected = total * docs[1] / docs.sum()
    chi = (seen[1] - expected) ** 2 / np.maximum(expected, 1e-9)
    chi[total < 3] = 0
    best = np.argsort(-chi, kind="stable")[:n_terms]
    return np.sort(best[chi[best] > 0]).astype(np.int32)


def fit(buckets: list[np.ndarray], labels: np.ndarray, n_terms: int = N_TERMS, n_factors: int = 4,
        epochs: int = 12, batch: int = 64, rate: float = 0.05, decay: float = 1e-4,
        seed: int = 7) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss, both labels having the same total weight.

    Without documents of both labels there is nothing to tell apart: every score is 0.5."""
    labels = np.asarray(labels, int)
    rng = np.random.default_rng(seed)
    both = 0 < labels.sum() < len(labels)
    terms = telling_terms(buckets, labels, n_terms) if both else np.empty(0, np.int32)
    model = FactorizationMachine(terms, 0.0, np.zeros(len(terms)), rng.normal(0, 0.1, (len(terms), n_factors)))
    if not len(terms):
        return model
    rows = [model.known(found) for found in buckets]
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    slope_bias, slope_linear, slope_factors = 1e-8, np.full(len(terms), 1e-8), np.full(model.factors.shape, 1e-8)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            sizes = np.array([len(rows[i]) for i in chosen])
            at = np.concatenate([rows[i] for i in chosen]) if sizes.sum() else np.empty(0, int)
            doc = np.repeat(np.arange(len(chosen)), sizes)
            v = model.factors[at]
            sums = np.zeros((len(chosen), n_factors))
            np.add.at(sums, doc, v)
            squares = np.bincount(doc, (v ** 2).sum(axis=1), len(chosen))
            logit = model.bias + np.bincount(doc, model.linear[at], len(chosen)) \
                + 0.5 * ((sums ** 2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[chosen]) * weights[chosen]
            slope_bias += error.mean() ** 2
            model.bias -= rate * error.mean() / np.sqrt(slope_bias)
            touched, place = np.unique(at, return_inverse=True)
            step = np.bincount(place, error[doc], len(touched)) / len(chosen) + decay * model.linear[touched]
            slope_linear[touched] += step ** 2
            model.linear[touched] -= rate * step / np.sqrt(slope_linear[touched])
            pull = np.zeros((len(touched), n_factors))
            np.add.at(pull, place, error[doc, None] * (sums[doc] - v))
            pull = pull / len(chosen) + decay * model.factors[touched]
            slope_factors[touched] += pull ** 2
            model.factors[touched] -= rate * pull / np.sqrt(slope_factors[touched])
    return model


def only_telling(sample: DataFrame, n_terms: int) -> DataFrame:
    """The rows of ``sample`` (doc_id, toxic, terms) with the ``n_terms`` terms that tell the labels apart best.

    The terms are weighed as in ``telling_terms``, but where the rows are, so that
    only those that enter the model are ever collected."""
    toxic, docs = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    expected = F.col("total") * F.lit(toxic / max(docs, 1))
    chi = F.pow(F.col("seen") - expected, F.lit(2)) / F.greatest(expected, F.lit(1e-9))
    best = (sample.select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("seen"), F.count("*").alias("total")).where("total >= 3")
            .select("term", chi.alias("chi")).orderBy(F.desc("chi"), "term").limit(n_terms))
    chosen = np.array([row.term for row in best.collect()], np.int32)

    @F.pandas_udf("array<int>")
    def known(terms: pd.Series) -> pd.Series:
        return pd.Series([np.intersect1d(found, chosen).astype(np.int32) for found in terms])

    return sample.select("doc_id", "toxic", known("terms").alias("terms"))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL,
          n_terms: int = N_TERMS) -> FactorizationMachine:
    """Fit a machine on about ``per_label`` documents of each label.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are passed over). The
    sample's ids are broadcast: their number is bounded by ``per_label``."""
    @F.pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([word_terms(text, N_BUCKETS) for text in texts])

    usable = labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null")
    chosen = bounded_sample(usable, "toxic", "doc_id", per_label)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), terms("text").alias("terms"))
    rows = only_telling(stored(sample, "labelled-terms"), n_terms).toPandas().sort_values("doc_id")
    return fit([np.asarray(found, np.int32) for found in rows.terms], rows.toxic.to_numpy(), n_terms)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, score) per row of ``docs``: the likelihood of the toxic label, from the text alone.

    A null or wordless text gets the score of a text without known terms."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return docs.select("doc_id", score("text").alias("score"))


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs = corpus(spark, sf_dir)
    model = learn(docs, corpus(spark, sf_dir, "labels").where(id_bucket("doc_id", 3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (id_bucket("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
