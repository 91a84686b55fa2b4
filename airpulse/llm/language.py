"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams in order of
frequency. A document's own ranking is compared with every profile: the distance
adds up how far out of place each of its n-grams is, and the nearest profile wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import bounded_sample, corpus, id_bucket

UNKNOWN = "und"
PROFILE_SIZE = 300
#: Documents of each language that its profile is learned from, at most (about).
SAMPLE_PER_LANGUAGE = 250
SPACE = 32
#: Code points of the basic plane that are letters; rarer planes are looked up one by one.
IS_LETTER = np.fromiter((chr(c).isalpha() for c in range(65536)), bool, 65536)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's n-grams of one to three letters, words being padded by spaces.

    A code packs the low ten bits of each letter. Both are empty for null and letterless texts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = IS_LETTER[np.minimum(codes, 65535)]
    for at in np.flatnonzero(codes > 65535):
        letters[at] = chr(codes[at]).isalpha()
    if not letters.any():
        return np.empty(0, np.int32), np.empty(0, np.int64)
    packed = np.where(letters, codes & 1023, SPACE).astype(np.int32)
    packed = np.concatenate(([SPACE], packed, [SPACE])).astype(np.int32)
    gap = packed == SPACE
    packed = packed[~(gap & np.concatenate(([False], gap[:-1])))]
    gap = packed == SPACE
    pairs = (packed[:-1] << 10) | packed[1:]
    triples = (pairs[:-1] << 10) | packed[2:]
    return np.unique(np.concatenate((packed[~gap], pairs, triples[~gap[1:-1]])), return_counts=True)


def ranking(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes, most frequent first; ties in ascending order."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class LanguageModel:
    """``ranks[i, k]`` is the rank of n-gram ``codes[i]`` in the profile of languages[k]."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 to 1: how much of the greatest possible distance is spared."""
        found = ranking(*ngram_counts(text), self.size)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.codes, found), len(self.codes) - 1)
        places = np.arange(len(found))[:, None]
        apart = np.where((self.codes[at] == found)[:, None], np.abs(self.ranks[at] - places), self.size)
        distances = np.minimum(apart, self.size).sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], float(1 - distances[best] / (self.size * len(found)))


def learn(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, size: int = PROFILE_SIZE
          ) -> LanguageModel:
    """Learn a profile for each value of lang from about ``per_language`` whole documents of it.

    Rows without lang or text teach nothing. Only the profiles, ``size`` n-grams
    a language, reach the driver."""
    def profile(rows: pd.DataFrame) -> pd.DataFrame:
        counts: dict[int, int] = {}
        for text in rows.text:
            for code, count in zip(*(x.tolist() for x in ngram_counts(text))):
                counts[code] = counts.get(code, 0) + count
        codes = np.array(sorted(counts), np.int32)
        ranked = ranking(codes, np.array([counts[c] for c in codes.tolist()], np.int64), size)
        return pd.DataFrame({"lang": rows.lang.iloc[0], "code": ranked, "place": np.arange(len(ranked))})

    usable = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    ids = bounded_sample(usable, "lang", "doc_id", per_language)
    profiles = ids.groupBy("lang").applyInPandas(profile, "lang string, code int, place int").toPandas()
    languages = sorted(profiles.lang.unique())
    codes = np.unique(profiles.code.to_numpy(np.int32))
    ranks = np.full((len(codes), len(languages)), size, np.int32)
    if len(profiles):
        ranks[np.searchsorted(codes, profiles.code), [languages.index(x) for x in profiles.lang]] = profiles.place
    return LanguageModel(languages, codes, ranks, size)


def identify(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    found = [model.predict(text) for text in texts]
    return pd.DataFrame({"lang": [x[0] for x in found], "score": [x[1] for x in found]})


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a last column ``identified`` (lang, score), read from the text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if nothing was learned. All other columns pass through untouched."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return identify(texts, model)

    return docs.select(F.struct("*").alias("doc"), predict("text").alias("identified"))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the ids is held out from learning."""
    docs = corpus(spark, sf_dir).select("doc_id", "text", "lang")
    found = identify_language(docs, learn(docs.where(id_bucket("doc_id", 5) != 0)))
    return found.select("doc.doc_id", (id_bucket("doc.doc_id", 5) == 0).alias("held_out"),
                        F.col("identified.lang").alias("lang_pred"), "identified.score")
