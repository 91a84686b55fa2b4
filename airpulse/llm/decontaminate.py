"""Find benchmark passages in a corpus with one Aho-Corasick automaton.

Test items and documents are normalised to lower-case words. The automaton holds
every window of consecutive item words, is walked once over each document, and
reports all windows that occur; hits are mapped back to character offsets of the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from math import ceil

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import corpus, stored

#: Bytes of item text that one automaton holds; larger benchmarks are scanned for in several passes.
BLOCK_BYTES = 1_000_000
#: Maps A-Z to a-z and every ASCII character that is neither a letter nor a digit to a space.
TO_WORDS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))
WORD_IN_TEXT = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
FOUND = "n_words long, items array<string>, spans array<struct<first:int,last:int,start:int,end:int>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TO_WORDS).split()


class Matcher:
    """Finds the windows of ``items`` (pairs of id and text) in documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        holders: dict[tuple[int, ...], set[str | None]] = {}
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text))
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if size else 0):
                holders.setdefault(words[start:start + size], set()).add(item_id)
        for words, ids in holders.items():
            self.automaton.add_word(words, (len(words), ids))
        self.automaton.make_automaton()
        self.empty = not holders

    def find(self, text: str | None) -> tuple[int, list[str], list[dict[str, int]]]:
        """The number of words, the items that occur, and the spans of words they cover."""
        words = normal_words(text)
        if self.empty or not words:
            return len(words), [], []
        items: set[str | None] = set()
        spans: list[dict[str, int]] = []
        for last, (size, ids) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            items |= ids
            first = last - size + 1
            while spans and spans[-1]["first"] >= first:
                spans.pop()
            if spans and spans[-1]["last"] >= first - 1:
                spans[-1]["last"] = last
            else:
                spans.append({"first": first, "last": last})
        if spans:
            places = [match.span() for match in WORD_IN_TEXT.finditer(text)]
            for span in spans:
                span |= {"start": places[span["first"]][0], "end": places[span["last"]][1]}
        return len(words), sorted(x for x in items if x is not None), spans


def searcher(items: list[tuple[str | None, str | None]], window: int):
    """A function of a text column; each task builds the automaton once."""
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(items, window)
        for texts in batches:
            yield pd.DataFrame([matcher.find(text) for text in texts], columns=["n_words", "items", "spans"])

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark where windows of benchmark items occur in ``docs``.

    ``benchmark`` has item_id and text; an item of fewer than ``window`` words is
    one window, one without words matches nothing, and one without item_id marks
    words but isn't listed. Returns (doc, found): the whole row, and a struct with
    n_words, the sorted ``items`` found, and ``spans`` of hit words (first and
    last word, start and end character). A null text has no words.

    Only the benchmark reaches the driver, a bounded block at a time."""
    weight = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, ceil(weight / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    current = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(f"struct<{FOUND}>").alias("found"))
    for k in range(n_blocks):
        items = [tuple(row) for row in benchmark.where(block == k)
                 .select(F.col("item_id").cast("string"), "text").collect()]

        current = current.select("doc", "found", searcher(items, window)("doc.text").alias("new"))
        joined = F.struct(
            F.col("new.n_words"),
            F.array_sort(F.array_union("found.items", "new.items")).alias("items"),
            F.array_sort(F.concat("found.spans", "new.spans")).alias("spans"))
        current = current.select("doc", F.when(F.col("found").isNull(), F.col("new")).otherwise(joined).alias("found"))
        if k + 1 < n_blocks:
            current = stored(current, "benchmark-block")
    return current


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stems from the benchmark, and from how many items."""
    found = find_passages(corpus(spark, sf_dir), corpus(spark, sf_dir, "benchmark"), window=10)
    hit = F.size(F.array_distinct(F.flatten(F.transform("found.spans", lambda s: F.sequence(s["first"], s["last"])))))
    return found.select(
        "doc.doc_id", "found.n_words", hit.cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))
