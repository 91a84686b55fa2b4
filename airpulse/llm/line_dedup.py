"""Remove runs of lines that repeat across documents.

A rolling hash over neighbouring lines tells which lines follow each other more than
once in the corpus, and in which documents. Lines are grouped into chunks that end
where this changes, so the ends of a repeated run are chunks of their own in every
document that has the run, whatever surrounds it. Long runs are cut further where their rolling
hash is lowest. Chunks that occur more than once are compared byte by byte, and all
but the first copy go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpulse.llm.common import bound, corpus, spread_join, stored

#: Characters from which a single line is a passage of its own, not part of a run. Lines of this
#: length don't repeat by chance, and a passage of such lines goes whole whatever its neighbours are.
PASSAGE_CHARS = 100
#: A run of several lines counts as a passage from this many characters.
LEAST_CHARS = 60


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def rolling(lines: Column) -> Column:
    """A hash of each line and the one before it."""
    return F.transform(lines, lambda line, at: F.xxhash64(F.get(lines, at - 1), line))


def shared_pairs(docs: DataFrame) -> DataFrame:
    """(row, pairs) of the rows with neighbouring lines that follow each other again somewhere.

    Long lines that occur again are listed as well, by their own hash. ``pairs`` has
    the rolling hash of the two lines, ``places``, a number that differs between pairs
    that occur in different documents, and whether a document with a lower doc_id has
    the pair (``earlier``)."""
    def hashes(lines: Column) -> Column:
        long = F.filter(lines, lambda line: F.length(line) >= PASSAGE_CHARS)
        return F.concat(F.slice(rolling(lines), F.lit(2), F.size(lines)), F.transform(long, lambda x: F.xxhash64(x)))

    pairs = docs.select("row", "doc_id", F.explode(bound(lines_of(F.col("text")), hashes)).alias("hash"))
    again = (pairs.groupBy("hash").agg(F.count("*").alias("copies"), F.bit_xor("row").alias("rows"),
                                      F.min("doc_id").alias("first_id"))
             .where("copies > 1").select("hash", F.xxhash64("copies", "rows").alias("places"), "first_id"))
    earlier = F.coalesce(F.col("doc_id") != F.col("first_id"), F.lit(False)).alias("earlier")
    return (spread_join(pairs.withColumn("pair", F.col("hash")), again, "hash")
            .groupBy("row").agg(F.collect_set(F.struct(F.col("pair").alias("hash"), "places", earlier)).alias("pairs")))


def chunks_of(text: Column, pairs: Column) -> Column:
    """The chunks of a text in order; joined by newlines they give the text again. Null for null.

    Each has its text, whether it may repeat, and whether its first line followed the
    line before it earlier in the corpus too (``linked``)."""
    def known(name: str, own: Column) -> Column:
        return F.get(pairs[name], F.array_position(pairs["hash"], own).cast("int") - 1)

    def places(rolled: Column) -> Column:
        return F.transform(rolled, lambda own, at: F.when(at > 0, known("places", own)))

    def ends(lines: Column, rolled: Column, places: Column) -> Column:
        """Positions of the lines that end a chunk."""
        def edge(at: Column) -> Column:
            """Whether a line is at an end of a run: the pairs before and after it differ in their places."""
            return ~F.get(places, at).eqNullSafe(F.get(places, at + 1))

        def end(own: Column, at: Column) -> Column:
            long = (F.length(F.get(lines, at)) >= PASSAGE_CHARS) | (F.length(F.get(lines, at + 1)) >= PASSAGE_CHARS)
            # Only pairs within the run count, so that every copy is cut alike.
            lowest = (F.get(places, at) == F.get(places, at - 1)) \
                & (own < F.get(rolled, at - 1)) & (own < F.get(rolled, at + 1))
            return F.when(F.get(places, at + 1).isNull() | long | edge(at) | edge(at + 1) | lowest, at)

        return F.array_compact(F.transform(rolled, end))

    def cut(lines: Column, rolled: Column, places: Column, ends: Column) -> Column:
        def chunk(end: Column, k: Column) -> Column:
            def made(start: Column) -> Column:
                linked = F.get(places, start).isNotNull() & bound(F.get(rolled, start), lambda own: (
                    known("earlier", own) | (F.array_position(rolled, own) <= start)))
                repeats = F.get(places, start).isNotNull() | (end > start) | F.get(places, end + 1).isNotNull() \
                    | F.coalesce(F.array_contains(pairs["hash"], F.xxhash64(F.get(lines, start))), F.lit(False))
                return F.struct(F.array_join(F.slice(lines, start + 1, end - start + 1), "\n").alias("text"),
                                repeats.alias("repeats"), linked.alias("linked"))

            return bound(F.coalesce(F.get(ends, k - 1) + 1, F.lit(0)), made)

        return F.transform(ends, chunk)

    return bound(lines_of(text), lambda lines: bound(rolling(lines), lambda rolled: bound(
        places(rolled), lambda places: bound(
            ends(lines, rolled, places), lambda found: cut(lines, rolled, places, found)))))


def is_passage(run: Column) -> Column:
    """Whether a repeated run is long enough to be removed: several lines, or one long one."""
    size = F.length(run)
    return (size >= PASSAGE_CHARS) | (run.contains("\n") & (size >= LEAST_CHARS))


def later_copies(chunked: DataFrame) -> DataFrame:
    """(row, seen): hashes of the chunks of a row that a document with a lower doc_id has.

    Grouping by hash and text compares the bytes. Should two texts share a hash,
    neither is listed, as the hash no longer tells them apart."""
    repeating = F.filter("chunks", lambda chunk: chunk["repeats"])
    found = chunked.select("row", "doc_id", F.explode(repeating["text"]).alias("chunk"))
    found = stored(found.withColumn("hash", F.xxhash64("chunk")), "repeating-chunks")
    texts = found.groupBy("hash", "chunk").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    repeated = (texts.groupBy("hash").agg(F.count("*").alias("texts"), F.max("copies").alias("copies"),
                                          F.min("first_id").alias("first_id"))
                .where("texts = 1 and copies > 1").select("hash", "first_id"))
    return (spread_join(found.select("row", "doc_id", "hash", F.col("hash").alias("own")), repeated, "hash")
            .where("doc_id <> first_id").groupBy("row").agg(F.collect_set("own").alias("seen")))


def without_copies(chunks: Column, seen: Column) -> Column:
    """The text that remains of its chunks, and the passages taken out."""
    def again(texts: Column) -> Column:
        return F.transform(chunks, lambda chunk, at: chunk["repeats"] & (
            F.coalesce(F.array_contains(seen, F.xxhash64(chunk["text"])), F.lit(False))
            | (F.array_position(texts, chunk["text"]) <= at)))

    def runs(again: Column) -> Column:
        """First and last chunk of each run of linked copies that is a passage, and its text."""
        def joined(at: Column) -> Column:
            """Whether a chunk continues the run of the chunk before it."""
            return F.coalesce(F.get(again, at - 1) & F.get(again, at) & F.get(chunks, at)["linked"], F.lit(False))

        first = F.array_compact(F.transform(again, lambda own, at: F.when(own & ~joined(at), at)))
        last = F.array_compact(F.transform(again, lambda own, at: F.when(own & ~joined(at + 1), at)))
        found = F.zip_with(first, last, lambda first, last: F.struct(
            first.alias("first"), last.alias("last"),
            F.array_join(F.slice(chunks, first + 1, last - first + 1)["text"], "\n").alias("text")))
        return F.filter(found, lambda run: is_passage(run["text"]))

    def split(runs: Column) -> Column:
        def before(end: Column, k: Column) -> Column:
            """The chunks between one run and the next."""
            start = F.coalesce(F.get(runs, k - 1)["last"] + 1, F.lit(0))
            return F.slice(chunks, start + 1, end - start)["text"]

        between = F.transform(F.concat(runs["first"], F.array(F.size(chunks))), before)
        return F.struct(F.array_join(F.flatten(between), "\n").alias("text"), runs["text"].alias("removed"))

    return bound(chunks["text"], lambda texts: bound(again(texts), lambda again: bound(runs(again), split)))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop every repeated passage but its first copy from the texts of ``docs``.

    The first copy is the first one in the document with the lowest doc_id.
    Returns (doc, text, removed): the row as it was, the text that remains, and the
    passages taken out, in order. Null texts stay null. A row without doc_id loses
    only passages that repeat within it; rows that share a doc_id count as one
    document."""
    # Rows without doc_id are told apart by their text.
    row = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("row")
    texts = docs.select(row, "doc_id", "text")
    pairs = stored(shared_pairs(texts), "line-pairs")
    chunked = texts.join(pairs, "row").select(
        "row", "doc_id", chunks_of(F.col("text"), F.col("pairs")).alias("chunks"))
    # The chunks are cut anew after the join, so that they needn't be exchanged besides the texts.
    rejoined = docs.select(row, F.struct("*").alias("doc")).join(pairs, "row", "left") \
        .join(later_copies(chunked), "row", "left") \
        .select("doc", "seen", chunks_of(F.col("doc.text"), F.col("pairs")).alias("chunks"))
    split = bound(F.col("chunks"), lambda chunks: without_copies(chunks, F.col("seen")))
    return rejoined.select("doc", split.alias("split")).select("doc", "split.text", "split.removed")


def line_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents already have."""
    return remove_repeated_lines(corpus(spark, sf_dir)).select(
        "doc.doc_id", "text", F.size("removed").alias("n_passages_removed"),
        F.length(F.array_join("removed", "")).alias("n_chars_removed"))
