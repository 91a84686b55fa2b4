"""Bulk operations on a keyed nested catalogue (films keyed by year and title).

Requests arrive as a table of edits (``edit_id``, key, ``kind`` and payload
columns); each operation is a join between the catalogue and the edits of
one kind, so a million requests cost one shuffle rather than a million
round trips. Keys match exactly: case, accents and white space in titles
matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpulse.schemas import MOVIE_INFO_SCHEMA, RATING_TYPE
from airpulse.sinks.result_table import upsert

KEYS = ["year", "title"]
PATCHED = ["rating", "plot", "actors"]


def edits_of(edits: DataFrame, kind: str) -> DataFrame:
    return edits.filter(F.col("kind") == kind)


def requested_keys(edits: DataFrame, kind: str) -> DataFrame:
    return edits_of(edits, kind).select(*KEYS).distinct()


def built_info(rating: Column, plot: Column, actors: Column) -> Column:
    """An info struct holding only the patched fields, every other field null."""
    fields = []
    for f in MOVIE_INFO_SCHEMA.fields:
        value = {"rating": rating, "plot": plot, "actors": actors}.get(f.name)
        fields.append((value if value is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def items_put(items: DataFrame, edits: DataFrame) -> DataFrame:
    """Insert or wholly replace items; of several puts on a key the largest edit_id wins."""
    puts = (edits_of(edits, "put").groupBy(*KEYS)
            .agg(F.max_by("info", "edit_id").alias("info")))
    return upsert(items.select(*KEYS, "info"), puts, KEYS)


def items_get(items: DataFrame, edits: DataFrame) -> DataFrame:
    """Items whose key is requested by a ``get`` edit; unknown keys give nothing."""
    return items.join(requested_keys(edits, "get"), KEYS, "left_semi")


def items_set_fields(items: DataFrame, edits: DataFrame) -> DataFrame:
    """Set rating, plot and actors from the latest ``set`` edit of each key where
    the patch's value is present; absent items are inserted with an info built
    from the patch."""
    patches = (edits_of(edits, "set").groupBy(*KEYS)
               .agg(F.max_by(F.struct(*PATCHED), "edit_id").alias("patch")))
    joined = items.select(*KEYS, "info").join(patches, KEYS, "full_outer")
    info, patch = F.col("info"), F.col("patch")
    patched = info
    for name in PATCHED:
        patched = patched.withField(name, F.coalesce(patch[name], info[name]))
    new_info = (F.when(patch.isNull(), info)
                 .when(info.isNull(), built_info(patch["rating"], patch["plot"], patch["actors"]))
                 .otherwise(patched))
    return joined.select(*KEYS, new_info.alias("info"))


def items_increment(items: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the sum of a key's increments to its rating, in exact decimal
    arithmetic; a null rating or info stays as it is; unknown keys are ignored."""
    deltas = (edits_of(edits, "increment").filter(F.col("delta").isNotNull())
              .groupBy(*KEYS).agg(F.sum("delta").alias("_delta")))
    joined = items.select(*KEYS, "info").join(deltas, KEYS, "left")
    rating = F.col("info.rating")
    bumped = F.col("info").withField("rating", (rating + F.col("_delta")).cast(RATING_TYPE))
    new_info = F.when(F.col("_delta").isNotNull() & rating.isNotNull(), bumped) \
                .otherwise(F.col("info"))
    return joined.select(*KEYS, new_info.alias("info"))


def remove_first_if_longer(actors: Column, min_size: int) -> Column:
    return F.when(F.size(actors) > min_size, F.slice(actors, 2, F.size(actors) - 1)) \
            .otherwise(actors)


def items_remove_first_actor(items: DataFrame, edits: DataFrame, min_size: int = 3
                             ) -> tuple[DataFrame, DataFrame]:
    """Drop the first actor of requested items listing more than ``min_size``.

    Returns the updated catalogue and one report row per requested key present
    in the catalogue: (year, title, actors after, applied)."""
    flagged = items.select(*KEYS, "info").join(
        requested_keys(edits, "remove_first_actor").withColumn("_req", F.lit(True)),
        KEYS, "left")
    actors = F.col("info.actors")
    applied = F.coalesce(F.col("_req") & (F.size(actors) > min_size), F.lit(False))
    new_info = F.when(applied, F.col("info").withField(
        "actors", remove_first_if_longer(actors, min_size))).otherwise(F.col("info"))
    updated = flagged.select(*KEYS, new_info.alias("info"), applied.alias("applied"), "_req")
    report = updated.filter(F.col("_req")).select(*KEYS, F.col("info.actors").alias("actors"),
                                                  "applied")
    return updated.select(*KEYS, "info"), report


def items_delete_if(items: DataFrame, edits: DataFrame, max_rating: str = "5.0"
                    ) -> tuple[DataFrame, DataFrame]:
    """Delete requested items whose rating is at most ``max_rating``.

    Returns the new catalogue and the requests whose condition failed
    (rating above the limit, null rating or info, or an unknown key)."""
    requested = requested_keys(edits, "delete_if")
    limit = F.lit(max_rating).cast(RATING_TYPE)
    doomed = (items.join(requested, KEYS, "left_semi")
                   .filter(F.col("info.rating") <= limit).select(*KEYS))
    kept = items.select(*KEYS, "info").join(doomed, KEYS, "left_anti")
    failed = requested.join(doomed, KEYS, "left_anti")
    return kept, failed


def items_of_year(items: DataFrame, year: int) -> DataFrame:
    """All items of one year in binary title order."""
    return items.filter(F.col("year") == year).select(*KEYS, "info").orderBy("title")


def items_title_range(items: DataFrame, year: int, lo: str, hi: str) -> DataFrame:
    """Items of ``year`` with lo <= title <= hi, their genres and lead actor."""
    return (items.filter((F.col("year") == year) & F.col("title").between(lo, hi))
                 .select(*KEYS, F.col("info.genres").alias("genres"),
                         F.get(F.col("info.actors"), 0).alias("lead_actor")))


def items_year_scan(items: DataFrame, from_year: int, to_year: int) -> DataFrame:
    return (items.filter(F.col("year").between(from_year, to_year))
                 .select(*KEYS, F.col("info.rating").alias("rating")))


def items_as_json(items: DataFrame) -> DataFrame:
    """Each item as one JSON document with year, title and info; decimals are
    written as exact JSON numbers and null fields are left out."""
    return items.select(*KEYS, F.to_json(F.struct(*KEYS, "info")).alias("json"))


# Sequential application of an edit log ---------------------------------------------------

_FOLD_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("info_null", T.BooleanType()), T.StructField("base", T.StringType()),
    T.StructField("base_edit_id", T.LongType()),
    T.StructField("rating", RATING_TYPE), T.StructField("plot", T.StringType()),
    T.StructField("actors", T.ArrayType(T.StringType())),
    T.StructField("edit_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("applied", T.BooleanType()),
])


#: Sorts an item before its edits. Without nulls, pandas keeps the column in whole numbers.
ITEM_SEQ = -(1 << 63)


def _none(v):
    if v is None or isinstance(v, (list, tuple, np.ndarray)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


class _KeyState:
    """What the edits so far have made of one key. ``base`` says where the
    unpatched info fields come from: the catalogue ``item``, the ``put`` with
    ``base_edit_id``, or nowhere for an info built from a ``patch``."""

    def __init__(self, year, title):
        self.key = (year, title)
        self.present, self.info_null, self.base, self.base_edit_id = False, True, "patch", None
        self.rating = self.plot = self.actors = None

    def apply(self, e) -> bool:
        """Apply one edit; returns whether it took effect."""
        kind = e.kind
        if kind == "_item":
            self.present, self.info_null, self.base = True, bool(e.put_info_null), "item"
            self.rating, self.plot, self.actors = (_none(e.put_rating), _none(e.put_plot),
                                                   _none(e.put_actors))
        elif kind == "put":
            self.present, self.info_null, self.base = True, bool(e.put_info_null), "put"
            self.base_edit_id = int(e.seq)
            self.rating, self.plot, self.actors = (_none(e.put_rating), _none(e.put_plot),
                                                   _none(e.put_actors))
        elif kind == "set":
            rating, plot, actors = _none(e.rating), _none(e.plot), _none(e.actors)
            if not self.present or self.info_null:
                self.present, self.info_null, self.base = True, False, "patch"
                self.rating, self.plot, self.actors = rating, plot, actors
            elif rating is None and plot is None and actors is None:
                return False
            else:
                self.rating = rating if rating is not None else self.rating
                self.plot = plot if plot is not None else self.plot
                self.actors = actors if actors is not None else self.actors
        elif not self.present or self.info_null:
            return False
        elif kind == "increment":
            delta = _none(e.delta)
            if self.rating is None or delta is None:
                return False
            self.rating = self.rating + delta
        elif kind == "remove_first_actor":
            if self.actors is None or len(self.actors) <= 3:
                return False
            self.actors = list(self.actors)[1:]
        elif kind == "delete_if":
            if self.rating is None or self.rating > 5:
                return False
            self.present, self.info_null, self.base = False, True, "patch"
            self.rating = self.plot = self.actors = None
        else:
            return False
        return True

    def row(self) -> dict | None:
        if not self.present:
            return None
        return {"year": self.key[0], "title": self.key[1], "info_null": self.info_null,
                "base": self.base,
                "base_edit_id": self.base_edit_id if self.base == "put" else None, "rating": self.rating, "plot": self.plot,
                "actors": None if self.actors is None else list(self.actors)}


def _fold_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold a partition whose rows are sorted by (year, title, seq), the item
    ahead of its edits: one key's rows arrive together and in order, so only the current key's
    state is held, however many edits it has. Gives one row for each edit, saying whether it
    was applied, and one without edit_id for each item that is left."""
    state: _KeyState | None = None
    out: list[dict] = []
    empty = dict.fromkeys(_FOLD_SCHEMA.fieldNames())
    for batch in batches:
        for e in batch.itertuples(index=False):
            if state is None or state.key != (e.year, e.title):
                if state is not None and (r := state.row()) is not None:
                    out.append(empty | r)
                state = _KeyState(e.year, e.title)
            applied = state.apply(e)
            if e.kind != "_item":
                out.append(empty | {"year": e.year, "title": e.title, "edit_id": int(e.seq), "kind": e.kind, "applied": applied})
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=_FOLD_SCHEMA.fieldNames(), dtype=object)
            out = []
    if state is not None and (r := state.row()) is not None:
        out.append(empty | r)
    if out:
        yield pd.DataFrame(out, columns=_FOLD_SCHEMA.fieldNames(), dtype=object)


def apply_edit_log(items: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply every edit to the item as left by earlier edits of its key, in
    ascending edit_id, and return the final catalogue."""
    return edited_catalogue(items, edits, fold_edits(items, edits))


def edit_outcomes(folded: DataFrame) -> DataFrame:
    """Whether each edit request took effect, from ``fold_edits``. Requests that only read have no outcome."""
    return (folded.filter("edit_id IS NOT NULL AND kind <> 'get'")
                  .select("edit_id", *KEYS, "kind", "applied"))


def fold_edits(items: DataFrame, edits: DataFrame) -> DataFrame:
    """Replay the edits of every edited item in order.

    Only edited items take part. They and
    their edits are shuffled by key and sorted by (key, edit_id) within each
    partition, and one pass over each sorted partition folds every key with
    constant state, so a key with millions of edits is streamed, never
    gathered. The fold sees only the fields an edit can change. Its rows are
    read by ``edited_catalogue`` and ``edit_outcomes``."""
    items = items.select(*KEYS, "info")
    touched = edits.select(*KEYS).distinct()
    nulls = [F.lit(None).cast(t) for t in ("string", RATING_TYPE.simpleString(), "string",
                                           "array<string>", RATING_TYPE.simpleString())]
    item_rows = items.join(touched, KEYS, "left_semi").select(
        *KEYS, F.lit(ITEM_SEQ).alias("seq"), F.lit("_item").alias("kind"),
        *[n.alias(c) for n, c in zip(nulls, ["_unused", "rating", "plot", "actors", "delta"])],
        F.col("info").isNull().alias("put_info_null"),
        *[F.col(f"info.{c}").alias(f"put_{c}") for c in PATCHED])
    edit_rows = edits.select(
        *KEYS, F.col("edit_id").alias("seq"), "kind", F.lit(None).cast("string").alias("_unused"),
        "rating", "plot", "actors", "delta",
        F.col("info").isNull().alias("put_info_null"),
        *[F.col(f"info.{c}").alias(f"put_{c}") for c in PATCHED])
    return (item_rows.unionByName(edit_rows).drop("_unused")
            .repartition(*KEYS).sortWithinPartitions(*KEYS, "seq")
            .mapInPandas(_fold_sorted, _FOLD_SCHEMA))


def edited_catalogue(items: DataFrame, edits: DataFrame, folded: DataFrame) -> DataFrame:
    """The catalogue that ``fold_edits`` leaves. Items without edits pass through; the info fields
    that the fold didn't see are joined back from the item or the put that last replaced it."""
    items = items.select(*KEYS, "info")
    untouched = items.join(edits.select(*KEYS).distinct(), KEYS, "left_anti")
    puts = edits.filter(F.col("kind") == "put").select(*KEYS,
        F.col("edit_id").alias("base_edit_id"), F.col("info").alias("put_info"))
    left = folded.filter("edit_id IS NULL").drop("edit_id", "kind", "applied")
    with_base = (left.join(items.withColumnRenamed("info", "item_info"), KEYS, "left")
                       .join(puts, [*KEYS, "base_edit_id"], "left"))
    base = (F.when(F.col("base") == "item", F.col("item_info"))
             .when(F.col("base") == "put", F.col("put_info")))
    base = F.coalesce(base, built_info(F.lit(None), F.lit(None), F.lit(None)))
    for name in PATCHED:
        base = base.withField(name, F.col(name).cast(MOVIE_INFO_SCHEMA[name].dataType))
    final = with_base.select(*KEYS, F.when(F.col("info_null"), F.lit(None)).otherwise(base)
                             .cast(MOVIE_INFO_SCHEMA).alias("info"))
    return untouched.unionByName(final)
