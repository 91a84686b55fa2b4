"""Jobs over the film catalogue: bulk put, get, set, increment, conditional
removal and deletion, scans, JSON export and replay of the whole edit log.

Jobs that change the catalogue write the new catalogue to a new location
(never over the table being read) and return it as read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpulse import tables
from airpulse.operators import catalogue as cat
from airpulse.session import work_dir


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "movies").select("year", "title", "info")


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "movie_edits")


def _store(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    path = out or work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def movies_put(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Insert or wholly replace items from the put requests."""
    return _store(spark, cat.items_put(_items(spark, data_dir), _edits(spark, data_dir)),
                  "movies_put", out)


def movies_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items for the keys of the get requests."""
    return cat.items_get(_items(spark, data_dir), _edits(spark, data_dir))


def movies_set_fields(spark: SparkSession, data_dir: str, out: str | None = None
                      ) -> DataFrame:
    """Patch rating, plot and actors from set requests; insert absent items."""
    return _store(spark, cat.items_set_fields(_items(spark, data_dir), _edits(spark, data_dir)),
                  "movies_set_fields", out)


def movies_increment_rating(spark: SparkSession, data_dir: str, out: str | None = None
                            ) -> DataFrame:
    """Add requested amounts to nested ratings."""
    return _store(spark, cat.items_increment(_items(spark, data_dir), _edits(spark, data_dir)),
                  "movies_increment_rating", out)


def movies_remove_lead_actor(spark: SparkSession, data_dir: str, out: str | None = None
                             ) -> DataFrame:
    """Drop the first actor of requested items listing more than three; the
    updated catalogue is written to ``out`` and the per-request report returned."""
    updated, report = cat.items_remove_first_actor(_items(spark, data_dir),
                                                   _edits(spark, data_dir))
    updated.write.mode("overwrite").parquet(out or work_dir(spark, "movies_remove_lead_actor"))
    return report


def movies_delete_low_rated(spark: SparkSession, data_dir: str, out: str | None = None
                            ) -> DataFrame:
    """Delete requested items rated 5 or less; requests whose condition failed
    are written beside the new catalogue."""
    path = out or work_dir(spark, "movies_delete_low_rated")
    kept, failed = cat.items_delete_if(_items(spark, data_dir), _edits(spark, data_dir))
    failed.write.mode("overwrite").parquet(f"{path}/failed_requests")
    return _store(spark, kept, "movies_delete_low_rated", f"{path}/catalogue")


def movies_of_year(spark: SparkSession, data_dir: str, year: int = 1985) -> DataFrame:
    """All items of one year in binary title order."""
    return cat.items_of_year(_items(spark, data_dir), year)


def movies_title_range(spark: SparkSession, data_dir: str, year: int = 1992, lo: str = "A",
                       hi: str = "L") -> DataFrame:
    """Items of one year whose titles lie in an inclusive range, with genres and lead actor."""
    return cat.items_title_range(_items(spark, data_dir), year, lo, hi)


def movies_year_scan(spark: SparkSession, data_dir: str, from_year: int = 1950,
                     to_year: int = 1959) -> DataFrame:
    """Year, title and rating of every item in a year range (a full filtered scan)."""
    return cat.items_year_scan(_items(spark, data_dir), from_year, to_year)


def movies_json_export(spark: SparkSession, data_dir: str, out: str | None = None
                       ) -> DataFrame:
    """Every item as a JSON document, also written as JSON text files."""
    docs = cat.items_as_json(_items(spark, data_dir))
    docs.select("json").write.mode("overwrite").text(out or work_dir(spark, "movies_json"))
    return docs


def movies_apply_edits(spark: SparkSession, data_dir: str, out: str | None = None
                       ) -> DataFrame:
    """Replay the whole edit log in request order and store the final catalogue."""
    return _store(spark, cat.apply_edit_log(_items(spark, data_dir), _edits(spark, data_dir)),
                  "movies_apply_edits", out)


def movies_apply_edits_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replay the whole edit log once, store the final catalogue, and return for every
    edit request whether it took effect."""
    path = out or work_dir(spark, "movies_apply_edits_report")
    items, edits = _items(spark, data_dir), _edits(spark, data_dir)
    cat.fold_edits(items, edits).write.mode("overwrite").parquet(f"{path}/replay")
    folded = spark.read.parquet(f"{path}/replay")
    cat.edited_catalogue(items, edits, folded).write.mode("overwrite").parquet(f"{path}/catalogue")
    return cat.edit_outcomes(folded)


MOVIES_GET_SQL = """
SELECT year, title, info FROM movies
WHERE (year, title) IN (SELECT (year, title) FROM movie_edits WHERE kind = 'get')
"""

MOVIES_OF_YEAR_SQL = "SELECT year, title, info FROM movies WHERE year = 1985"

MOVIES_TITLE_RANGE_SQL = """
SELECT year, title, info.genres AS genres, info.actors[1] AS lead_actor
FROM movies WHERE year = 1992 AND title >= 'A' AND title <= 'L'
"""

MOVIES_YEAR_SCAN_SQL = """
SELECT year, title, info.rating AS rating FROM movies WHERE year BETWEEN 1950 AND 1959
"""

MOVIES_PUT_SQL = """
WITH p AS (SELECT year, title, arg_max(info, edit_id) AS info FROM movie_edits
           WHERE kind = 'put' GROUP BY year, title)
SELECT year, title, info FROM movies WHERE (year, title) NOT IN (SELECT (year, title) FROM p)
UNION ALL SELECT year, title, info FROM p
"""

MOVIES_INCREMENT_RATING_SQL = """
WITH d AS (SELECT year, title, SUM(delta) AS d FROM movie_edits
           WHERE kind = 'increment' AND delta IS NOT NULL GROUP BY year, title)
SELECT m.year, m.title,
       CASE WHEN d.d IS NOT NULL AND m.info.rating IS NOT NULL
            THEN {'directors': m.info.directors, 'release_date': m.info.release_date,
                  'rating': CAST(m.info.rating + d.d AS DECIMAL(4, 1)), 'genres': m.info.genres,
                  'plot': m.info.plot, 'rank': m.info.rank,
                  'running_time_secs': m.info.running_time_secs, 'actors': m.info.actors}
            ELSE m.info END AS info
FROM movies m LEFT JOIN d ON m.year = d.year AND m.title = d.title
"""

MOVIES_REMOVE_LEAD_ACTOR_SQL = """
SELECT year, title,
       CASE WHEN len(info.actors) > 3 THEN info.actors[2:] ELSE info.actors END AS actors,
       COALESCE(len(info.actors) > 3, false) AS applied
FROM movies
WHERE (year, title) IN (SELECT (year, title) FROM movie_edits WHERE kind = 'remove_first_actor')
"""

MOVIES_DELETE_LOW_RATED_SQL = """
SELECT year, title, info FROM movies
WHERE NOT ((year, title) IN (SELECT (year, title) FROM movie_edits WHERE kind = 'delete_if')
           AND COALESCE(info.rating <= 5.0, false))
"""

MOVIES_SET_FIELDS_SQL = """
WITH p AS (SELECT year, title, arg_max({'rating': rating, 'plot': plot, 'actors': actors},
                                       edit_id) AS p
           FROM movie_edits WHERE kind = 'set' GROUP BY year, title)
SELECT COALESCE(m.year, p.year) AS year, COALESCE(m.title, p.title) AS title,
  CASE WHEN p.p IS NULL THEN m.info
       WHEN m.info IS NULL THEN {'directors': NULL::VARCHAR[], 'release_date': NULL::VARCHAR,
            'rating': p.p.rating, 'genres': NULL::VARCHAR[], 'plot': p.p.plot,
            'rank': NULL::INTEGER, 'running_time_secs': NULL::INTEGER, 'actors': p.p.actors}
       ELSE {'directors': m.info.directors, 'release_date': m.info.release_date,
             'rating': COALESCE(p.p.rating, m.info.rating), 'genres': m.info.genres,
             'plot': COALESCE(p.p.plot, m.info.plot), 'rank': m.info.rank,
             'running_time_secs': m.info.running_time_secs,
             'actors': COALESCE(p.p.actors, m.info.actors)} END AS info
FROM movies m FULL OUTER JOIN p ON m.year = p.year AND m.title = p.title
"""
