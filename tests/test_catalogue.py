from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airpulse.operators import catalogue as cat
from airpulse.plans import catalogue
from airpulse.schemas import MOVIE_SCHEMA
from tests.oracle import assert_matches_sql, normalized

CASES = [
    ("movies_get", catalogue.movies_get, catalogue.MOVIES_GET_SQL),
    ("movies_of_year", catalogue.movies_of_year, catalogue.MOVIES_OF_YEAR_SQL),
    ("movies_title_range", catalogue.movies_title_range, catalogue.MOVIES_TITLE_RANGE_SQL),
    ("movies_year_scan", catalogue.movies_year_scan, catalogue.MOVIES_YEAR_SCAN_SQL),
    ("movies_put", catalogue.movies_put, catalogue.MOVIES_PUT_SQL),
    ("movies_increment_rating", catalogue.movies_increment_rating,
     catalogue.MOVIES_INCREMENT_RATING_SQL),
    ("movies_remove_lead_actor", catalogue.movies_remove_lead_actor,
     catalogue.MOVIES_REMOVE_LEAD_ACTOR_SQL),
    ("movies_delete_low_rated", catalogue.movies_delete_low_rated,
     catalogue.MOVIES_DELETE_LOW_RATED_SQL),
    ("movies_set_fields", catalogue.movies_set_fields, catalogue.MOVIES_SET_FIELDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_oracle(spark, data_root, folder, name, job, sql):
    data = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data), data, sql)


def replay(movies, edits):
    """Straightforward one-edit-at-a-time replay on plain Python dicts."""
    state = {(m["year"], m["title"]): m["info"] for m in movies}
    for e in sorted(edits, key=lambda e: e["edit_id"]):
        key, kind = (e["year"], e["title"]), e["kind"]
        present = key in state
        info = state.get(key)
        if kind == "put":
            state[key] = e["info"]
        elif kind == "set":
            if not present or info is None:
                info = dict.fromkeys(MOVIE_SCHEMA["info"].dataType.fieldNames())
                info.update(rating=e["rating"], plot=e["plot"], actors=e["actors"])
            else:
                info = dict(info)
                for f in ("rating", "plot", "actors"):
                    if e[f] is not None:
                        info[f] = e[f]
            state[key] = info
        elif not present or info is None:
            continue
        elif kind == "increment" and e["delta"] is not None and info["rating"] is not None:
            state[key] = dict(info, rating=info["rating"] + e["delta"])
        elif kind == "remove_first_actor" and info["actors"] is not None \
                and len(info["actors"]) > 3:
            state[key] = dict(info, actors=info["actors"][1:])
        elif kind == "delete_if" and info["rating"] is not None and info["rating"] <= 5:
            del state[key]
    return [(k[0], k[1], v) for k, v in state.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_apply_edits_equals_replay(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    got = catalogue.movies_apply_edits(spark, data).collect()
    movies = [r.asDict(recursive=True) for r in spark.read.parquet(f"{data}/movies.parquet")
              .collect()]
    edits = [r.asDict(recursive=True) for r in spark.read.parquet(f"{data}/movie_edits.parquet")
             .collect()]
    assert normalized(got) == normalized(replay(movies, edits))


def test_edge_cases(spark):
    # Made-up catalogue items and requests.
    def info(rating, actors):
        return (None, None, rating, None, None, None, None, actors)
    items = spark.createDataFrame([
        (2000, "A", info(Decimal("5.0"), ["a", "b", "c"])),
        (2000, "B", info(Decimal("5.1"), ["a", "b", "c", "d"])),
        (2000, "C", info(None, None)),
        (2000, "a", None),
    ], MOVIE_SCHEMA)
    edits = spark.createDataFrame(
        [(i, 2000, t, k) for i, (t, k) in enumerate(
            [("A", "delete_if"), ("B", "delete_if"), ("C", "delete_if"),
             ("A", "remove_first_actor"), ("B", "remove_first_actor"), ("Z", "get")])],
        "edit_id long, year int, title string, kind string")
    for c, t in (("info", MOVIE_SCHEMA["info"].dataType), ("rating", "decimal(4,1)"),
                 ("plot", "string"), ("actors", "array<string>"), ("delta", "decimal(4,1)")):
        edits = edits.withColumn(c, F.lit(None).cast(t))
    kept, failed = cat.items_delete_if(items, edits)
    assert sorted(r.title for r in kept.collect()) == ["B", "C", "a"]
    assert sorted(r.title for r in failed.collect()) == ["B", "C"]
    _, report = cat.items_remove_first_actor(items, edits)
    rows = {r.title: (r.actors, r.applied) for r in report.collect()}
    assert rows == {"A": (["a", "b", "c"], False), "B": (["b", "c", "d"], True)}
    assert cat.items_get(items, edits).count() == 0


def test_edit_log_keeps_null_actors_and_any_edit_id(spark):
    from airpulse.operators.catalogue import apply_edit_log
    from airpulse.schemas import MOVIE_SCHEMA

    def info(**known):
        return {**{f.name: None for f in MOVIE_SCHEMA["info"].dataType.fields}, **known}

    items = spark.createDataFrame([(2000, "a", info(actors=["x", None], plot="old", genres=["g"]))], MOVIE_SCHEMA)
    edits = [(0, "put", info(plot="new", actors=[None, "y"]), None), (5, "set", None, "newest")]
    log = spark.createDataFrame(
        [(i, 2000, "a", kind, put, None, plot, None, None) for i, kind, put, plot in edits],
        "edit_id long, year int, title string, kind string, info " + MOVIE_SCHEMA["info"].dataType.simpleString()
        + ", rating decimal(4,1), plot string, actors array<string>, delta decimal(4,1)")
    only = apply_edit_log(items, log).collect()
    assert len(only) == 1 and only[0].info.actors == [None, "y"]
    assert only[0].info.plot == "newest" and only[0].info.genres is None
    assert apply_edit_log(items, log.where("edit_id = 5")).first().info.actors == ["x", None]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_edits_reported_as_applied_suffice(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    report = {r.edit_id: r for r in catalogue.movies_apply_edits_report(spark, data, scratch).collect()}
    movies, edits = ([r.asDict(recursive=True) for r in spark.read.parquet(f"{data}/{name}.parquet").collect()]
                     for name in ("movies", "movie_edits"))
    assert sorted(report) == sorted(e["edit_id"] for e in edits if e["kind"] != "get")
    assert all(r.applied is not None for r in report.values())
    final = normalized(replay(movies, edits))
    needed = [e for e in edits if e["kind"] != "get" and report[e["edit_id"]].applied]
    assert normalized(replay(movies, needed)) == final
    assert normalized(spark.read.parquet(f"{scratch}/catalogue").collect()) == final


def test_outcome_of_each_kind_of_edit(spark):
    # Made-up items and requests, each with the outcome it must have.
    info = MOVIE_SCHEMA["info"].dataType.simpleString()
    items = spark.sql(f"""SELECT 2000 AS year, title, CAST(info AS {info}) AS info FROM VALUES
        ('A', named_struct('d', NULL, 'r', NULL, 'rating', 4.8, 'g', NULL, 'p', NULL, 'k', NULL, 's', NULL,
                           'actors', array('a', 'b', 'c', 'd'))), ('N', NULL) AS t(title, info)""")
    requests = [("A", "set", {}, False), ("A", "set", {"plot": "new"}, True), ("A", "increment", {}, False),
                ("A", "remove_first_actor", {}, True), ("A", "remove_first_actor", {}, False),
                ("A", "increment", {"delta": Decimal("0.3")}, True), ("A", "delete_if", {}, False),
                ("A", "increment", {"delta": Decimal("-0.1")}, True), ("A", "delete_if", {}, True),
                ("A", "delete_if", {}, False), ("A", "increment", {"delta": Decimal("1.0")}, False), ("A", "set", {}, True),
                ("N", "increment", {"delta": Decimal("1.0")}, False), ("N", "set", {}, True), ("N", "set", {}, False),
                ("a", "put", {}, True), ("a", "delete_if", {}, False), ("a", "get", {}, None)]
    big = 1 << 60
    rows = [(big + k, 2000, title, kind, None, None, more.get("plot"), None, more.get("delta"))
            for k, (title, kind, more, _) in enumerate(requests)]
    edits = spark.createDataFrame(rows, f"edit_id long, year int, title string, kind string, info {info}, "
                                        "rating decimal(4,1), plot string, actors array<string>, delta decimal(4,1)")
    found = {r.edit_id: r.applied for r in cat.edit_outcomes(cat.fold_edits(items, edits)).collect()}
    assert found == {big + k: applied for k, (*_, applied) in enumerate(requests) if applied is not None}
