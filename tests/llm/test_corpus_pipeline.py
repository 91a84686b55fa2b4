"""The corpus pipeline on odd rows: what each stage keeps, and the whole run."""

import random

import pytest

import corpus_pipeline
from airpulse.llm.common import corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def made_up_text(seed, n_words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("etaoinshr") for _ in range(6)) for _ in range(n_words))


def test_one_document_of_each_group_stays(spark, small_dir):
    same, other, nameless = made_up_text(1), made_up_text(2), made_up_text(3)
    rows = [(5, same), (3, same), (3, same), (7, other), (7, other), (None, nameless), (8, None), (9, "")]
    docs = spark.createDataFrame([(*row, "en", None, 1, "x") for row in rows], SCHEMA)
    kept = corpus_pipeline.keep_distinct(spark, docs, small_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, nameless), (3, same), (7, other), (8, None)]


def test_rows_without_or_with_shared_ids_are_judged_by_their_texts(spark, small_dir):
    one, two, three, four = map(made_up_text, range(10, 14))
    rows = [(None, one), (None, one), (None, one + " "), (4, two), (4, three), (None, three), (None, four), (6, four)]
    docs = spark.createDataFrame([(*row, "en", None, 1, "x") for row in rows], SCHEMA)
    kept = corpus_pipeline.keep_distinct(spark, docs, small_dir).collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in kept) == sorted([(0, one), (4, two), (4, three), (6, four)])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, small_dir, name, stage):
    rows = [(1, None, None, None, None, None), (2, "", "en", "a", 0, "x"), (2, "", "en", "a", 0, "x"),
            (None, made_up_text(4), "en", "a", 9, "x"), (4, "word " * 50_000, None, "a", 9, "x"),
            (5, made_up_text(5), "en", None, 9, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, small_dir)
    assert set(docs.columns) <= set(found.columns) and found.count() <= len(rows)
    assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_run_keeps_clean_documents_once(spark, small_dir):
    docs = corpus(spark, small_dir)
    kept = corpus_pipeline.run(spark, small_dir).toPandas()
    assert kept.doc_id.is_unique and set(docs.columns) <= set(kept.columns)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept) > 0.2 * len(texts) and all(texts[i] == text for i, text in zip(kept.doc_id, kept.text))
    for _, shard in kept.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
