"""Removal of repeated strings against a plain version that looks every string up."""

import random
from collections import Counter

import pytest

from airpulse.llm import repeats

SCHEMA = "doc_id long, text string, key string, kept int"


def plain_removal(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        found.append((bytes(c for c, g in zip(d, gone) if not g), bytes(gone)))
    return found


def made_up_texts(seed, length):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeé ") for _ in range(draw.randint(1, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n))

    passages = [prose(length // 2)[:length + draw.choice([-1, 0, 1, 2, 30, 200])] for _ in range(6)]
    texts = [None, "", "a", "a" * (length - 1), "b" * length, "c" * (length + 1), "de" * 2 * length]
    for _ in range(60):
        texts.append(prose(draw.choice([5, 60, 300])))
        near = texts[-1].split(" ")
        near[draw.randrange(len(near))] = draw.choice(words)
        texts += [" ".join(near)] * draw.choice([0, 1, 1, 2])
        texts.append(prose(draw.randint(0, 20)) + draw.choice(passages) + prose(draw.randint(0, 20)))
    return texts


@pytest.mark.parametrize("length, range_suffixes", [(40, 30_000), (40, 40), (101, 200), (400, 100)])
def test_matches_plain_version(spark, monkeypatch, length, range_suffixes):
    monkeypatch.setattr(repeats, "RANGE_SUFFIXES", range_suffixes)
    texts = made_up_texts(length, length)
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA).repartition(4)
    found = {r.doc.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    for k, (kept, gone) in enumerate(plain_removal(texts, length)):
        assert found[k].doc.text == texts[k] and found[k].n_bytes == len(gone)
        assert bytes(found[k].kept) == kept, texts[k]
        assert sum(r.end - r.start for r in found[k].removed) == sum(gone)
        assert len(found[k].removed) == sum(1 for run in gone.split(b"\0") if run)


def test_merge_keeps_order_and_shared_lengths():
    draw = random.Random(2)
    runs = [sorted(bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 12))) for _ in range(size))
            for size in (0, 1, 40, 200, 3)]
    found = list(repeats.merged([repeats.decoded(*repeats.front_coded(run)) if run else iter(()) for run in runs]))
    expected = sorted(suffix for run in runs for suffix in run)
    assert [suffix for _, _, suffix in found] == expected
    assert [n for n, _, _ in found][1:] == [repeats.shared_length(a, b) for a, b in zip(expected, expected[1:])]


def test_long_repetitive_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same line\n" * 60_000, "x", 1), (2, "y" * 500_000, "x", 1), (3, "short", "x", 1)], SCHEMA)
    found = {r.doc.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert found == {1: b"", 2: b"", 3: b"short"}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
