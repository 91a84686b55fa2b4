"""Language, toxicity, benchmark search, mixing, sharding, pages, line dedup and pseudonyms on small tables."""

import datetime
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpulse.llm import decontaminate, language, line_dedup, mixing, pages, pseudonyms, shards, toxicity
from airpulse.llm.common import corpus, id_bucket


def table(spark, texts, extra=""):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, text, "en", "a", "s", 1) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, shard int")


ODD_TEXTS = [None, "", " \n", "123 !", "a", "b c\n", "x" * 200_000, "word " * 40_000, "b c\n"]


def test_language_held_out_accuracy(spark, sf_dir):
    found = language.language_report(spark, sf_dir).join(
        corpus(spark, sf_dir).select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97 and found.score.between(0, 1).all()


def test_language_of_odd_texts(spark, sf_dir):
    model = language.learn(corpus(spark, sf_dir))
    found = language.identify_language(table(spark, ODD_TEXTS), model).select("doc.*", "identified").collect()
    assert [r.identified.lang == "und" for r in found] == [True] * 4 + [False] * 5
    nothing = language.learn(table(spark, []))
    assert nothing.predict("some text") == ("und", 0.0)


def test_toxicity_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = toxicity.toxicity_report(spark, folder).join(
        corpus(spark, folder, "labels"), "doc_id").where("held_out and toxic is not null").toPandas()
    toxic = found[found.toxic == 1].predicted.mean()
    assert toxic > 0.8 and found[found.toxic == 0].predicted.mean() < 0.01


def test_machine_learns_a_pair_that_single_terms_miss():
    """Two terms that are harmless alone and toxic together."""
    rng = np.random.default_rng(1)
    docs, labels = [], []
    for _ in range(3000):
        a, b = rng.random(2) < 0.5
        docs.append(np.array(sorted([10] * int(a) + [20] * int(b) + [int(rng.integers(30, 60))]), np.int32))
        labels.append(int(a and b))
    model = toxicity.fit(docs, np.array(labels), epochs=30)
    score = {pair: model.logit(model.known(np.array(pair, np.int32))) for pair in ((10,), (20,), (10, 20))}
    assert score[10, 20] > 0 > max(score[10,], score[20,])
    assert toxicity.fit(docs[:3], np.zeros(3, int)).score("any") == 0.5


def test_terms_are_selected_alike_before_and_after_collecting(spark):
    rng = np.random.default_rng(2)
    rows = [(k, k % 3 // 2, sorted({int(x) for x in rng.integers(0, 60, 9)})) for k in range(300)]
    sample = spark.createDataFrame(rows, "doc_id long, toxic int, terms array<int>")
    kept = toxicity.only_telling(sample, 20).toPandas().terms
    best = toxicity.telling_terms([np.array(x[2]) for x in rows], np.array([x[1] for x in rows]), 20)
    assert sorted({int(term) for terms in kept for term in terms}) == best.tolist()


def plain_passages(text, items, window):
    """Positions of hit words and the ids of the items found, by trying every window everywhere."""
    def words(x):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        known = words(item)
        size = min(window, len(known))
        for i in range(len(known) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == known[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item_id)
    return len(own), hit, found


@pytest.mark.parametrize("block_bytes", [1_000_000, 60])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    draw = random.Random(3)
    items = [(k, " ".join(draw.choice("abcd") for _ in range(draw.choice([0, 1, 3, 6, 9])))) for k in range(12)]
    items += [(50, None), (51, "Éa, b!"), (51, "zz")]
    texts = [" ".join(draw.choice("abcdE") + draw.choice(["", ",", "\n"]) for _ in range(draw.choice([2, 9, 60])))
             for _ in range(40)] + [None, "", "..Éa--B zz"]
    found = decontaminate.find_passages(
        table(spark, texts), spark.createDataFrame(items, "item_id long, text string"), window=4)
    for row in found.collect():
        n, hit, ids = plain_passages(row.doc.text, items, 4)
        covered = {k for s in row.found.spans for k in range(s.first, s.last + 1)}
        assert (row.found.n_words, covered, set(row.found["items"])) == (n, hit, {str(x) for x in ids})
        for s in row.found.spans:
            inside = decontaminate.normal_words(row.doc.text[s.start:s.end])
            assert inside == decontaminate.normal_words(row.doc.text)[s.first:s.last + 1]


def test_raking_meets_margins_and_availability(spark):
    cells = spark.createDataFrame([("a", "x", 100), ("a", "y", 300), ("b", "x", 50), ("b", "y", 550)],
                                  "source string, lang string, tokens long")

    def shares(margin, **wanted):
        return spark.createDataFrame(list(wanted.items()), f"{margin} string, share double")

    def sums(fitted, margin):
        return [r[1] for r in fitted.groupBy(margin).agg(F.sum("fitted")).orderBy(margin).collect()]

    fitted = mixing.rake(cells, {"source": shares("source", a=0.5, b=0.5), "lang": shares("lang", x=0.3, y=0.7)}, 300,
                         tolerance=1e-5)
    assert np.allclose(sums(fitted, "source"), [150, 150], atol=0.1)
    assert np.allclose(sums(fitted, "lang"), [90, 210], atol=0.1)
    short = mixing.rake(cells, {"source": shares("source", a=0.5, b=0.5), "lang": shares("lang", x=0.9, y=0.1)}, 800)
    assert short.where("fitted > tokens + 1e-9").count() == 0


def test_many_small_sources_are_lifted_beside_a_large_one(spark):
    """One source holds 60 % of the tokens, 500 others 0.08 % each."""
    cells = spark.createDataFrame([("big", 600_000)] + [(f"s{k}", 800) for k in range(500)], "source string, tokens long")
    wanted = mixing.tempered_shares(cells, "source", 0.5)
    found = mixing.rake(cells, {"source": wanted}, 300_000).join(wanted, "source").collect()
    total = sum(r.fitted for r in found)
    assert all(abs(r.fitted / total / r.share - 1) < 0.01 for r in found)
    assert 0.05 < max(r.share for r in found) < 0.06


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = table(spark, [f"word{k} again" for k in range(400)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert 100 < mixing.mix(docs).where("chosen").count() < 300


def test_mixture_targets_are_met_in_the_sample(spark, data_root):
    docs = corpus(spark, f"{data_root}/sf0.1")
    drawn = mixing.mix(docs, 0.3, targets={"lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}).where("chosen")
    tokens = {r[0]: r[1] for r in drawn.groupBy("doc.lang").agg(F.sum("n_tokens")).collect()}
    assert abs(tokens["en"] / sum(tokens.values()) - 0.4) < 0.04
    odd = mixing.mix(table(spark, ODD_TEXTS))
    assert odd.count() == len(ODD_TEXTS) and odd.where("probability is null").count() == 0
    assert mixing.mix(table(spark, [])).count() == 0


def test_shards_are_whole_even_and_without_gaps(spark):
    draw = random.Random(8)
    texts = [draw.choice([None, "", "é" * draw.randrange(300), "same"]) for _ in range(5000)]
    rows = shards.shard_by_bytes(table(spark, texts), n_shards=5).toPandas()
    assert sorted(rows.doc_id) == list(range(5000)) and "score" in rows
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    sizes = rows.text.map(lambda x: len((x or "").encode()) + 1).groupby(rows.shard).sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.01 * sizes.mean() + 2 * 601
    assert shards.shard_by_bytes(table(spark, [])).count() == 0
    repeated = spark.createDataFrame([(1, "x")] * 50, "doc_id long, text string")
    assert shards.shard_by_bytes(repeated).count() == 50
    nameless = spark.createDataFrame([(None, f"text {k}") for k in range(2000)], "doc_id long, text string")
    assert shards.shard_by_bytes(nameless, n_shards=4).groupBy("shard").count().where("count > 450").count() == 4


def test_repeated_passages_go_and_the_rest_stays(spark):
    draw = random.Random(4)

    def line():
        return " ".join("w%d" % draw.randrange(10_000) for _ in range(8))

    passage, long_line = [line() for _ in range(12)], " ".join(line() for _ in range(9))
    plain = "\n".join(line() for _ in range(10))
    texts = ["\n".join([*(line() for _ in range(k)), *passage, *(line() for _ in range(3))]) for k in range(6)]
    texts += [f"{line()}\n{long_line}\n{line()}" for _ in range(3)] + [plain, None, "", "\n\n", plain]
    rows = line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.text for r in rows[:1]] == texts[:1]
    assert not any(x in r.text for x in passage for r in rows[1:6])
    assert [long_line in r.text for r in rows[6:9]] == [True, False, False]
    assert [r.text for r in rows[9:13]] == [plain, None, "", "\n\n"] and len(rows[13].text) < 0.3 * len(plain)
    for row in rows:
        kept = (row.text or "").split("\n")
        gone = "\n".join(row.removed or []).split("\n") if row.removed else []
        assert sorted(kept + gone) == sorted((row.doc.text or "").split("\n")) or row.text == ""


#: Identifiers made up for the test: valid and invalid card numbers, a phone, an address, mails and dates.
PERSONAL = ["4111111111111111", "4111 1111 1111 1111", "+1 (826) 555-4081", "190.137.223.204", "ann.34@mail7.example.com",
            "2024-02-29", "31.12.1999", "12/31/1999"]
HARMLESS = ["4111111111111112", "2023-02-30", "999.1.1.1", "version 4.0.", "1.2.3.4.5", "a@b", "12345"]


def test_pseudonyms_keep_format_links_and_everything_else(spark):
    texts = [f"x {value}, y\n{value}." for value in PERSONAL + HARMLESS] + [None, "", " ".join(PERSONAL)]
    rows = pseudonyms.pseudonymise(table(spark, texts), "key").orderBy("doc.doc_id").collect()
    given = {}
    for value, row in zip(PERSONAL, rows):
        new = re.fullmatch(r"x (.*), y\n(.*)\.", row.text)
        assert new[1] == new[2] != value and row.n_replaced == 2
        if "." not in value or "@" in value:
            assert re.sub(r"\d", "9", new[1]) == re.sub(r"\d", "9", value) or "@" in value
        given[value] = new[1]
    assert given[PERSONAL[0]] == given[PERSONAL[1]].replace(" ", "")
    datetime.date.fromisoformat(given["2024-02-29"])
    assert [r.text for r in rows[len(PERSONAL):-1]] == texts[len(PERSONAL):-1]
    assert rows[-1].text == " ".join(given[value] for value in PERSONAL)


def test_other_groupings_of_phones_dates_and_cards(spark):
    # Identifiers made up for the test.
    values = ["826-555-4081", "826.555.4081", "+44 20 7946 0958", "+33 6 12 34 56 78", "2021/03/04", "3/4/2021",
              "3.4.2021", "3782 822463 10005", "3782-822463-10005"]
    left = ["/2021/03/04/", "13/32/2021", "3782 822463 10006", "1826-555-4081"]
    texts = table(spark, [f"x {v}, y" for v in values + left])
    rows = pseudonyms.pseudonymise(texts, "key").orderBy("doc.doc_id").collect()
    for value, row in zip(values, rows):
        assert row.n_replaced == 1 and value not in row.text
        assert re.sub(r"\d+", "9", row.text) == re.sub(r"\d+", "9", f"x {value}, y")
    assert [r.text for r in rows[len(values):]] == [f"x {v}, y" for v in left]


def test_pseudonyms_of_different_values_differ(spark):
    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"),
                                      F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    new = values.select(pseudonyms.permuted(F.col("v"), "t", "k").alias("v"),
                        pseudonyms.other_day(F.col("d"), "k").alias("d")).toPandas()
    assert new.v.nunique() == new.d.nunique() == 1000


def test_names_and_numbers_keep_their_links(spark):
    """Invented addresses and numbers."""
    names = [f"{chr(97 + k)}@mail.example" for k in range(26)]
    phones = ["+1 826 555 4081", "+18265554081", "+1 (826) 555-4081", "(826) 555-4081", "826-555-4081"]
    texts = names + phones + ["a@b" + ".c" * 100_000, "N.o-" * 50_000 + "x@mail.example", "@" * 100_000, None, ""]
    found = [r.text for r in pseudonyms.pseudonymise(table(spark, texts), "k").orderBy("doc.doc_id").collect()]
    assert len(set(found[:26])) == 26 and all(re.fullmatch("[a-z]@mail.example", x) for x in found[:26])
    digits = {re.sub(r"\D", "", x)[-10:] for x in found[26:31]}
    assert len(digits) == 1 and digits != {"8265554081"}
    assert found[31][1:] == texts[31][1:] and found[32] != texts[32] and found[33:] == texts[33:]
    assert re.sub("[a-z]", "a", re.sub("[A-Z]", "A", found[32])) == re.sub(
        "[a-z]", "a", re.sub("[A-Z]", "A", texts[32]))


def test_dates_of_both_notations_keep_apart(spark):
    days = [datetime.date(2000, 1, 1) + datetime.timedelta(k) for k in range(366)]
    values = sorted({day.strftime(form) for day in days for form in ("%m/%d/%Y", "%d/%m/%Y")})
    values += ["9999-12-31", "0001-01-01", "31.12.9999"]
    rows = pseudonyms.pseudonymise(table(spark, values), "key").collect()
    assert len({r.text for r in rows}) == len(values)
    assert all(re.sub(r"\d", "9", r.text) == re.sub(r"\d", "9", r.doc.text) for r in rows)


def test_passages_of_a_few_lines_go_whatever_surrounds_them(spark):
    def lines(seed, n):
        draw = random.Random(seed)
        return [" ".join("w%d" % draw.randrange(10_000) for _ in range(draw.randrange(20, 40))) for _ in range(n)]

    passages = [lines(k, 2 + k % 3) for k in range(20)]
    texts = ["\n".join([*lines(100 + k, 2), *passages[k % 20], *lines(200 + k, 2)]) for k in range(40)]
    rows = line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.text for r in rows[:20]] == texts[:20]
    assert [r.text for r in rows[20:]] == ["\n".join(lines(100 + k, 2) + lines(200 + k, 2)) for k in range(20, 40)]


def test_short_lines_go_as_a_run_whatever_surrounds_them(spark):
    """Hard-wrapped text, and a list whose lines are a few characters long."""
    def lines(seed, n, words):
        draw = random.Random(seed)
        return [" ".join("w%d" % draw.randrange(10_000) for _ in range(words)) for _ in range(n)]

    wrapped, items = lines(1, 5, 11), lines(2, 25, 1)
    around = [lines(10 + k, 6, 9) for k in range(8)]
    texts = ["\n".join(own[:2] + wrapped + own[2:4] + items + own[4:]) for own in around]
    texts.append("\n".join(around[0][:1] + wrapped[2:] + around[1][:1]))
    rows = line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert rows[0].text == texts[0]
    assert [r.text for r in rows[1:8]] == ["\n".join(own) for own in around[1:]]
    assert rows[1].removed == ["\n".join(wrapped), "\n".join(items)]
    assert rows[8].text == "\n".join(around[0][:1] + around[1][:1])


def test_lines_known_apart_stay_where_they_first_meet(spark):
    a, b, c, d = ("a" * 50, "b" * 50, "c" * 50, "d" * 50)
    texts = [f"{a}\n{c}", f"{d}\n{b}", f"{a}\n{b}", f"{a}\n{c}\nx", f"{d}\n{b}\ny", f"{a}\n{b}\nz"]
    rows = line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc.doc_id").collect()
    assert [r.text for r in rows] == [*texts[:3], "x", "y", "z"]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href="/">Home {0}</a></li></ul></nav><!-- <p>no</p> -->
<div class="ad">Buy {0}</div><article><h1>Title {0}</h1><p>One<b> &amp; two<br>three {0}<p>Four {0}<div class="share">Like</div>
<p class="x">Read us daily</p><table><tr><td>c{0}<td>d{0}</table></article><section id="comments"><p>Reader {0}</p></section>
<aside>Side</aside><form>Mail<input></form><footer>&copy; {0}"""


def test_main_text_of_pages(spark):
    html = [PAGE.format(k) for k in range(20)]
    rows = [(k, "http://a.example/x%d" % k, text, "t") for k, text in enumerate(html)]
    rows += [(98, None, None, "t"), (99, "odd", "plain &lt;text&gt; <", "t"), (100, "http://b.example", PAGE.format(1), "t")]
    found = {r.page.page_id: r.text for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    for k in range(20):
        assert found[k] == f"Title {k}\n\nOne & two three {k}\n\nFour {k}\n\nc{k}\n\nd{k}"
    assert found[98] == "" and found[99] == "plain <text> <"
    assert "Read us daily" in found[100]


def test_copies_of_a_page_count_once_however_they_are_spread(spark):
    copied = PAGE.format(9).replace("</article>", "<ul><li>Only here</ul></article>")
    html = [PAGE.format(k) for k in range(9)] + [copied] * 40
    rows = [(k, "http://a.example/%d" % k, text) for k, text in enumerate(html)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(20))
    texts = {r.page.page_id: r.text for r in found.collect()}
    assert all(texts[k].endswith("c9\n\nd9\n\nOnly here") for k in range(9, 49))


@pytest.mark.parametrize("html", [
    "<div class='has-sidebar'><article><p>Text <b>here</b></article><div class='sidebar'>Side</div></div>",
    "<article class='post category-social'><p>Text here<div class='share'>Like</div></article>",
    "<div class='no-banner'><main><p>Text here</main></div><div class='related'><article>Other</article></div>",
    "<div class='has-sidebar'><article>Text here</article><div id='comments'><article>Reply</article></div></div>",
    "<article>Text here<article class='comment'>Reply</article></article>"])
def test_names_of_layouts_and_topics_leave_the_article(html):
    assert pages.main_text(html) == "Text here"


@pytest.mark.parametrize("html, text", [
    ("<article><div class='share-price'>4.20</div><p class='notice-period'>A month</p></article>", "4.20\n\nA month"),
    ("<article><section id='related-work'><h2 id='search'>Search</h2>Trees</section></article>", "Search\n\nTrees"),
    ("<article><p title='the hidden truth' data-id=ad>Text<div class='share-buttons'>Like</div></article>", "Text"),
    ("<article><p><span class=ad>Buy</span>Text <i class=ad>now</i>here</article>", "Text here"),
    ("<article><a title=John's>Text</a> here<p>it's fine</article>", "Text here\n\nit's fine"),
    ("<article><p class=\"a\"\">First</article>", "First"), ("a<!-->b<!--x-->c</3>d <5 & 6> 7", "abcd <5 & 6> 7")])
def test_odd_markup_and_names_keep_the_text(html, text):
    assert pages.main_text(html) == text


def test_deep_unclosed_and_endless_elements(spark):
    n = 50_000
    inner = {"nested": "<div>" * n + "x" + "</div>" * n, "unclosed": "<font>" * n + "x", "items": "<font><li></li>" * n + "x",
             "set aside": "<div class='ad'>" * n + "</div>" * n + "<p>x", "labels": "".join(
                 f"<b class='c{k}'></b>" for k in range(n)) + "x"}
    rows = [(f"http://a.example/{k}", f"<article><p>First<p>{html}<p>Last</article>") for k, html in inner.items()]
    rows.append(("http://a.example/tags", "<article><p>First<p>x<p>Last</p>" + "<a " * 350_000))
    found = pages.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r.text for r in found] == ["First\n\nx\n\nLast"] * len(rows)


def test_tree_matching_counts_nodes_in_order():
    def tree(label, *children):
        return [label, 1, {}, list(children)]

    a = tree("r", tree("a", tree("x")), tree("b"), tree("c"))
    b = tree("r", tree("b"), tree("a", tree("x"), tree("y")), tree("c"))
    assert pages.matching(a, b) == (4, [(0, 1), (2, 2)])
