"""Language, quality, toxicity, embeddings and page text on rows that the tests make."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkpulse.llm import html_text, language, quality, toxicity, vectors
from linkpulse.llm.features import held_out
from linkpulse.llm.simhash import join_up
from linkpulse.llm.vectors import near_vectors

#: Syllables of two invented languages.
SYLLABLES = {"aa": ["ta", "ke", "mo", "ri", "su"], "bb": ["sch", "ung", "ein", "ver", "ß"]}


@pytest.fixture(scope="module")
def tables(spark):
    """Invented documents: two languages, shouted ones of low quality, and ones with made-up insults."""
    draw, docs, labels = random.Random(3), [], []
    for i in range(900):
        lang = draw.choice(["aa", "bb"])
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(20, 200))]
        poor, toxic = i % 5 == 0, i % 7 == 0
        if toxic:
            for at in range(0, len(words), 15):
                words[at] = "zorg" + words[at]
        text = " ".join(words)
        docs.append((i, text.upper() + "!!" if poor else text, lang if i % 11 else None, "s", 1))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(900, None, "aa", None, None), (901, "", None, "s", 0), (902, "123 !?", "bb", "s", 6)]
    return (
        spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    )


def test_language_of_held_out_documents(tables):
    docs, _ = tables
    model = language.learn(docs.where(~held_out()))
    rows = docs.select("doc_id", "lang", held_out().alias("held"), language.language(F.col("text"), model).alias("found")).collect()
    judged = [r["lang"] == r["found"]["lang"] for r in rows if r["held"] and r["lang"] and r["doc_id"] < 900]
    assert np.mean(judged) > 0.98
    assert {r["doc_id"]: tuple(r["found"]) for r in rows if r["doc_id"] >= 900} == {i: ("und", 0.0) for i in (900, 901, 902)}


def test_ngrams_of_a_text_in_pieces(monkeypatch):
    import pyarrow as pa

    texts = pa.array([b" abc abc de ", b" ", b" b "])
    whole = language.ngrams(texts, np.arange(3))
    monkeypatch.setattr(language, "AT_ONCE", 5)
    pieces = language.ngrams(texts, np.arange(3))
    assert [x.tolist() for x in whole] == [x.tolist() for x in pieces]
    counts = dict(zip(whole[0].tolist(), whole[1].tolist()))
    assert counts[int.from_bytes(b"abc", "big")] == 2 and counts[2 << 32 | ord("b")] == 1
    assert int.from_bytes(b"c a", "big") not in counts


@pytest.mark.parametrize("column, module, score", [("quality", quality, quality.quality), ("toxic", toxicity, toxicity.toxicity)])
def test_held_out_labels_are_predicted(tables, column, module, score):
    docs, labels = tables
    model = module.learn(docs, labels, column)
    scored = docs.select("doc_id", held_out().alias("held"), score(F.col("text"), model).alias("score"))
    assert scored.count() == docs.count() and scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    rows = scored.join(labels, "doc_id").where("held").collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r[column]) for r in rows]) > 0.95


def test_pairs_of_inputs_add_up_as_the_identity_says():
    import pyarrow as pa

    draw = np.random.default_rng(0)
    size = quality.SLOTS + quality.STATISTICS
    model = quality.FactorisationMachine(0.1, draw.normal(0, 0.1, size), draw.normal(0, 0.1, (size, quality.RANK)))
    x = quality.inputs(pa.array([b"one two two three!", b""]))
    row = np.zeros((2, size))
    row[0, x.slots] = 1 / np.sqrt(x.ends[0])
    row[:, quality.SLOTS :] = x.statistics
    pairs = [sum(r[i] * r[j] * model.factors[i] @ model.factors[j] for i in np.flatnonzero(r) for j in np.flatnonzero(r) if i < j) for r in row]
    expected = 1 / (1 + np.exp(-(0.1 + row @ model.linear + pairs)))
    assert model.scores(x) == pytest.approx(expected)


def test_without_labels_every_text_is_scored(tables):
    docs, labels = tables
    for module, score in ((quality, quality.quality), (toxicity, toxicity.toxicity)):
        model = module.learn(docs, labels.limit(0), "quality" if module is quality else "toxic")
        assert docs.select(score(F.col("text"), model).alias("s")).where("s BETWEEN 0 AND 1").count() == docs.count()


def test_near_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 24))
    x = centres[draw.integers(0, 40, 700)] + draw.normal(size=(700, 24)) * draw.choice([0, 0.1, 0.2], (700, 1))
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]
    rows += [(700, None, 1), (701, [0.0] * 24, 1), (702, [float("nan")] * 24, 1), (703, rows[0][1], None), (704, [None] * 24, 0), (705, [1.0], 0)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(700)[:, None] % 3 == np.arange(700) % 3)
    np.fill_diagonal(near, False)
    labels = np.arange(706)
    join_up(labels, *np.nonzero(near))
    degrees = [*near.sum(1).tolist(), *[0] * 6]
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"], r["kept"]) for r in found] == [(d, int(c), i == c) for i, (d, c) in enumerate(zip(degrees, labels))]


def _all_pairs(given):
    """Links and component of each vector, by comparing all of the same length."""
    near = np.zeros((len(given), len(given)), bool)
    for length in set(map(len, given)):
        at = np.flatnonzero([len(v) == length for v in given])
        x = np.array([given[i] for i in at])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near[np.ix_(at, at)] = x @ x.T >= 0.98
    np.fill_diagonal(near, False)
    labels = np.arange(len(given))
    join_up(labels, *np.nonzero(near))
    return list(zip(near.sum(1).tolist(), labels.tolist()))


@pytest.mark.parametrize("drawn", [vectors.TRAINING_ROWS, 30])
def test_near_vectors_of_several_lengths(spark, monkeypatch, drawn):
    monkeypatch.setattr(vectors, "TRAINING_ROWS", drawn)
    draw, rows = np.random.default_rng(6), []
    for length, n in ((24, 300), (16, 120), (5, 3)):
        centres = draw.normal(size=(max(1, n // 15), length))
        rows += (centres[draw.integers(0, len(centres), n)] + draw.normal(size=(n, length)) * 0.05).tolist()
    # The same numbers and more zeros: another length, so no link.
    rows += [[1.0, 2.0], [1.0, 2.0, 0.0], [1.0, 2.001]]
    found = near_vectors(spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, label int")).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in found] == _all_pairs(rows)


def test_near_vectors_across_the_borders_of_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PER_LIST", 20)
    rows = np.random.default_rng(7).normal(size=(400, 4)).tolist()
    found = near_vectors(spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, label int")).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in found] == _all_pairs(rows)


def test_minimum_cut_is_the_cheapest():
    draw = random.Random(8)
    for _ in range(60):
        n = draw.randint(1, 8)
        gains = [draw.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, draw.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if draw.random() < 0.4]

        def cost(side):
            return sum(abs(g) for g, s in zip(gains, side) if (g > 0) != s) + sum(w for a, b, w in ties if side[a] != side[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(html_text.minimum_cut(gains, ties)) == pytest.approx(best)


#: Invented pages: marked up by elements, by class names, and hardly at all.
PAGES = [
    (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
        "<p>First<b>bold</b> line,\n of  text.<p>Second &lt;line&gt;.<div class='ad'>Buy now.</div></article><!-- x --><footer>&copy; N</footer>",
        "A & B Firstbold line, of text. Second <line>.",
    ),
    (
        '<div id="menu"><ul><li><a>One</a><li><a>Two</a></ul></div><div class="post-content"><p>The text, at last.</p><form><label>Name</label></form></div>'
        '<section class="comments"><p>I do not agree, not at all.</p></section><script>var a = "<p>no</p>"</script>',
        "The text, at last.",
    ),
    (None, ""),
    ("", ""),
    ("<p", "<p"),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(PAGES)], "page_id int, html string")
    found = pages.select("page_id", html_text.extracted(F.col("html"), html_text.learn(pages)).alias("text")).orderBy("page_id").collect()
    assert [r["text"] for r in found][:4] == [text for _, text in PAGES][:4]


def test_words_in_values_are_no_attributes():
    page = '<article><div style="overflow:hidden" data-id=ad title="id=menu"><p>The text.</p></div><p hidden>Not shown.</p><p class=x aria-hidden="true">Nor this.</p></article>'
    assert html_text.main_text(page, np.zeros(html_text.FEATURES)) == "The text."


@pytest.mark.parametrize("around", ['<body class="no-sidebar">', '<div class="with-sidebar">', '<div id="page" class="layout-has-right-sidebar">', '<div class="sidebar-left">'])
def test_names_of_the_layout_leave_the_main_text(around):
    page = (
        f'{around}<div class="nav"><div class="text">Home</div></div><div class="post-content"><div><p>The text.</p></div></div>'
        '<div class="sidebar"><div class="content">Other pages.</div></div><div class="comments"><div class="text">I do not agree.</div></div>'
    )
    assert html_text.main_text(page, np.zeros(html_text.FEATURES)) == "The text."


def test_a_page_with_a_sidebar_and_no_name_for_its_text():
    page = '<body class="no-sidebar"><div class="with-sidebar"><div><p>The text, at last.</p></div><div class="sidebar">Other pages.</div></div>'
    assert [(block.text, block.cue) for block in html_text.blocks_of(page)] == [("The text, at last.", 0), ("Other pages.", -1)]


def test_a_long_page_is_not_slow():
    page = "<article>" + "<p>Some words, and more.</p><div class=ad><a>x</a></div>" * 3000 + "</article>"
    assert html_text.main_text(page, np.zeros(html_text.FEATURES)).count("Some words") == 3000


def test_pipeline_keeps_one_clean_copy(spark, tables, tmp_path):
    docs, labels = tables
    again = docs.where("doc_id < 50").withColumn("doc_id", F.col("doc_id") + 1000)
    # An invented credential that the pipeline has to take out.
    secret = spark.createDataFrame([(2000, "mo ri ke token=abcdefgh12345 su", "aa", "s", 31)], docs.schema)
    folder = str(tmp_path)
    docs.unionByName(again).unionByName(secret).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, folder)
        assert rows.columns == docs.columns
        if name == "toxicity":
            toxic = labels.where("toxic = 1").count()
            assert rows.join(labels.where("toxic = 1"), "doc_id").count() < 0.1 * toxic
            assert rows.join(labels.where("toxic = 0"), "doc_id").count() > 0.98 * labels.where("toxic = 0").count()
    kept = {r["doc_id"]: r for r in rows.collect()}
    assert not any(1000 <= i < 1050 for i in kept)
    assert kept[2000]["text"] == "mo ri ke <assign> su" and kept[2000]["n_chars"] == 20
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept)
