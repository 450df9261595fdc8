"""Collisions, very long words and texts, names that clash, and empty tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkpulse.llm import exact_dedup, features, html_text, language, packing, queries, secrets, tokens
from linkpulse.llm.vectors import near_vectors
from linkpulse.llm.work import unused


def test_texts_that_share_a_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "content_hash", lambda text: F.unhex(F.md5(F.substring(text, 1, 1))))
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "a c"), (4, "a c"), (5, "a d"), (6, "x")], "doc_id bigint, text string")
    rows = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_groups(docs).collect()}
    assert rows == {1: (1, 2, True), 2: (1, 2, False), 3: (3, 2, True), 4: (3, 2, False), 5: (5, 1, True), 6: (6, 1, True)}


def test_only_texts_with_a_repeated_hash_are_compared(spark):
    rows = spark.range(20_000).select("id", F.unhex(F.md5(F.col("id").cast("string"))).alias("hash"))
    wanted = rows.where("id % 400 = 0")
    found = {r["id"] for r in exact_dedup.marked(rows, wanted.select("hash")).select("id").collect()}
    assert {r["id"] for r in wanted.collect()} <= found and len(found) <= 52


def test_all_of_a_very_long_word_counts():
    start = "ab" * (features.AT_ONCE // 2)
    texts = [start + end for end in ("c", "d", "", "cc" * features.AT_ONCE, "cc" * features.AT_ONCE + "x")]
    owners, hashes = features.words(pa.array([*texts, "few words " + texts[0] + " more"]), prefixes=(3,))
    assert len(set(hashes[:5].tolist())) == 5 and owners[:9].tolist() == [0, 1, 2, 3, 4, 5, 5, 5, 5]
    assert hashes[7] == hashes[0]


def test_marks_without_a_letter_are_no_language(spark):
    profiles = {"aa": [97, 98], "bb": [99]}
    texts = spark.createDataFrame([("́̀",), ("1 ́ 2",), ("",), (None,), ("é",)], "text string")
    found = [r[0]["lang"] for r in texts.select(language.language(F.col("text"), profiles)).collect()]
    assert found[:4] == [language.UNKNOWN] * 4 and found[4] != language.UNKNOWN


def test_distances_equal_a_plain_comparison_of_ranks():
    draw, texts = random.Random(5), []
    for _ in range(40):
        texts.append(" " + " ".join("".join(draw.choices("abc", k=draw.randint(1, 5))) for _ in range(draw.randint(1, 60))) + " ")

    def ranked(text: str) -> list[int]:
        data = text.encode()
        grams = [data[k : k + n] for n in range(1, language.LONGEST + 1) for k in range(len(data) - n + 1)]
        counts = Counter(int.from_bytes(g) for g in grams if g != b" " and b" " not in g[1:-1] and g != b"  ")
        return sorted(counts, key=lambda g: (-counts[g], g))[: language.RANKS]

    profiles = {"x": ranked(texts[0] + texts[1]), "y": ranked(texts[2]), "z": ranked(texts[3])[:4]}
    keys, counts = language.ngrams(pa.array([t.encode() for t in texts]), np.arange(len(texts)))
    got = language.distances(keys, counts, len(texts), profiles)
    for row, text in zip(got, texts):
        mine = ranked(text)
        for value, profile in zip(row, profiles.values()):
            off = [abs(profile.index(g) - k) if g in profile else language.RANKS for k, g in enumerate(mine)]
            assert value == pytest.approx(sum(off) / len(off) / language.RANKS)


def test_texts_without_spaces_are_not_remembered():
    with open(queries.vocabulary("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder, draw = tokens.byte_level(file.read()), random.Random(1)
    for _ in range(5):
        encoder(pa.array(["".join(map(chr, draw.choices(range(0x4E00, 0x9FA0), k=2000))).encode() for _ in range(20)]))
    assert max(map(len, encoder.known), default=0) <= tokens.MOST_BYTES


def test_packing_keeps_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, 30 + i % 40, f"g{i}", i % 2 == 0) for i in range(200)], "id bigint, length bigint, group string, done boolean")
    packed = packing.pack(rows, ["id"], 100, tokens_per_group=2000)
    assert packed.columns == ["id", "length", "group", "done", "sequence_id", "offset"]
    assert {(r["id"], r["group"], r["done"]) for r in packed.collect()} == {(i, f"g{i}", i % 2 == 0) for i in range(200)}


def test_stages_keep_columns_of_any_name(spark):
    # An invented credential that the stage has to take out.
    docs = spark.createDataFrame([(1, "a token=abcdefgh12345 b", 23, "mine", "too")], "doc_id bigint, text string, n_chars int, redacted string, toxicity string")
    row = corpus_pipeline.take_out_secrets(spark, docs, "").first()
    assert tuple(row) == (1, "a <assign> b", 12, "mine", "too")
    assert unused(docs, "toxicity") == "_toxicity"


#: Invented pages whose articles hold names that could mean other parts, and what stays of them.
ARTICLES = [
    ('<main><section id="search-algorithms"><h2>Search</h2><p>Binary search.</p></section></main>', "Search Binary search."),
    ('<article><div class="entry-header"><h1>Title</h1></div><div class="legal-history">Law.</div></article>', "Title Law."),
    ('<article><p>Some <span class="ad">Buy now.</span>text <span hidden>unseen </span>here.</p></article>', "Some text here."),
    ('<article><p>Text.</p><div class="related-posts">More.</div><div class="share">Tell all.</div><ul class="comment-list"><li>No!</ul></article>', "Text."),
    ("<article><p>" + "<b>" * 50 + "deep" + "</b>" * 50 + "<p>next</article>", "deep next"),
]


@pytest.mark.parametrize("page,text", ARTICLES)
def test_articles_keep_their_text(page, text):
    assert html_text.main_text(page, np.zeros(html_text.FEATURES)) == text


def test_empty_tables_give_empty_results(spark):
    docs, pages = spark.createDataFrame([], "doc_id bigint, text string, lang string"), spark.createDataFrame([], "html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert docs.select(tokens.byte_ids(F.col("text"), queries.vocabulary("byte_bpe_multi_50k.tiktoken"))).collect() == []
    assert docs.select(language.language(F.col("text"), language.learn(docs))).collect() == []
    assert docs.select(secrets.secrets(F.col("text"))["spans"]).collect() == []
    assert pages.select(html_text.extracted(F.col("html"), html_text.learn(pages))).collect() == []
    assert near_vectors(vectors).collect() == []
