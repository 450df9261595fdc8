"""Token counts against the tokenizer library."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import queries, token_counts

#: Made-up texts with odd characters, endings, special tokens, and words of any length.
ODD = [
    None, "", " ", "\n\n", "a", "the  cat\tsat", "ΑΣ ας İ ß", "漢字 🙂 é", "\x1c\x85　x  y ", "=" * 700, "don't 12,5 %%% ",
    "a<|endoftext|>b <|startoftext|><|endoftext|>", "'s's 'rest 'lla x='s ''s 'v 'll", "'", "it'", "you're we've'd'd", "1234 ½ Ⅷ",
    "é e<|endoftext|>́", "abc" * 70_000, "漢字仮名" * 5_000, "the cat " * 50_000,
]


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(queries.vocabulary("word_bpe_49k.json"))


def test_counts_equal_the_library(spark, library):
    draw = random.Random(7)
    texts = ODD + ["".join(draw.choices("abcthein grs'ABC éñ1.,=", k=draw.randint(0, 900))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "x", 7) for i, text in enumerate(texts)], "doc_id bigint, text string, count string, n_tokens int").repartition(4)
    counted = docs.select("doc_id", "count", token_counts.token_count(F.col("text"), queries.vocabulary("word_bpe_49k.json")).alias("found")).collect()
    expected = [len(e.ids) for e in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert [row["found"] for row in sorted(counted)] == expected


def test_empty_table_has_no_counts(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert docs.select(token_counts.token_count(F.col("text"), queries.vocabulary("word_bpe_49k.json"))).collect() == []


def test_forgetting_states_changes_no_count(library, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    with open(queries.vocabulary("word_bpe_49k.json")) as file:
        count, draw = token_counts.Transducer(json.load(file)), random.Random(3)
    for _ in range(5):
        texts = ["".join(draw.choices("aetions gh", k=400)) for _ in range(20)]
        assert count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
        assert len(count.states) > 50
