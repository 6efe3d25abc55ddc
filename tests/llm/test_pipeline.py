"""Every stage of the corpus pipeline on null, empty, repeated and very short texts."""

from __future__ import annotations

import pytest

import corpus_pipeline
from convoflow.llm import near_duplicates, passages

# Made-up credential for the test.
SECRET = "the password = hunter2hunter2 is here"
ENGLISH = "the old house on the hill has a garden with many trees and a small lake behind it"
GERMAN = "das alte haus auf dem berg hat einen garten mit vielen bäumen und einen kleinen see dahinter"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, known string, score int, spans string, bucket string"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, lang, "web", len(t or ""), "k", 1, "s", "b") for k, t, lang in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    passage = " ".join(f"word{i}" for i in range(70))
    texts = [(1, f"{ENGLISH} {passage} end", "en"), (2, f"{passage} and another text follows here", "en"), (3, GERMAN, "de"), (4, None, None), (5, "", "en"), (6, SECRET, "en"), (6, SECRET, "en"), (6, f"other text, {SECRET}", "en"), (7, "hello there", "en")]
    return documents(spark, texts)


def test_texts_of_two_words(spark):
    one = documents(spark, [(1, "hello there", "en")])
    assert [tuple(r) for r in near_duplicates.near_duplicates(one).collect()] == [(1, 1)]
    assert passages.repeated_passages(one).collect() == []


def test_characters_beyond_the_basic_plane_differ(spark):
    texts = [(1, "😀 😀 😁 😂 🤣 😃", "en"), (2, "🚗 🚕 🚙 🚌 🚎 🏎", "en"), (3, "𠀀𠀁𠀂", None), (4, "𠀃𠀄𠀅", None), (5, "𠀀𠀁𠀂", None)]
    assert sorted(tuple(r) for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 3)]


def test_stages_on_odd_rows(spark, odd):
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: stages[name](spark, odd, "") for name in list(stages)[:-1]}
    for frame in kept.values():
        assert frame.columns == odd.columns
    ids = {name: sorted(r["doc_id"] for r in frame.collect()) for name, frame in kept.items()}
    assert ids["language"] == [1, 2, 3, 6, 6, 6, 7]
    assert ids["near duplicates"] == ids["secrets"] == sorted(r["doc_id"] for r in odd.collect())
    assert ids["repeated passages"] == [1, 2, 3, 6, 6, 6, 7]
    cut = {r["doc_id"]: r for r in kept["repeated passages"].collect()}
    assert cut[2]["text"].split() == "and another text follows here".split() and cut[2]["n_chars"] == len(cut[2]["text"])
    clean = sorted(r["text"] for r in kept["secrets"].where("doc_id = 6").collect())
    assert clean == ["other text, the [secret] is here", "the [secret] is here", "the [secret] is here"]


def test_stages_on_an_empty_table(spark, odd):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), "").count() == 0, name


def test_whole_run_packs_every_kept_document(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    documents = spark.read.parquet(f"{small}/documents.parquet")
    packed = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert packed <= {r["doc_id"] for r in documents.select("doc_id").collect()} and len(packed) > documents.count() / 2
