"""Held-out accuracy of the quality and language models, and their odd cases."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from autostar.llm import language, words
from autostar.llm.language import document_languages, identify, keep_known_languages, train
from autostar.llm.quality import quality_scores


def read(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{name}.parquet"))


def test_quality_on_held_out_documents(spark):
    documents, labels = read(spark, "documents"), read(spark, "labels")
    found = quality_scores(documents, labels)
    assert found.count() == documents.count()
    rows = found.where("held_out").join(labels.where("quality is not null"), "doc_id").collect()
    bad = [r for r in rows if r.quality == 0]
    assert len(bad) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)
    assert sum(r.predicted == 0 for r in bad) >= 0.9 * len(bad)


def test_quality_without_labels_or_text(spark):
    documents = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "x !! x", 1.0), (3, "x", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (3, None)], "doc_id long, quality int")
    assert sorted(r.score for r in quality_scores(documents, labels).collect()) == [0.5] * 4
    assert quality_scores(documents.limit(0), labels).count() == 0


def test_languages_of_held_out_documents(spark):
    documents = read(spark, "documents")
    found = document_languages(documents)
    assert found.count() == documents.count()
    rows = found.where("held_out").join(documents.where("lang is not null and n_chars > 20"), "doc_id").collect()
    assert len(rows) > 1000
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [("en", "the quick brown fox jumps over the lazy dog and then the other thing happened with that"),
            ("de", "der schnelle braune Fuchs springt über den faulen Hund und dann geschah das andere mit der"),
            ("ru", "быстрая коричневая лиса прыгает через ленивую собаку и потом случилось другое")]
    table = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(rows * 3)] + [(99, "abc", None)], "doc_id long, text string, lang string")
    return train(table)


def test_spans_of_mixed_texts(spark, model):
    parts = ["the brown dog jumps over the other thing, ", "dann springt der braune Hund über den Fuchs. ", "потом лиса прыгает 1 2 3"]
    documents = spark.createDataFrame([(1, "".join(parts))], "doc_id long, text string")
    row = identify(documents, model).first()
    text = "".join(parts).encode()
    assert [(s.lang, text[s.start : s.end].decode()) for s in row.spans] == [
        ("en", parts[0][:-2]), ("de", parts[1][:-2]), ("ru", parts[2][:-6])
    ]


def test_texts_without_letters(spark, model):
    texts = [None, "", "12 — 3 … !", "Собака", "漢字", "a", "den " * 30000]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in identify(documents, model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 3, 6)] == ["und", "und", "und", "ru", "de"]
    assert all(rows[i].lang_pred in model.languages for i in (4, 5))
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows[6].spans) == 1
    kept = keep_known_languages(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in document_languages(unlabelled).collect()} == {"und"}
    assert sorted(r.doc_id for r in keep_known_languages(unlabelled).collect()) == [3, 4, 5, 6]
    assert document_languages(documents.limit(0)).count() == 0


def test_digits_and_signs_of_any_script_are_no_letters(spark, model):
    texts = {"١٢٣ ٤٥": "und", "१२ २०": "und", "× 5 ÷": "und", "\u0301": "und", "ｈｅｌｌｏ": "", "ﻣﺮﺣﺒﺎ": "", "𝐚𝐛": ""}
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify(documents, model).collect()}
    assert [found[i] == "und" for i in range(len(texts))] == [x == "und" for x in texts.values()]


def test_texts_in_no_single_language_go(spark):
    # Four made-up vocabularies of different letters, and a text that takes a quarter from each.
    words = {"aa": "abab baba abba", "ee": "efef fefe effe", "ii": "ijij jiji ijji", "oo": "opop popo oppo"}
    rows = [(i, f"{text} " * 20, lang) for i, (lang, text) in enumerate(list(words.items()) * 5)]
    rows += [(90, "".join(f"{text} " * 20 for text in words.values()), "aa"), (None, words["ee"] * 9, None), (90, words["oo"] * 9, None)]
    kept = keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted((r for r in rows if r != rows[20]), key=str)


def test_language_features_take_little_memory():
    # 8 MB of made-up texts in one batch
    texts = pa.array([" ".join(f"word{i * k}" for k in range(200)) for i in range(4000)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    tracemalloc.start()
    for block in words.blocks(iter([batch]), "text"):
        language.ngrams(language.find_words(block.column("text")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
