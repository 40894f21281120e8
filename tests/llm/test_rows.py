"""Rows of stored tables are told apart without copying or shuffling whole documents."""

from __future__ import annotations

import pytest

from autostar.llm import decontaminate, language, minhash
from autostar.llm.rows import stored_rows, without_rows


@pytest.fixture
def stored(spark, tmp_path):
    words = "the cat of my aunt sat on a mat and ate what was left of the fish from last night".split()
    texts = [" ".join(words[i % 7 :] + [f"w{i // 2}"] * 9) for i in range(80)] + [None, "", "12 34"]
    # Ids repeat, and some rows come twice.
    rows = [(i % 60, text, "en", "a") for i, text in enumerate(texts)] + [(1, texts[1], "en", "a")] * 2
    path = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5).write.parquet(path)
    return spark.read.parquet(path)


def test_every_row_has_a_lasting_number(stored):
    first = {r.row: r.document for r in stored_rows(stored).collect()}
    assert len(first) == stored.count()
    assert {r.row: r.document for r in stored_rows(stored).collect()} == first


def test_few_rows_are_dropped_without_a_shuffle(stored):
    rows = stored_rows(stored)
    some = [r.row for r in rows.where("document.doc_id < 5").collect()]
    kept = without_rows(rows, rows.where("document.doc_id < 5").repartition(3), "dropped")
    assert kept.count() == rows.count() - len(some)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("stage", ["language", "minhash", "decontaminate"])
def test_stored_documents_are_not_copied(spark, stored, monkeypatch, stage):
    benchmark = spark.createDataFrame([("i", "sat on a mat and ate what was left of the fish from last")], "item_id string, text string")
    run = {
        "language": language.keep_known_languages,
        "minhash": minhash.deduplicate,
        "decontaminate": lambda docs, **how: decontaminate.decontaminate(docs, benchmark, **how),
    }[stage]
    want = sorted((r.doc_id, r.text or "") for r in run(stored).collect())
    monkeypatch.setattr(f"autostar.llm.{stage}.numbered", None)
    kept = run(stored, stored=True)
    assert kept.columns == stored.columns
    found = sorted((r.doc_id, r.text or "") for r in kept.collect())
    assert len(found) == len(want) < stored.count()
    if stage != "minhash":  # of rows that share an id, any may stay
        assert found == want
