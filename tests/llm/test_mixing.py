"""Shares, limits and training order of document mixes on small invented rows."""

from __future__ import annotations

import random
import re

import pytest

from autostar.llm.mixing import mix_documents, plan_mix, share_out, write_mix

SCHEMA = "doc_id long, text string, source string, size int, target string"


@pytest.fixture(scope="module")
def documents(spark):
    r = random.Random(1)
    rows = []
    for i in range(3000):
        source = r.choice(["a"] * 6 + ["b", "b", "é", None, "tiny"] if i % 40 else ["tiny"])
        rows.append((i, " ".join(["word"] * r.randint(0, 30)), source, 1, "x"))
    rows += [(5000, None, "a", 1, None), (5001, "", "b", 1, None), (5002, "  x\ty ", None, 1, None), (5003, None, "nothing", 1, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shares():
    assert share_out(100, [1, 1, 2], [1000, 1000, 1000]) == [25, 25, 50]
    assert share_out(100, [1, 1, 2], [1000, 10, 60]) == [30, 10, 60]
    assert share_out(100, [1, 0, 2], [10, 10, 10]) == [10, 0, 10]


def test_targets_are_met_and_repeats_limited(spark, documents):
    rows = plan_mix(documents).collect()
    assert len(rows) == documents.count()
    sources = {r.doc_id: r.source for r in documents.collect()}
    order = sorted({s for s in sources.values() if s is not None}) + [None]
    words = {s: sum(r.size for r in rows if sources[r.doc_id] == s) for s in order}
    goals = dict(zip(order, share_out(sum(words.values()), [1 + i % 3 for i in range(len(order))], [3 * words[s] for s in order])))
    for s in order:
        own = [r for r in rows if sources[r.doc_id] == s]
        assert {r.source_size for r in own} == {words[s]}
        assert own[0].target == pytest.approx(goals[s])
        assert abs(sum(r.taken for r in own) - goals[s]) <= 30
    assert all(r.taken <= 3 * r.size and r.taken == r.size * len(r.positions) for r in rows)
    assert next(r.size for r in rows if r.doc_id == 5002) == 3  # a no-break space is no white space here
    assert sorted(map(tuple, plan_mix(documents.repartition(7)).drop("positions").collect())) == sorted(map(tuple, (r[:5] for r in rows)))


def test_positions_follow_the_schedule(spark, documents):
    rising = {"a": [(0.0, 0.0), (0.5, 0.0), (1.0, 2.0)], "b": [(0.0, 1.0), (1.0, 1.0)]}
    plan = plan_mix(documents, rising, total_share=0.1)
    rows = plan.join(documents.select("doc_id", "source"), "doc_id").collect()
    a = sorted((p, r.size) for r in rows if r.source == "a" for p in r.positions)
    assert a and min(a)[0] >= 0.5
    late = sum(n for p, n in a if p >= 0.75) / sum(n for _, n in a)
    assert late == pytest.approx(0.75, abs=0.05)  # a weight that rises from 0: three quarters come in the second half
    assert not any(r.positions for r in rows if r.source not in ("a", "b"))


def test_training_order(spark, documents):
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    plan = {r.doc_id: len(r.positions) for r in plan_mix(documents).collect()}
    ids = [r.doc_id for r in mixed.collect()]
    assert len(ids) == sum(plan.values()) and all(ids.count(i) == plan[i] for i in list(plan)[:50])
    assert plan_mix(documents.limit(0)).count() == 0
    assert mix_documents(documents.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(i // 3 if i < 90 else None, f"{i} word", "a") for i in range(120)]
    mixed = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), total_share=2.0)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows * 2, key=str)


def test_columns_of_any_name_pass_through(spark):
    rows = [(i, f"{i} word", "a", i * 7, f"p{i}", "x") for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, row long, position string, document string")
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns and sorted(map(tuple, mixed.collect())) == rows


def test_stored_mix_holds_what_it_reports(spark, documents, tmp_path):
    path = str(tmp_path / "mix")
    rows = write_mix(documents, path).collect()
    stored = spark.read.parquet(path).selectExpr("position", "document.doc_id", "document.text", "input_file_name() as file").collect()
    words = {}
    for r in stored:
        words[r.doc_id] = words.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    assert len(rows) == documents.count()
    assert all(r.taken == words.get(r.doc_id, 0) == r.copies * r.size for r in rows)
    source_of = {r.doc_id: r.source for r in documents.collect()}
    for source in set(source_of.values()):
        own = [r for r in rows if source_of[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30  # the longest document
    files = {}
    for r in stored:
        files.setdefault(r.file.rsplit("/", 1)[1], []).append(r.position)
    order = [p for name in sorted(files) for p in files[name]]
    assert order == sorted(order)


def test_stored_mix_of_odd_rows(spark, tmp_path):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c", None), (2, None, "x"), (3, "", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = write_mix(documents, str(tmp_path / "odd"), total_share=1.0).collect()
    assert sorted((r.doc_id or 0, r.size) for r in found) == [(0, 1), (1, 2), (1, 2), (2, 0), (3, 0)]
    assert write_mix(documents.limit(0), str(tmp_path / "none")).count() == 0


def test_stored_documents_are_not_copied(spark, documents, tmp_path, monkeypatch):
    rows = documents.unionByName(documents.limit(50))  # some rows come twice
    rows.write.parquet(str(tmp_path / "documents"))
    table = spark.read.parquet(str(tmp_path / "documents"))
    want = sorted(map(tuple, write_mix(table, str(tmp_path / "copied")).collect()), key=str)
    monkeypatch.setattr("autostar.llm.mixing.numbered", None)
    assert sorted(map(tuple, write_mix(table, str(tmp_path / "mix"), stored=True).collect()), key=str) == want
    mixed = mix_documents(table, stored=True)
    assert mixed.columns == table.columns and mixed.count() == sum(r[-1] for r in want)
