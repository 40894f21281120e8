"""Benchmark matches against a brute-force search on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from autostar.llm.decontaminate import benchmark_matches, benchmark_overlap, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=13):
    out = {}
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for item_id, item in items:
            q = words(item)
            n = min(window, len(q))
            grams = {tuple(q[i : i + n]) for i in range(len(q) - n + 1)} if n else set()
            for p in range(len(w) - n + 1 if n else 0):
                if tuple(w[p : p + n]) in grams:
                    hit.update(range(p, p + n))
                    ids.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out[doc_id] = (len(w), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(w))
    return out


@pytest.fixture(scope="module")
def tables():
    r = random.Random(5)
    vocabulary = ["an", "Of", "été", "x1", "to", "ß"]
    text = lambda n: " ".join(r.choice(vocabulary) + r.choice(["", ",", "!", "\n"]) for _ in range(n))
    items = [(i, text(r.choice([1, 2, 5, 13, 14, 30]) + 3)) for i in range(12)]
    items += [(100, "Ea ea EA " * 9), (101, None), (102, "..."), (103, items[5][1]), (103, "another text of the same id"), (10, "zz")]
    docs = [(i, text(r.randint(0, 60))) for i in range(40)]
    docs += [(100 + i, f"{text(20)} {items[i % 12][1]} {text(30 * i)}") for i in range(12)]
    docs += [(200, None), (201, ""), (202, " \n"), (203, "ea " * 3000), (204, items[5][1]), (205, "zz")]
    return docs, items


def test_matches_brute_force(spark, tables):
    docs, items = tables
    documents = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items)
    got = {r[0]: tuple(r[1:6]) for r in benchmark_overlap(documents, benchmark).collect()}
    assert got == want
    blocks = benchmark_matches(documents, benchmark, block_bytes=100).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, len({m.item_id for m in r.matches})) for r in blocks} == {k: v[:3] for k, v in want.items()}


def test_longest_match_and_place(spark):
    item = [f"w{i}" for i in range(40)]
    text = " ".join(["a", *item[5:30], "b", *item[0:14]])
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    row = benchmark_matches(documents, benchmark).first()
    assert [tuple(m) for m in row.matches] == [("7", 1, 5, 25)]
    assert [tuple(s) for s in row.spans] == [(1, 25), (27, 14)]


def test_removal_keeps_columns_and_clean_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage, "a"), (2, "clean text", None), (3, None, "c"), (4, passage + " other" * 1000, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontaminate(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert decontaminate(documents, benchmark.limit(0)).count() == 4
    assert decontaminate(documents.limit(0), benchmark).count() == 0


def test_blocks_and_ids_change_nothing(spark):
    passages = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(3)]
    rows = [(1, passages[0]), (1, "clean text"), (None, passages[1]), (None, "also clean"), (2, f"{passages[0]} {passages[2]}")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    by_blocks = [sorted((str(r.doc_id), r.n_words, r.n_hit, len(r.matches)) for r in benchmark_matches(documents, benchmark, block_bytes=size).collect()) for size in (1 << 20, 50)]
    assert by_blocks[0] == by_blocks[1] == [("1", 2, 0, 0), ("1", 20, 20, 1), ("2", 40, 40, 2), ("None", 2, 0, 0), ("None", 20, 20, 1)]
    assert sorted(r.text for r in decontaminate(documents, benchmark).collect()) == ["also clean", "clean text"]
