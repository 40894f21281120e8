"""Exact round trip of texts through token shards."""

from __future__ import annotations

import os

import numpy as np

from autostar.llm.token_shards import PATTERN, near_slots, read_ranks, read_token_shards, slots, write_token_shards

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_slots_are_a_permutation():
    for count in (1, 2, 3, 17, 1000):
        assert sorted(slots(np.arange(count), count, 5)) == list(range(count))
    assert list(slots(np.arange(1000), 1000, 5)) != list(slots(np.arange(1000), 1000, 6))


def test_round_trip_and_resumed_reading(spark, tmp_path):
    import tiktoken

    texts = ["Hello  world, it's\n\n  42 ", None, "", "été 漢字 🙂  x" * 300, " ", "a" * 5000, "The cat. " * 50]
    rows = [(i, t, -1) for i, t in enumerate(texts * 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(3)
    path = str(tmp_path / "shards")
    write_token_shards(documents, path, RANKS, length=64, stride=16)
    found = read_token_shards(spark, path, stride=16).orderBy("slot").collect()
    assert [r.slot for r in found] == list(range(len(found)))
    assert all(r.shard == r.slot // 16 and len(r.tokens) == 128 for r in found)

    encoding = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    pieces = {}
    for r in found:
        ids, at = np.frombuffer(r.tokens, "<u2").tolist(), 0
        for s in r.segments:
            pieces.setdefault(s.doc_id, []).append((s.doc_start, ids[at : at + s.n_tokens]))
            at += s.n_tokens
        assert at == r.n_tokens and set(ids[at:]) <= {50256}
    for i, text, _ in rows:
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == [*encoding.encode_ordinary(text or ""), 50256]
    rest = read_token_shards(spark, path, start=40, stride=16).orderBy("slot").collect()
    assert [r.slot for r in rest] == list(range(40, len(found)))


def test_order_of_sorted_files_is_kept(spark, tmp_path):
    documents = spark.range(4000).selectExpr("id as doc_id", "repeat(concat(id, ' '), 1 + id % 7) as text").orderBy("doc_id")
    documents.repartitionByRange(13, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "sorted"))
    write_token_shards(spark.read.parquet(str(tmp_path / "sorted")), str(tmp_path / "shards"), RANKS, length=32, stride=16, keep_order=True)
    rows = read_token_shards(spark, str(tmp_path / "shards"), stride=16).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    first = [min(s.doc_id for s in r.segments) for r in rows]
    shards = [first[i : i + 16] for i in range(0, len(first), 16)]
    assert all(max(a) <= min(b) for a, b in zip(shards, shards[1:]))
    assert any(s != sorted(s) for s in shards)
    assert sorted({s.doc_id for r in rows for s in r.segments}) == list(range(4000))


def test_near_slots_stay_in_their_stretch():
    found = near_slots(np.arange(100), 100, 3, 16)
    assert sorted(found) == list(range(100)) and all(a // 16 == b // 16 for a, b in enumerate(found))


def test_very_long_runs(spark, tmp_path):
    texts = [c * 2_000_000 for c in (" ", "\n", "a")]
    write_token_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "long"), RANKS)
    rows = read_token_shards(spark, str(tmp_path / "long"))
    assert {s.doc_id for r in rows.select("segments").collect() for s in r.segments} == {0, 1, 2}


def test_no_documents(spark, tmp_path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    write_token_shards(documents, str(tmp_path / "none"), RANKS)
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0
