"""Exact duplicates against a dictionary of lower-cased texts; all texts are invented."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from autostar.llm.exact_dedup import DEPTH, directory, exact_duplicates, look_up, write_index


def expected(docs):
    groups, low = defaultdict(list), lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for i, t in docs:
        groups[low(t)].append(i)
    return {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def as_rows(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_equals_dictionary(spark):
    r = random.Random(2)
    texts = [r.choice(["Same", "same", "SAME ", "É", "é", "ß", "", None, "a\0", "a", "long " * 100_000]) for _ in range(500)]
    docs = list(enumerate(texts + [f"text {i}" for i in range(700)]))
    r.shuffle(docs)
    documents = spark.createDataFrame([(i, t, "x", 5) for i, t in docs], "doc_id long, text string, hash string, keep_id int")
    assert as_rows(exact_duplicates(documents)) == expected(docs)


def test_later_deliveries_join_the_index(spark, tmp_path):
    docs = [(i, f"Text {i % 40}") for i in range(100)]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    write_index(documents.where("doc_id < 60"), str(tmp_path / "one"))
    write_index(documents.where("doc_id >= 60"), str(tmp_path / "two"), earlier=str(tmp_path / "one"))
    assert as_rows(look_up(documents, str(tmp_path / "two"))) == expected(docs)
    assert look_up(documents, str(tmp_path / "one")).count() == 100


def test_full_buckets_are_split(spark):
    # Half of all entries begin with the same eight bits.
    hashes = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.xxhash64("id")).otherwise(F.shiftrightunsigned(F.xxhash64("id"), 8)).alias("hash"))
    cells = directory(hashes, capacity=100).collect()
    counts = {r.cell: r.n for r in hashes.groupBy(F.shiftrightunsigned("hash", 64 - DEPTH).alias("cell")).agg(F.count("hash").alias("n")).collect()}
    held, depth = defaultdict(int), {r.bucket: r.depth for r in cells}
    for r in cells:
        held[r.bucket] += counts[r.cell]
        assert r.cell >> (DEPTH - r.depth) == r.bucket >> (DEPTH - r.depth)
    assert max(held.values()) <= 100 and sum(held.values()) == 4000
    for bucket, bits in depth.items():  # no bucket was split without need
        above = DEPTH - bits + 1
        assert sum(n for cell, n in counts.items() if cell >> above == bucket >> above) > 100
    assert len(set(depth.values())) > 1


def test_missing_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "a"), (4, "A"), (None, "b"), (4, "a")], "doc_id long, text string")
    rows = sorted((r.doc_id is None, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(documents).collect())
    assert rows == [(False, 4, 3, True), (False, 4, 3, True), (True, 0, 1, True), (True, 4, 3, False)]
    assert exact_duplicates(documents.limit(0)).count() == 0
