"""Near-duplicate components against a comparison of all pairs of small invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from autostar.llm.minhash import deduplicate, least_overlap, near_duplicate_groups, near_duplicates, neighbours_needed, parity_bits, values_used


def shingles(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def expected(docs, size, percent):
    sets = {i: shingles(t, size) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.fixture(scope="module")
def docs():
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    text = lambda n: [r.choice(vocabulary) for _ in range(n)]
    passage, out = text(60), []
    for _ in range(12):
        base = text(r.choice([1, 2, 3, 6, 8, 20, 90, 300]))
        for _ in range(8):
            words = list(base)
            for _ in range(r.randint(0, max(1, len(words) // 25))):
                words[r.randrange(len(words))] = r.choice(vocabulary)
            out.append(" ".join(words))
    out += [" ".join(text(40) + passage + text(10)) for _ in range(100)]  # many share a passage, none is alike
    chain = text(400)
    for step in range(12):  # neighbours are alike, the ends are not
        chain[step * 12 : step * 12 + 12] = text(12)
        out.append(" ".join(chain))
    family = text(300)
    for k in range(150):  # all somewhat alike, those with few changes similar enough
        words = list(family)
        for _ in range(k % 15 * 2):
            words[r.randrange(len(words))] = r.choice(vocabulary)
        out.append(" ".join(words))
    out += [out[40]] * 30 + [None, "", " \n", "Only", "only", "only  "]
    r.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_components_match_all_pairs(spark, docs, size, percent):
    documents = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, component int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents, size, percent).collect()}
    assert got == expected(docs, size, percent)


def test_removal_and_empty_tables(spark):
    rows = [(2, "a b c d e f g", "x"), (1, "A b c d  e f g", "y"), (3, None, "z"), (4, None, None), (5, "other", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, sketch string")
    kept = deduplicate(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert sorted(r.doc_id for r in deduplicate(documents.union(documents)).collect()) == [1, 3, 4, 5]
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def test_rows_with_one_id_are_judged_by_their_texts(spark):
    rows = [(7, "a b c d e f g", 1), (7, "quite another text", 2), (None, "a b c d e f g", 3), (8, "A b c d e f g", 4)]
    kept = deduplicate(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert sorted(r.row for r in kept.collect()) == [1, 2]


def test_bounds():
    assert least_overlap(64, 0.85) in range(28, 40)
    assert neighbours_needed(0.15) in range(18, 30)
    assert values_used(64, 0, False, 0.85) == neighbours_needed(0.15)
    assert values_used(5, 0, True, 0.85) == 2  # no other set of that size is similar enough


def test_short_texts_with_one_word_more(spark):
    rows = []
    for i in range(200):
        words = [f"w{i}x{k}" for k in range(9)]
        rows += [(2 * i, " ".join(words[:8])), (2 * i + 1, " ".join(words))]  # four of five shingles shared
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_bitmaps_never_differ_in_more_than_the_sets():
    r = np.random.default_rng(5)
    values = r.integers(-(2**63), 2**63 - 1, 3000)
    for n, changed in ((0, 0), (1, 1), (200, 0), (200, 7), (2500, 400)):
        a, b = values[:n], values[changed : n + changed]
        bits = sum(int(x).bit_count() for x in (parity_bits(a) ^ parity_bits(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))
        assert bool(bits) == bool(changed)
