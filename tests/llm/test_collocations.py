"""Collocations against plain counting of invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from autostar.llm.collocations import collocations


def expected(docs, longest, least, top):
    f, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, k = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return out


@pytest.fixture(scope="module")
def docs():
    r = random.Random(4)
    words = ["New", "york", "city", "hall", "the", "of", "a", "Ä", "ä", "x y", "漢", "in"]
    weights = [9, 9, 6, 5, 20, 15, 12, 2, 2, 1, 1, 8]
    text = lambda: "".join(w + r.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in r.choices(words, weights, k=r.choice([1, 30, 200])))
    return [(text(), r.choice(["en", "en", "de", None, "und"])) for _ in range(200)] + [(None, "en"), ("", None), ("one two " * 30_000, "long"), ("the same line " * 9, "xx")] * 2


@pytest.mark.parametrize(("longest", "top"), [(3, 2000), (4, 25)])
def test_equals_plain_counting(spark, docs, longest, top):
    documents = spark.createDataFrame([(*d, 1, 2) for d in docs], "text string, lang string, n int, phrase int").repartition(4)
    got = [tuple(r) for r in collocations(documents, longest=longest, top=top).collect()]
    assert sorted(got) == sorted(expected(docs, longest, 10, top))


def test_products_beyond_64_bits(spark):
    a = 5_000_000_000
    score = spark.sql(f"select cast({a} as decimal(19,0)) * cast({a} as decimal(19,0)) * 1000000 div (cast({a + 1} as decimal(19,0)) * cast({a} as decimal(19,0))) as s")
    assert score.first().s == 1000000 * a * a // ((a + 1) * a)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
