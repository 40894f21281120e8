"""Token alignment against a plain comparison of byte ranges; all texts are invented."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from autostar.llm.token_alignment import align_tokens, cuts, merge


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def spans(tokens):
    end, out = 0, []
    for i, size in tokens:
        out.append((i, end, end + size))
        end += size
    return out


def expected(texts, tokenizers):
    a, b = tokenizers
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printable)}
    rows, pairs = [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        of_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in (a.encode(" " + text, add_special_tokens=False).ids if text else [])]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in (b.encode(text) if text else [])]
        if any(b"".join(t for _, t in x) != whole for x in (of_a, of_b)):
            of_a = of_b = []
        of_a, of_b = (spans([(i, len(t)) for i, t in x]) for x in (of_a, of_b))
        links, first = [], 0
        for i, s, e in of_a:
            while first < len(of_b) and of_b[first][2] <= s:
                first += 1
            links += [(i, j) for j, s2, e2 in of_b[first : first + e - s + 1] if s2 < e and s < e2]
        common = sorted({e for *_, e in of_a} & {e for *_, e in of_b})
        groups, start = [], 0
        at_a, at_b = iter(of_a), iter(of_b)
        for end in common:
            part = []
            for it in (at_a, at_b):
                ids = []
                for i, _, e in it:
                    ids.append(str(i))
                    if e == end:
                        break
                part.append(",".join(ids))
            groups.append("|".join(part))
        rows.append((len(of_a), len(of_b), len(common), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
        pairs.update(links)
    best = {}
    for (_, j), n in pairs.items():
        best[j] = max(best.get(j, 0), n)
    return [(n_a, n_b, g, len(x), sum(pairs[p] == best[p[1]] for p in x), sum(pairs[p] for p in x), digest) for n_a, n_b, g, x, digest in rows]


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.mark.parametrize("work", [1 << 20, 37])
def test_equals_byte_ranges(spark, tokenizers, work):
    r = random.Random(7)
    words = ["the", "naïve", "tokeniser's", "Überraschung", "漢字", "🙂🙃", "don't", "x" * 60, "42,000", "\n", "\t", "", "e.g.", "ﬁ"]
    texts = [" ".join(r.choice(words) for _ in range(r.choice([1, 5, 80, 900]))) for _ in range(60)]
    texts += [None, "", " ", "  ", "a ", "\n\n", "<|endoftext|> </s> <s>", "a▁b", "a\0b", "same", "same", " " * 30_000 + "end", "y" * 50_000]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece int, links string").repartition(5)
    rows = align_tokens(documents, work=work).collect()
    assert {r.doc_id: tuple(r[c] for c in COLUMNS) for r in rows} == dict(enumerate(expected(texts, tokenizers)))
    assert len(rows) == len(texts)


def test_missing_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "one text"), (None, "one text"), (3, None)], "doc_id long, text string")
    rows = align_tokens(documents).collect()
    assert sorted((r.doc_id is None, r.n_a > 0) for r in rows) == [(False, False), (True, True), (True, True)]
    assert align_tokens(documents.limit(0)).count() == 0


def test_pieces_cover_the_merge():
    r = np.random.default_rng(1)
    for _ in range(50):
        end = int(r.integers(1, 400))
        a, b = (np.unique(np.r_[r.integers(1, end + 1, r.integers(0, 200)), end]) for _ in range(2))
        at = cuts(a, b, 16)
        assert at[0] == (0, 0) and at[-1] == (len(a), len(b))
        assert all(0 <= i1 + j1 - i0 - j0 <= 17 for (i0, j0), (i1, j1) in zip(at[:-1], at[1:]))
        found = [p for x in zip(at[:-1], at[1:]) for p in zip(*merge(a, b, *x)[:2])]
        ranges = lambda ends: list(zip(np.r_[0, ends[:-1]], ends))
        assert sorted(found) == [(i, j) for i, (s, e) in enumerate(ranges(a)) for j, (s2, e2) in enumerate(ranges(b)) if s < e2 and s2 < e]
