"""How the tokens of two vocabularies overlap, over a whole corpus.

Both vocabularies cut the same bytes, so their tokens are two sorted lists of end
offsets, and merging the lists yields every overlap of a token of A with one of B. A merge
can be cut anywhere: on the diagonal i + j = d a binary search finds how many of the first
d ends come from each list. The texts of a block are merged as one list in pieces of equal
work, however long or short each text is; a text that lies in several pieces gets
its sums from all of them.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autostar.llm.token_shards import PATTERN
from autostar.llm.words import blocks
from autostar.operators.keys import join_per_key
from autostar.sources.storage import new_work_path

WORK = 1 << 20  # ends merged in one piece
_REMEMBERED = 200_000  # words whose ids a task keeps at hand


class Vocabulary(NamedTuple):
    encode: Callable[[list[str]], list[np.ndarray]]  # ids of texts that begin with a space
    tokens: np.ndarray  # the bytes that each id stands for
    sizes: np.ndarray  # and their number


def _vocabulary(encode, tokens: list[bytes]) -> Vocabulary:
    table = np.empty(len(tokens), object)
    table[:] = tokens
    return Vocabulary(encode, table, np.array([len(t) for t in tokens], np.int64))


def byte_level(model: bytes) -> Vocabulary:
    """A byte-level vocabulary in the JSON format of ``tokenizers``; special tokens in a text are plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    # Printable Latin-1 characters stand for their own byte, those from 256 on for the other bytes in turn.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    byte = {chr(c): b for c, b in [*zip(own, own), *zip(range(256, 512), other)]}
    ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if set(token) <= byte.keys()}
    tokens = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in ranks.items():
        tokens[i] = token
    # The same merges, several times as fast; but its pattern fails on very long white space.
    fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    long_gap = re.compile(r"\s{10000}").search

    def encode(texts: list[str]) -> list[np.ndarray]:
        ids = (tokenizer.encode(t, add_special_tokens=False).ids if long_gap(t) else fast.encode_ordinary(t) for t in texts)
        return [np.array(x, np.int64) for x in ids]

    return _vocabulary(encode, tokens)


def sentence_pieces(model: bytes) -> Vocabulary:
    """A sentencepiece model that puts a space before each text and joins nothing across the start of a word.

    So a text can be encoded word by word, and each word of a corpus is looked up where it comes again.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(len(pieces))]
    if any(re.search("[^▁]▁", name) for name in names):
        raise ValueError("the model has pieces that go on into the next word")
    tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    cut = re.compile(" +[^ ]*").findall
    alone = {" ": np.array([pieces.piece_to_id("▁")], np.int32).tobytes()}  # the model gives nothing for it
    known = dict(alone)

    def encode(texts: list[str]) -> list[np.ndarray]:
        words = [cut(t) for t in texts]
        if len(known) > _REMEMBERED:
            known.clear()
            known.update(alone)
        new = list(set().union(*words).difference(known))
        known.update(zip(new, (np.array(x, np.int32).tobytes() for x in pieces.encode([w[1:] for w in new], num_threads=1))))
        return [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32).astype(np.int64) for w in words]

    return _vocabulary(encode, tokens)


def cuts(a: np.ndarray, b: np.ndarray, work: int) -> list[tuple[int, int]]:
    """Where to cut the merge of two sorted lists of ends into pieces of ``work`` ends: (ends of a, ends of b) before each cut.

    An end that both lists hold is never parted; so a piece can be one end larger.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = np.zeros(len(diagonal), bool)
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, diagonal - low
    parted = (i > 0) & (j < len(b))
    parted[parted] = a[i[parted] - 1] == b[j[parted]]
    return list(zip(i.tolist(), (j + parted).tolist()))


def merge(a: np.ndarray, b: np.ndarray, start: tuple[int, int], stop: tuple[int, int]):
    """All overlaps that end in one piece: the tokens of ``a`` and of ``b``, and which ends of each list the other has too."""
    (i0, j0), (i1, j1) = start, stop
    ends_a, ends_b = a[i0:i1], b[j0:j1]
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    shared_a, shared_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    inside = over_a < len(ends_b)
    shared_a[inside] = ends_b[over_a[inside]] == ends_a[inside]
    inside = over_b < len(ends_a)
    shared_b[inside] = ends_a[over_b[inside]] == ends_b[inside]
    own = ~shared_b  # a shared end closes one overlap, not two
    token_a = np.r_[np.arange(i0, i1), i0 + over_b[own]]
    token_b = np.r_[j0 + over_a, np.arange(j0, j1)[own]]
    return token_a, token_b, shared_a, shared_b


class Block(NamedTuple):
    a: np.ndarray  # ids of all texts
    b: np.ndarray
    in_a: np.ndarray  # text i has the ids in_a[i]:in_a[i + 1] of a
    in_b: np.ndarray


def tokenise(texts: list[str | None], first: Vocabulary, second: Vocabulary) -> Block:
    """Ids of all texts, each with a space before it; none where tokens do not give back exactly these bytes."""
    spaced = [" " + t if t else "" for t in texts]
    ids = [v.encode(spaced) for v in (first, second)]
    whole = "".join(spaced).encode()
    if any(b"".join(v.tokens[np.concatenate(x)].tolist()) != whole for v, x in zip((first, second), ids) if x):
        for i, t in enumerate(spaced):
            if any(b"".join(v.tokens[x[i]].tolist()) != t.encode() for v, x in zip((first, second), ids)):
                ids[0][i] = ids[1][i] = np.zeros(0, np.int64)
    nothing = [np.zeros(0, np.int64)]
    return Block(*(np.concatenate(x + nothing) for x in ids), *(np.cumsum([0, *map(len, x)]) for x in ids))


def _digests(block: Block, shared_a: np.ndarray, shared_b: np.ndarray, written: np.ndarray, n_a: int) -> list[str]:
    """SHA-256 of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
    group_a, group_b = np.cumsum(shared_a) - shared_a, np.cumsum(shared_b) - shared_b
    first_a, first_b = np.r_[0, np.flatnonzero(shared_a) + 1], np.r_[0, np.flatnonzero(shared_b) + 1]
    text = np.empty(len(block.a) + len(block.b), np.int64)
    text[np.arange(len(block.a)) + first_b[group_a]] = 2 * block.a + shared_a
    text[np.arange(len(block.b)) + first_a[group_b + 1]] = 2 * (n_a + block.b) + shared_b
    bounds, parts = block.in_a + block.in_b, written[text].tolist()
    return [hashlib.sha256(b"".join(parts[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(bounds[:-1], bounds[1:])]


_TEXTS = "array<struct<row:bigint,doc_id:bigint,n_links:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,groups_sha256:string>>"
_PIECES = f"piece bigint, links binary, pairs array<bigint>, times array<bigint>, texts {_TEXTS}"
_TEXT_FIELDS = ("row", "doc_id", "n_links", "n_a", "n_b", "n_groups", "groups_sha256")
_PIECES_ARROW = pa.schema([
    ("piece", pa.int64()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
    ("texts", pa.list_(pa.struct([(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in _TEXT_FIELDS]))),
])
_SUMS = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
_MODELS: dict[str, tuple[Vocabulary, Vocabulary]] = {}  # what earlier tasks of the job have loaded in this process


def _pieces(documents: DataFrame, models: tuple[bytes, bytes], work: int) -> DataFrame:
    """All texts tokenised and merged, one row per piece.

    ``links`` numbers, for every overlap in turn, the pair of ids in ``pairs``; a pair is
    a * size of B + b. ``times`` counts the pairs. ``texts`` says how many links each text has in the piece;
    what is known of a text as a whole stands in its first piece.
    """
    shared, job = documents.sparkSession.sparkContext.broadcast(models), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if job not in _MODELS:
            _MODELS.clear()
            _MODELS[job] = byte_level(shared.value[0]), sentence_pieces(shared.value[1])
        first, second = _MODELS[job]
        n_a, n_b = len(first.tokens), len(second.tokens)
        written = np.empty(2 * (n_a + n_b), object)
        written[:] = [b"%d%c" % (i, c) for n, ends in ((n_a, b",|"), (n_b, b",;")) for i in range(n) for c in ends]
        piece = row = TaskContext.get().partitionId() << 40
        for batch in blocks(batches, "text", 2 << 20):
            block = tokenise(batch.column("text").to_pylist(), first, second)
            ends_a, ends_b = np.cumsum(first.sizes[block.a]), np.cumsum(second.sizes[block.b])
            at = cuts(ends_a, ends_b, work)
            merged = [merge(ends_a, ends_b, *x) for x in zip(at[:-1], at[1:])] or [merge(ends_a, ends_b, (0, 0), (0, 0))]
            shared_a, shared_b = (np.concatenate([m[k] for m in merged]) for k in (2, 3))
            digests = _digests(block, shared_a, shared_b, written, n_a)
            groups = np.diff(np.r_[0, np.cumsum(shared_a)][block.in_a])
            whole = list(zip(np.diff(block.in_a).tolist(), np.diff(block.in_b).tolist(), groups.tolist(), digests))
            ids, told = batch.column("doc_id").to_pylist(), np.zeros(len(whole), bool)
            for k, (token_a, token_b, _, _) in enumerate(merged):
                text = np.searchsorted(block.in_a, token_a, side="right") - 1
                order = np.argsort(text, kind="stable")
                pairs, links, times = np.unique((block.a[token_a] * n_b + block.b[token_b])[order], return_inverse=True, return_counts=True)
                links_of = np.bincount(text, minlength=len(whole))
                here = links_of > 0
                if k == 0:
                    here |= np.diff(block.in_a) == 0
                texts = []
                for i in np.flatnonzero(here).tolist():
                    a, b, g, digest = (0, 0, 0, None) if told[i] else whole[i]
                    texts.append({"row": row + i, "doc_id": ids[i], "n_links": int(links_of[i]), "n_a": a, "n_b": b, "n_groups": g, "groups_sha256": digest})
                told |= here
                packed = pa.compress(links.astype("<u4").tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({"piece": [piece], "links": [packed], "pairs": [pairs], "times": [times], "texts": [texts]}, schema=_PIECES_ARROW)
                piece += 1
            row += len(whole)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, _PIECES)


def _sum_up(pieces: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums of each text of a piece, given the corpus-wide count of each of its pairs."""
    out: dict[str, list] = {part.split()[0]: [] for part in _SUMS.split(", ")}
    known = counts.column("pair").to_numpy()
    order = np.argsort(known)
    count, best = (counts.column(c).to_numpy()[order].astype(np.int64) for c in ("count", "best"))
    for row in pieces.select(["links", "texts"]).to_pylist():
        texts = row["texts"]
        sizes = np.array([t["n_links"] for t in texts], np.int64)
        links = np.frombuffer(pa.decompress(row["links"], decompressed_size=4 * int(sizes.sum()), codec="zstd", asbytes=True), "<u4") if sizes.sum() else np.zeros(0, np.uint32)
        bounds = np.r_[0, np.cumsum(sizes)]
        for name, value in (("count_sum", count), ("n_best", best)):
            total = np.r_[0, np.cumsum(value[links])] if len(links) else np.zeros(1, np.int64)
            out[name] += np.diff(total[bounds]).tolist()
        for name in _TEXT_FIELDS:
            out[name] += [t[name] for t in texts]
    kinds = [(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in out]
    return pa.table(out, schema=pa.schema(kinds))


def align_tokens(documents: DataFrame, first: str | None = None, second: str | None = None, work: int = WORK) -> DataFrame:
    """How the tokens of two vocabularies overlap in ``documents`` (doc_id, text).

    ``first`` is a byte-level vocabulary in the JSON format of tokenizers, ``second`` a sentencepiece model; by
    default byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR. Returns for every row:

    - ``n_a``, ``n_b``: its tokens in each vocabulary
    - ``n_groups``: parts between offsets where tokens of both end
    - ``n_links``: pairs of tokens that share a byte
    - ``n_best``: links whose pair of ids is, over all documents, the most frequent with this id of the second
    - ``count_sum``: over its links, how many links of all documents join the same pair of ids
    - ``groups_sha256``: digest of its groups of ids; empty without tokens

    A null or empty text has no tokens, nor does one that a vocabulary cannot give back byte for byte. Repeated rows are
    counted each time; other columns are ignored; an empty table gives an empty one.
    """
    spark = documents.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    models = []
    for path in (first or os.path.join(folder, "byte_bpe_50k.json"), second or os.path.join(folder, "piece_bpe_32k.model")):
        with open(path, "rb") as file:
            models.append(file.read())
    stored = new_work_path(spark, "aligned-tokens")
    _pieces(documents, tuple(models), work).write.parquet(stored)
    pieces = spark.read.schema(_PIECES).parquet(stored)

    n_b = len(sentence_pieces(models[1]).tokens)
    seen = pieces.select("piece", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("piece", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    # A window holds the pairs of one id of the second vocabulary, at most as many as the first has ids.
    partners = Window.partitionBy(F.col("pair") % n_b)
    counts = seen.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("best", (F.col("count") == F.max("count").over(partners)).cast("int"))
    known = join_per_key(seen.select(F.col("piece").alias("of_piece"), "pair"), counts, "pair")
    sums = pieces.select("piece", "links", "texts").groupBy("piece").cogroup(known.groupBy("of_piece")).applyInArrow(_sum_up, _SUMS)
    totals = [F.sum(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return sums.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *totals, F.max("groups_sha256").alias("groups_sha256")).drop("row")
