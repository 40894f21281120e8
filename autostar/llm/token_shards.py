"""Token ids of a corpus as fixed-length sequences, shuffled once and stored in training order.

Documents are tokenised, joined by an end token and cut into sequences of equal
length. A keyed permutation gives every sequence its slot in the training order, so
the order needs no sort and can be worked out again from the key. Where the documents already have an order
worth keeping, sequences are numbered along it and change places only with near ones. Slots are
stored in shards of equal size: a reader that stopped at some slot opens the shard
slot // stride and goes on from there.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autostar.llm.words import mix
from autostar.sources.storage import delete_path, new_work_path

#: How text is cut before byte pairs are merged, for vocabularies in the .tiktoken rank format.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 2048
STRIDE = 8192
_AT_ONCE = 50_000  # longer runs of letters or white space are encoded in parts, as the encoder fails on very long ones
_REMEMBERED = 500_000  # pieces of text whose ids a task keeps at hand
_ORIGIN = pa.struct([("file", pa.string()), ("at", pa.int64())])
_SEGMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("doc_start", pa.int64()), ("n_tokens", pa.int64())]))


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


class _Pieces(dict):
    """Token ids, as bytes, of the pieces that the pattern cuts; each is encoded once."""

    def __init__(self, ranks: dict[bytes, int], kind: str):
        import regex
        import tiktoken

        self.kind, self.cut = kind, regex.compile(PATTERN).findall
        self.encode = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        parts = (piece[i : i + _AT_ONCE] for i in range(0, len(piece), _AT_ONCE))
        ids = np.array([i for part in parts for i in self.encode(part)], self.kind).tobytes()
        if len(self) >= _REMEMBERED:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.cut(text)))


_LAST: dict[str, _Pieces] = {}


def pieces_of(name: str, ranks: dict[bytes, int], kind: str) -> _Pieces:
    """The pieces that earlier tasks of the same job have encoded in this process."""
    if name not in _LAST:
        _LAST.clear()
        _LAST[name] = _Pieces(ranks, kind)
    return _LAST[name]


def slots(index: np.ndarray, count: int, key: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0 .. count - 1 that depends on ``key``, applied to ``index``.

    A Feistel network permutes the smallest range 0 .. 4^h - 1 that holds all numbers; results
    beyond ``count`` are sent through again until they fall inside.
    """
    half = max(1, ((count - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in range(rounds):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + k + 1) % (1 << 64))
            left, right = right, left ^ (mix(mix(right) ^ salt) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def near_slots(index: np.ndarray, count: int, key: int, stretch: int | None) -> np.ndarray:
    """Like :func:`slots`, but each number stays in its stretch of ``stretch`` numbers (None: one for all)."""
    if stretch is None or stretch >= count:
        return slots(index, count, key)
    out = np.empty(len(index), np.int64)
    for first in np.unique(index // stretch) * stretch:
        own = (index >= first) & (index < first + stretch)
        out[own] = first + slots(index[own] - first, int(min(stretch, count - first)), key + int(first))
    return out


def pack(documents: DataFrame, ranks: dict[bytes, int], length: int) -> DataFrame:
    """Sequences of ``length`` ids: ``part``, ``place`` in the part, ``tokens``, ``n_tokens``, ``segments``.

    With the columns ``file`` and ``at`` in ``documents``, a part ends where another file begins or rows are left out, and
    ``origin`` says where it began. Otherwise each task makes one part.
    """
    end = max(ranks.values()) + 1
    kind = "<u2" if end < 1 << 16 else "<u4"
    width = np.dtype(kind).itemsize
    shared, job = documents.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, stop = pieces_of(job, shared.value, kind), np.array([end], kind).tobytes()
        part, place = TaskContext.get().partitionId() << 20, 0
        origin, before = None, None
        rows: list = []
        open_, segments = bytearray(), []

        def batch_of(rows: list) -> pa.RecordBatch:
            tokens, sizes, parts = zip(*rows)
            at = range(place - len(rows), place)
            columns = [pa.array([part] * len(rows), pa.int64()), pa.array([origin] * len(rows), _ORIGIN), pa.array(at, pa.int64()), pa.array(tokens, pa.binary()), pa.array(sizes, pa.int32()), pa.array(parts, _SEGMENTS)]
            return pa.RecordBatch.from_arrays(columns, ["part", "origin", "place", "tokens", "n_tokens", "segments"])

        def fill_up() -> None:
            nonlocal open_, segments, place
            n = len(open_) // width
            rows.append((bytes(open_) + stop * (length - n), n, segments))
            open_, segments, place = bytearray(), [], place + 1

        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text, file, at = (batch.column(k)[i].as_py() for k in range(4))
                if before is None or file != before[0] or file and at != before[1] + 1:
                    if open_:
                        fill_up()
                    if rows:
                        yield batch_of(rows)
                        rows = []
                    part, place, origin = part + (before is not None), 0, {"file": file or "", "at": at or 0}
                before = file, at
                ids, at = memoryview(pieces.ids(text or "") + stop), 0
                while at < len(ids):
                    some = ids[at : at + length * width - len(open_)]
                    open_ += some
                    segments.append({"doc_id": doc_id, "doc_start": at // width, "n_tokens": len(some) // width})
                    at += len(some)
                    if len(open_) == length * width:
                        rows.append((bytes(open_), length, segments))
                        open_, segments, place = bytearray(), [], place + 1
                if len(rows) >= 1000:
                    yield batch_of(rows)
                    rows = []
        if open_:
            fill_up()
        if rows:
            yield batch_of(rows)

    schema = "part bigint, origin struct<file:string,at:bigint>, place bigint, tokens binary, n_tokens int, segments array<struct<doc_id:bigint,doc_start:bigint,n_tokens:bigint>>"
    order = ["file", "at"] if "at" in documents.columns else [F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("at")]
    return documents.select(F.col("doc_id").cast("bigint"), "text", *order).mapInArrow(run, schema)


def write_token_shards(documents: DataFrame, path: str, vocabulary: str | None = None, length: int = LENGTH, stride: int = STRIDE, key: int = 1, keep_order: bool = False) -> None:
    """Store ``documents`` (doc_id, text) as token sequences in training order below ``path``.

    ``vocabulary`` is a byte-pair rank file in .tiktoken format, by default byte_bpe_50k.tiktoken in the
    folder TOKENIZER_DIR. Ids are little-endian, two bytes each where the vocabulary allows it; the id after
    the last is the end token, which closes every document and fills up the last sequence of each
    part. Folder shard=k holds the slots k * stride up to the next shard, sorted, one row each:

    - ``slot``, ``tokens`` (``length`` ids), ``n_tokens`` (without the filling)
    - ``segments``: array of (doc_id, doc_start, n_tokens), what the sequence holds in turn

    Null and empty texts are just an end token; repeated rows are stored as often as they come; no documents
    give no shards. Other columns are ignored.

    ``keep_order`` is for documents read from Parquet files that were written sorted: sequences then follow the files and
    their rows, and only those within ``stride`` slots are shuffled.
    """
    spark = documents.sparkSession
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    work = new_work_path(spark, "token-sequences")
    texts = documents.select("doc_id", "text")
    if keep_order:  # Spark reads files in any order, but knows each row's place
        texts = documents.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    pack(texts, ranks, length).write.option("compression", "zstd").parquet(work)
    packed = spark.read.parquet(work)

    offsets, count = [], 0  # one row per task or piece of a file that gave sequences
    for _, part, n in sorted((tuple(r.origin), r.part, r.n) for r in packed.groupBy("part", "origin").agg(F.count("part").alias("n")).collect()):
        offsets.append((part, count))
        count += n

    @F.pandas_udf("bigint")
    def slot(index):
        return type(index)(near_slots(index.to_numpy(), count, key, stride if keep_order else None))

    starts = F.broadcast(spark.createDataFrame(offsets, "part bigint, start bigint"))
    placed = packed.join(starts, "part").withColumn("slot", slot(F.col("start") + F.col("place")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / stride).cast("int"))
    # Each partition takes the range of slots of one shard.
    shards = placed.repartitionById(max(1, -(-count // stride)), "shard").sortWithinPartitions("slot")
    shards.select("slot", "tokens", "n_tokens", "segments", "shard").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    delete_path(spark, work)


def read_token_shards(spark: SparkSession, path: str, start: int = 0, stride: int = STRIDE) -> DataFrame:
    """The stored sequences from slot ``start`` on; earlier shards are not opened."""
    schema = "slot bigint, tokens binary, n_tokens int, segments array<struct<doc_id:bigint,doc_start:bigint,n_tokens:bigint>>, shard int"
    rows = spark.read.schema(schema).parquet(path)
    return rows.where((F.col("shard") >= start // stride) & (F.col("slot") >= start))


def token_shards(documents: DataFrame, keep_order: bool = False) -> DataFrame:
    """Store ``documents`` as token shards in a new folder of the work area and return all their sequences."""
    path = new_work_path(documents.sparkSession, "token-shards")
    write_token_shards(documents, path, keep_order=keep_order)
    return read_token_shards(documents.sparkSession, path)
