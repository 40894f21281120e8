"""Removal of documents that contain passages of a benchmark.

Every task sorts the suffixes of the documents it reads, a few megabytes of text
at a time, into a suffix array and looks all passages of the benchmark up in it
by binary search. Documents are read once and never shuffled. The benchmark
travels to the tasks in blocks of bounded size; one that needs several blocks
costs one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.llm.rows import numbered, stored_rows, without_rows
from autostar.llm.words import ALPHANUMERIC, blocks, runs, split_words

MATCH = "struct<item_id:string,doc_start:bigint,item_start:bigint,n_words:bigint>"


class Passages(NamedTuple):
    """The passages of a block of benchmark items: each item's runs of ``window`` words."""

    words: np.ndarray  # words of all items, one after the other
    start: np.ndarray  # where each different passage first stands in ``words``
    length: np.ndarray  # its number of words
    posting: np.ndarray  # item rows with passage k are item[posting[k]:posting[k + 1]]
    item: np.ndarray
    item_start: np.ndarray  # where the passage begins in that item
    ids: np.ndarray  # item ids as text, by item row


def passages(ids: list, texts: list, window: int) -> Passages:
    """An item shorter than ``window`` is one passage; an item without words has none."""
    found = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    sizes = np.diff(found.bounds)
    keys, starts, lengths, rows = [], [], [], []
    for length in np.unique(np.minimum(sizes, window)):
        if length:
            at = np.arange(len(found.hash) - length + 1)
            row = found.row[at]
            inside = (row == found.row[at + length - 1]) & (np.minimum(sizes[row], window) == length)
            keys.append(runs(found.hash, int(length))[inside])
            starts.append(at[inside])
            lengths.append(np.full(len(starts[-1]), length))
            rows.append(row[inside])
    if not keys:
        nothing = np.zeros(0, np.int64)
        return Passages(found.hash, nothing, nothing, np.zeros(1, np.int64), nothing, nothing, np.array(ids, str))
    key, start, length, row = map(np.concatenate, (keys, starts, lengths, rows))
    order = np.lexsort((start, row, key))
    key, start, length, row = key[order], start[order], length[order], row[order]
    once = np.ones(len(key), bool)  # a passage that an item repeats counts where it first stands
    once[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    key, start, length, row = key[once], start[once], length[once], row[once]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    return Passages(
        found.hash, start[first], length[first], np.r_[first, len(key)], row, start - found.bounds[row], np.array(ids, str)
    )


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` in the order of the (at least) ``depth`` words that begin there."""
    n, length = len(words), 1
    order = np.argsort(words)
    fresh = np.r_[False, words[order][1:] != words[order][:-1]]
    while length < depth:
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        if rank[order[-1]] == n - 1:
            break
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        fresh = np.r_[False, key[order][1:] != key[order][:-1]]
        length *= 2
    return order


def bound(words: np.ndarray, order: np.ndarray, query: Passages, pick: np.ndarray, after: bool) -> np.ndarray:
    """For each picked passage, how many suffixes sort before it (``after``: or begin with it)."""
    if not len(pick):
        return pick
    size = int(query.length[pick].max())
    offset = np.arange(size)
    used = offset < query.length[pick][:, None]
    wanted = query.words[np.minimum(query.start[pick][:, None] + offset, len(query.words) - 1)]
    low, high = np.zeros(len(pick), np.int64), np.full(len(pick), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        there = words[order[middle][:, None] + offset]
        differs = (there != wanted[open_]) & used[open_]
        column = differs.argmax(axis=1)
        line = np.arange(len(open_))
        less = np.where(differs[line, column], there[line, column] < wanted[open_][line, column], after)
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (size[0] numbers), first[1], ..."""
    return np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())


def _search(text: pa.Array, query: Passages) -> tuple[np.ndarray, list, list]:
    """Per row: its number of words, hit stretches and longest match with each item."""
    found = split_words(text, ALPHANUMERIC)
    sizes = np.diff(found.bounds)
    spans: list = [[] for _ in sizes]
    matches: list = [[] for _ in sizes]
    if not len(found.hash) or not len(query.start):
        return sizes, spans, matches
    depth = int(query.length.max())
    # A zero after each row's words keeps a match from running into the next row.
    words = np.zeros(len(found.hash) + len(sizes) + depth, np.uint64)
    place = np.arange(len(found.hash)) + found.row
    words[place] = found.hash
    begin = found.bounds[:-1] + np.arange(len(sizes))
    order = suffix_array(words[: len(words) - depth], depth)
    every = np.arange(len(query.start))
    low = bound(words, order, query, every, False)
    # Only a passage that stands at its place in the order occurs at all.
    at = order[np.minimum(low, len(order) - 1)]
    hit = every[(words[at] == query.words[query.start]) & (low < len(order))]
    count = bound(words, order, query, hit, True) - low[hit]
    hit, count = hit[count > 0], count[count > 0]
    if not len(hit):
        return sizes, spans, matches
    where = order[_ranges(low[hit], count)]
    passage = np.repeat(hit, count)
    row = np.searchsorted(begin, where, side="right") - 1

    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, where, 1)
    np.add.at(cover, where + query.length[passage], -1)
    edge = np.flatnonzero(np.diff(np.r_[0, (np.cumsum(cover) > 0).astype(np.int8)]))
    for a, b in edge.reshape(-1, 2).tolist():
        r = int(np.searchsorted(begin, a, side="right")) - 1
        spans[r].append({"start": a - int(begin[r]), "n_words": b - a})

    # Passages that follow each other both in an item and in a row form one longer match.
    many = np.diff(query.posting)[passage]
    entry = _ranges(query.posting[passage], many)
    item, item_at, where, row = query.item[entry], query.item_start[entry], np.repeat(where, many), np.repeat(row, many)
    length = np.repeat(query.length[passage], many)
    by = np.lexsort((where, where - item_at, item, row))
    item, item_at, where, row, length = item[by], item_at[by], where[by], row[by], length[by]
    new = np.r_[True, (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(where) != 1) | (np.diff(item_at) != 1)]
    first = np.flatnonzero(new)
    total = length[first] + np.diff(np.r_[first, len(new)]) - 1
    best = np.lexsort((where[first], -total, item[first], row[first]))
    f = first[best]
    top = np.r_[True, (np.diff(row[f]) != 0) | (np.diff(item[f]) != 0)]
    for r, i, a, b, n in zip(row[f][top], item[f][top], where[f][top], item_at[f][top], total[best][top]):
        matches[r].append(
            {"item_id": str(query.ids[i]), "doc_start": int(a - begin[r]), "item_start": int(b), "n_words": int(n)}
        )
    return sizes, spans, matches


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 16 << 20
) -> DataFrame:
    """Where ``documents`` (doc_id, text) repeat ``benchmark`` (item_id, text) word for word.

    Words are runs of ASCII letters, digits and characters outside ASCII, with A-Z
    lowered. A document matches an item where it repeats ``window`` consecutive words
    of it, or the whole item if that is shorter. Returns a row per document:

    - ``doc_id``, ``n_words``
    - ``spans``: array of (start, n_words), the stretches of words inside matches
    - ``matches``: array of (item_id as text, doc_start, item_start, n_words), the
      longest match with each item, the first of equally long ones

    Null and empty texts have no words and no matches; items with a null id are left
    out; rows of the benchmark that share an id count as one item; an empty benchmark matches
    nothing. Every row counts as a document of its own, with a repeated or missing ``doc_id`` too. Other columns are
    ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    if n_blocks > 1:  # what the blocks find in a row is put together by its number
        rows = numbered(documents.select("doc_id", "text"), "numbered-texts")
        found = _search_blocks(rows.select(F.col("row").alias("doc_id"), "document.text"), items, window, n_blocks)
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.flatten(F.collect_list("matches")).alias("matches"),
        )
        found = found.withColumnRenamed("doc_id", "row").join(rows.select("row", "document.doc_id"), "row")
        found = found.select("doc_id", "n_words", "spans", "matches")
    else:
        found = _search_blocks(documents.select("doc_id", "text"), items, window, 1)
    # Stretches from several blocks may overlap; count every word once.
    merged = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("hit")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["n_words"]).alias("end"),
            (a["hit"] + F.greatest(F.lit(0), s["start"] + s["n_words"] - F.greatest(a["end"], s["start"]))).alias("hit"),
        ),
        lambda a: a["hit"],
    )
    return found.withColumn("n_hit", merged)


def _search_blocks(docs: DataFrame, items: DataFrame, window: int, n_blocks: int) -> DataFrame:
    """The matches of every row of ``docs`` with each block of the items, one row per block."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, spans array<struct<start:bigint,n_words:bigint>>, matches array<{MATCH}>"
    found = None
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).orderBy("item_id", "text").collect()
        query = docs.sparkSession.sparkContext.broadcast(passages([r[0] for r in rows], [r[1] for r in rows], window))

        def search(batches: Iterator[pa.RecordBatch], query=query) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, "text"):
                n_words, spans, matches = _search(batch.column("text"), query.value)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(n_words, pa.int64()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))),
                        pa.array(matches, pa.list_(pa.struct([("item_id", pa.string()), ("doc_start", pa.int64()), ("item_start", pa.int64()), ("n_words", pa.int64())]))),
                    ],
                    ["doc_id", "n_words", "spans", "matches"],
                )

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def contaminated(min_share: float = 0.05):
    """Condition on the result of :func:`benchmark_matches`: that share of the words repeats the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share) * F.col("n_words"))


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05, stored: bool = False) -> DataFrame:
    """``documents`` without those of which at least ``min_share`` of the words repeats the
    benchmark; the columns stay as they are. Each row is judged by its own text. To tell rows apart,
    ``documents`` are copied first, unless they are ``stored``: a table just as ``spark.read.parquet`` opened it."""
    rows = stored_rows(documents) if stored else numbered(documents, "numbered-documents")
    found = benchmark_matches(rows.select(F.col("row").alias("doc_id"), "document.text"), benchmark, window)
    bad = found.where(contaminated(min_share)).select(F.col("doc_id").alias("row"))
    return without_rows(rows, bad, "repeats-benchmark").select("document.*")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how much of it repeats the benchmark and a digest of the items it repeats.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a match), ``n_items``, ``items_sha256``
    (of the matched item ids, sorted as text and joined by commas), ``contaminated`` (a twentieth
    of the words or more are hit) and ``matches``.
    """
    ids = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return benchmark_matches(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "matches",
    )
