"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its k smallest.
Inverted lists of neighbouring sketch values bring together documents that may be
alike, the sketch of their union estimates how alike they are, and the exact
Jaccard similarity of the full shingle sets decides.

No step emits all pairs of a group. Documents with equal shingle sets are
represented by one. Each list first compares its members with its most typical one
only; members that are then in one component need no further comparison, and
the remaining pairs are compared across components, by a bitmap of each set first. Values found in very many
sketches (of a passage that many documents share) come last in every sketch, so
that lists form around what tells documents apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.llm.rows import numbered, stored_rows, without_rows
from autostar.llm.words import NOT_SPACE, SMALL_BLOCK, blocks, mix, runs, split_words
from autostar.operators.graph import connected_components
from autostar.operators.keys import join_per_key
from autostar.sources.storage import delete_path, new_work_path

#: Chance with which a pair right at the threshold may be overlooked by a sketch.
MISS = 1e-8

#: Members of longer lists are brought together by finer keys, made from all their shingles.
LONG_LIST = 64

#: Bits of the bitmap that bounds from below by how many shingles two sets differ.
BITS = 512


def least_overlap(k: int, similarity: float) -> int:
    """Sketch values of a union that two sets share, but for a chance of MISS, if they are that similar."""
    tail, c = 0.0, 0
    while c < k:
        tail += math.comb(k, c) * similarity**c * (1 - similarity) ** (k - c)
        if tail > MISS:
            break
        c += 1
    return c


def neighbours_needed(differ: float) -> int:
    """So many values hold, but for a chance of MISS, two that follow each other and are shared,
    if a share ``differ`` of all values is not."""
    if differ >= 0.9:
        return 1 << 30
    other, shared, n = 1.0, 0.0, 0  # chances that no two neighbours were shared so far, by the last value
    while other + shared > MISS:
        other, shared, n = (other + shared) * differ, other * (1 - differ), n + 1
    return n


@lru_cache(maxsize=None)
def values_used(rare: int, frequent: int, whole: bool, similarity: float) -> int:
    """How many values of a sketch, rare ones first, make neighbours that any similar set shares.

    What tells two similar sets apart may all lie in their rare values, so a sketch with few of
    them goes on into its frequent ones. Small sets are in their sketches ``whole``: then at most a
    known number of values differs, and each breaks up two pairs of neighbours.
    """
    size = rare + frequent
    if whole:
        percent = round(100 * similarity)  # whole numbers, as a bound rounded down would miss pairs
        return min(size, 2 * ((100 - percent) * size // percent) + 2)
    for part, before in ((rare, 0), (frequent, rare)):
        needed = neighbours_needed((1 - similarity) * size / part) if part else size + 1
        if needed <= part:
            return before + needed
    return size


def shingle_sets(text: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as sorted 64-bit numbers; fewer words than ``size`` make one shingle."""
    found = split_words(text, NOT_SPACE)
    bounds = found.bounds.tolist()
    for a, b in zip(bounds, bounds[1:]):
        yield np.unique(runs(found.hash[a:b], min(size, b - a)).view(np.int64)) if b > a else np.zeros(0, np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle flips the bit at its place.

    The bitmaps of two sets never differ in more bits than the sets differ in shingles.
    """
    odd = np.bincount(shingles & (BITS - 1), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.r_[0, np.cumsum([len(v) for v in values])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.zeros(0, np.int64)])))


def sketches(documents: DataFrame, size: int, k: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, two checksums of the shingle set, its bitmap and its ``k`` smallest values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", SMALL_BLOCK):
            n, total, parity, bits, low = [], [], [], [], []
            for s in shingle_sets(batch.column("text"), size):
                n.append(len(s))
                total.append(np.sum(s, dtype=np.int64))
                parity.append(np.bitwise_xor.reduce(mix(s.view(np.uint64))).view(np.int64) if len(s) else np.int64(0))
                bits.append(parity_bits(s))
                low.append(s[:k])
            numbers = [pa.array(x, pa.int64()) for x in (n, total, parity)]
            columns = [batch.column("doc_id"), *numbers, _lists(bits), _lists(low)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "total", "parity", "bits", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles bigint, total bigint, parity bigint, bits array<bigint>, sketch array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def frequent_values(sets: DataFrame) -> np.ndarray:
    """Sketch values that very many sets hold: at most 2^17 of them, whatever the number of sets."""
    values = sets.select(F.explode("sketch").alias("value"))
    total = sets.agg(F.sum(F.size("sketch"))).first()[0] or 0
    often = values.groupBy("value").count().where(F.col("count") > max(64, total >> 17)).select("value")
    return np.sort(np.array([r[0] for r in often.collect()], np.int64))


def list_keys(sets: DataFrame, frequent: np.ndarray, k: int, similarity: float) -> DataFrame:
    """(key, doc_id, rare) for neighbouring values of each sketch, frequent values last; ``rare`` counts the others."""
    often = sets.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("sketch")
            at, flat = column.offsets.to_numpy(), column.values.to_numpy()
            hot = np.zeros(len(flat), bool)
            if len(often.value):
                hot = often.value[np.minimum(np.searchsorted(often.value, flat), len(often.value) - 1)] == flat
            keys, rare = [], []
            for a, b, n in zip(at.tolist(), at[1:].tolist(), batch.column("n_shingles").to_pylist()):
                s, h = flat[a:b], hot[a:b]
                often_n = int(np.count_nonzero(h))
                s = np.r_[s[~h], s[h]] if often_n else s
                s = s[: values_used(len(s) - often_n, often_n, n <= similarity * k, similarity)]
                rare.append(b - a - often_n)
                keys.append(runs(s.view(np.uint64), min(2, len(s))).view(np.int64) if len(s) else s)
            rows = np.repeat(np.arange(len(keys)), [len(x) for x in keys])
            columns = [pa.array(np.concatenate([*keys, flat[:0]])), batch.column("doc_id").take(pa.array(rows)), pa.array(np.array(rare, np.int32)[rows])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "rare"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    return sets.select("doc_id", "n_shingles", "sketch").mapInArrow(run, f"key bigint, doc_id {kind}, rare int")


def sets_of(documents: DataFrame, ids: DataFrame, size: int, bits: int = 25) -> DataFrame:
    """Full shingle sets of the documents in ``ids`` (and a few others): ``doc_id``, ``shingles``.

    A bitmap of fixed size keeps most other documents from being shuffled. When very many
    ids fill it, more sets than needed are made and the join that follows drops them.
    """
    place = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << bits) - 1))
    words = ids.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, int(xxhash64(doc_id) & 63))").alias("bit"))
    table = np.zeros(1 << (bits - 6), np.int64)
    for word, value in words.groupBy("word").agg(F.bit_or("bit")).collect():
        table[word] = value
    filled = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy()
            wanted = (filled.value[at >> 6] >> (at & 63)) & 1 == 1
            for part in blocks(iter([batch.filter(pa.array(wanted))]), "text", SMALL_BLOCK):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(list(shingle_sets(part.column("text"), size)))], ["doc_id", "shingles"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", place.alias("place")).mapInArrow(run, f"doc_id {kind}, shingles array<bigint>")


def with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` (doc_id, shingles) without those that have too many shingles of their own to be similar to another."""
    rows = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("found")).where("found > 1")
    able = rows.join(shared, "key").groupBy("doc_id", "n").agg(F.count("*").alias("common"))
    return sets.join(able.where(F.col("common") * 100 >= F.col("n") * percent), "doc_id", "left_semi")


def band_keys(sets: DataFrame, similarity: float, bands: int = 60) -> DataFrame:
    """(key, doc_id) that brings together similar sets (doc_id, shingles), but hardly any that are only somewhat alike.

    A key joins the smallest values of a set in several orders, made by multiplying its hashes. The more
    orders, the fewer chance meetings; as many as ``bands`` keys allow without overlooking pairs more often than MISS.
    """
    orders = max(1, int(math.log(-math.log(MISS) / bands) / math.log(similarity)))
    factors = mix(np.arange(bands * orders, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("shingles")
            at, flat = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
            for i, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
                step = orders * max(1, (1 << 18) // (orders * (b - a)))
                lowest = [(flat[a:b] * factors[k : k + step, None]).min(axis=1) for k in range(0, len(factors), step)]
                key = np.arange(bands, dtype=np.uint64)
                for part in np.concatenate(lowest).reshape(bands, orders).T:
                    key = mix(key ^ part)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array([i] * bands))], ["key", "doc_id"])

    kind = sets.schema["doc_id"].dataType.simpleString()
    return sets.mapInArrow(run, f"key bigint, doc_id {kind}")


def across_components(lists: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) that share a key of ``lists`` (key, doc_id), but no component of ``found``.

    The join itself leaves out pairs whose bitmaps show that they differ in too many shingles.
    """
    member = lists.join(sets.select("doc_id", "n_shingles", "bits"), "doc_id")
    member = member.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    a, b = member.alias("a"), member.alias("b")
    differ = sum(F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(BITS // 64))
    near = differ * (100 + percent) <= (F.col("a.n_shingles") + F.col("b.n_shingles")) * (100 - percent)
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & near)
    return pairs.select(F.least("a.doc_id", "b.doc_id").alias("x"), F.greatest("a.doc_id", "b.doc_id").alias("y")).distinct()


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (x, y) with the columns of both documents, prefixed x_ and y_."""
    for side in ("x", "y"):
        named = table.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns))
        pairs = pairs.join(named, side)
    return pairs


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, k: int = 64) -> DataFrame:
    """Components of documents whose shingle sets are alike.

    ``documents`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Words are runs
    of anything but ASCII white space, A-Z lowered; a shingle is ``size`` words, and a text with
    fewer is one shingle. Two documents are linked when the Jaccard similarity of their shingle sets is
    at least ``percent`` / 100. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to, the document itself included. Null texts and texts without words have no
    shingles and no links. An empty table gives an empty result.
    """
    spark, similarity, work = documents.sparkSession, percent / 100, []

    def stored(df: DataFrame, label: str) -> DataFrame:
        work.append(new_work_path(spark, label))
        df.write.parquet(work[-1])
        return spark.read.parquet(work[-1])

    least = least_overlap(k, similarity)

    def alike(pairs: DataFrame, label: str) -> DataFrame:
        """The pairs that are similar enough: by their sketches first, then by their full sets."""
        both = _with_both(pairs, sets, "n_shingles", "sketch")
        union = F.slice(F.array_sort(F.array_union("x_sketch", "y_sketch")), 1, k)
        shared = F.size(F.array_intersect(F.array_intersect("x_sketch", "y_sketch"), union))
        sizes = F.least("x_n_shingles", "y_n_shingles") * 100 >= percent * F.greatest("x_n_shingles", "y_n_shingles")
        likely = stored(both.where(sizes & (shared * k >= least * F.size(union))).select("x", "y"), f"{label}-likely")
        ids = likely.select(F.col("x").alias("doc_id")).union(likely.select("y")).distinct()
        full = _with_both(likely, sets_of(documents, ids, size), "shingles")
        inter = F.size(F.array_intersect("x_shingles", "y_shingles"))
        union = F.size("x_shingles") + F.size("y_shingles") - inter
        return stored(full.where(100 * inter >= percent * union).select(F.col("x").alias("u"), F.col("y").alias("v")), label)

    every = stored(sketches(documents, size, k), "sketches")
    same = ["n_shingles", "total", "parity"]
    groups = every.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    groups = stored(groups.where("n > 1").drop("n"), "equal-sets")
    copies = stored(every.join(groups, same).where("doc_id != first").select(F.col("doc_id").alias("u"), F.col("first").alias("v")), "copies")
    sets = every.where("n_shingles > 0").join(copies.select(F.col("u").alias("doc_id")), "doc_id", "left_anti")

    keys = stored(list_keys(sets, frequent_values(sets), k, similarity), "list-keys")
    # The member with fewest rare values is the most typical of a list.
    hubs = keys.groupBy("key").agg(F.min(F.struct("rare", "doc_id"))["doc_id"].alias("hub"), F.count("*").alias("members"))
    hubs = stored(hubs.where("members > 1"), "hubs")
    lists = stored(keys.join(hubs, "key").select("key", "doc_id", "hub", "members"), "lists")
    x, y = F.least("hub", "doc_id").alias("x"), F.greatest("hub", "doc_id").alias("y")
    tried = stored(lists.where("doc_id != hub").select(x, y).distinct(), "hub-pairs")
    links = copies.unionByName(alike(tried, "hub-links"))
    found = components(links)

    # What a list's hub did not join: compare across components only, in long lists by finer keys.
    member = lists.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = member.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    member = stored(member.join(mixed.select("key"), "key", "left_semi").select("key", "doc_id", "members"), "mixed-lists")
    crowd = member.where(F.col("members") > LONG_LIST).select("doc_id").distinct()
    crowd = stored(sets_of(documents, crowd, size).join(crowd, "doc_id", "left_semi"), "crowd")
    keys = stored(band_keys(with_partners(crowd, percent), similarity), "band-keys")
    banded = keys.join(keys.groupBy("key").count().where("count > 1"), "key", "left_semi")
    short = member.where(F.col("members") <= LONG_LIST).select("key", "doc_id")
    across = across_components(short.union(banded), sets, found, percent)
    more = alike(across.join(tried, ["x", "y"], "left_anti"), "cross-links")
    if not more.isEmpty():
        found = components(links.unionByName(more))

    result = every.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    path = new_work_path(spark, "near-duplicates")
    result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).write.parquet(path)
    for done in work:
        delete_path(spark, done)
    return spark.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) of the linked documents."""
    nodes = links.select(F.col("u").alias("node")).union(links.select("v"))
    return connected_components(nodes, links)


def deduplicate(documents: DataFrame, size: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """``documents`` with one of each component of near duplicates, the first one in the order of ``doc_id``.

    Every row counts as a document of its own, also with a repeated or missing ``doc_id`` (those without come last). Of
    rows with the same ``doc_id`` and text, one stays, even if the text has no words. To tell rows apart, ``documents`` are copied first, unless
    they are ``stored``: a table just as ``spark.read.parquet`` opened it.
    """
    rows = stored_rows(documents) if stored else numbered(documents, "numbered-documents")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), size, percent)
    linked = found.groupBy("component_id").count().where("count > 1").select("component_id")
    member = found.join(linked, "component_id").select(F.col("doc_id").alias("row"), "component_id")
    member = member.join(rows.select("row", "document.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("first")
    gone = join_per_key(member, member.groupBy("component_id").agg(first), "component_id").where("row != first").select("row")
    kept = without_rows(rows, gone, "near-copies").select("document.*")
    if documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Near duplicates by three-word shingles at a similarity of 0.85.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (the component's smallest id).
    """
    found = near_duplicates(documents, size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
