"""Exact duplicates through an extendible hash index on shared files.

The index has one entry for each different text. Its directory sends the leading bits of a
text's hash to a bucket: where a bucket would hold more entries than it may, one more bit
splits it, and the directory doubles whenever its longest address grows. Entries are
stored in the order of their buckets, each task owning a range of them. A later delivery is
added without reading the earlier texts again. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.operators.keys import join_per_key
from autostar.sources.storage import new_work_path

CAPACITY = 10_000  # entries of a bucket
DEPTH = 16  # bits of the longest address, so a directory has 65,536 cells at most


def _normalised(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` with A-Z in lower case (null: empty) and its ``hash``."""
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", text.alias("text")).withColumn("hash", F.xxhash64("text"))


def directory(entries: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The bucket of each cell in use: ``cell`` (the first DEPTH bits of a hash), ``depth`` (bits of the address), ``bucket``.

    Splitting full buckets bit by bit ends at the shortest address that holds at most ``capacity`` entries, so that
    one is chosen right away. ``bucket`` is the first cell of the address. At DEPTH bits a bucket may hold more.
    """
    cells = entries.groupBy(F.shiftrightunsigned("hash", 64 - DEPTH).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    bits = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    levels = cells.select("cell", "n", bits).withColumn("address", F.expr(f"shiftright(cell, {DEPTH} - depth)"))
    held = levels.groupBy("depth", "address").agg(F.sum("n").alias("held"))
    fitting = levels.join(held, ["depth", "address"]).where((F.col("held") <= capacity) | (F.col("depth") == DEPTH))
    chosen = fitting.groupBy("cell").agg(F.min(F.struct("depth", "address")).alias("x"))
    return chosen.select("cell", "x.depth", F.expr(f"shiftleft(x.address, {DEPTH} - x.depth)").alias("bucket"))


def write_index(documents: DataFrame, path: str, earlier: str | None = None, capacity: int = CAPACITY) -> None:
    """Index the texts of ``documents`` (doc_id, text) below ``path``, on top of the index at ``earlier`` if given.

    ``path/entries`` has one row per different text, ordered by bucket: ``bucket``, ``hash``, ``text_sha256``, ``keep_id``
    (the largest doc_id) and ``group_size``; ``path/directory`` is as in :func:`directory`. Texts
    whose hashes collide are told apart by comparing their bytes.
    """
    spark = documents.sparkSession
    # Copies are combined before the shuffle, so the most frequent text is no more work than others.
    groups = _normalised(documents).groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = groups.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    if earlier:
        both = entries.unionByName(spark.read.parquet(f"{earlier}/entries").drop("bucket"))
        entries = both.groupBy("hash", "text_sha256").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    unsorted = new_work_path(spark, "exact-entries")
    entries.write.parquet(unsorted)
    entries = spark.read.parquet(unsorted)
    directory(entries, capacity).write.parquet(f"{path}/directory")
    cells = F.broadcast(spark.read.parquet(f"{path}/directory").select("cell", "bucket"))  # 2^DEPTH rows at most
    placed = entries.join(cells, F.shiftrightunsigned("hash", 64 - DEPTH) == F.col("cell"), "inner")
    ordered = placed.select("bucket", *entries.columns).repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash")
    ordered.write.parquet(f"{path}/entries")


def look_up(documents: DataFrame, path: str) -> DataFrame:
    """The index entry of each row of ``documents``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest doc_id stays. Rows whose text the index lacks are left out.
    """
    entries = documents.sparkSession.read.parquet(f"{path}/entries").select("text_sha256", "keep_id", "group_size")
    rows = _normalised(documents).select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return join_per_key(rows, entries, "text_sha256").select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Index ``documents`` in a new folder of the work area and return every row with its group of equal texts.

    Texts are equal when they are so after lower-casing A-Z; a null text counts as empty. A row without a doc_id
    stays only if no equal text has one; rows that share text and doc_id stay together. Other columns are
    ignored; an empty table gives an empty one. See :func:`look_up` for the columns.
    """
    path = new_work_path(documents.sparkSession, "exact-index")
    write_index(documents, path)
    return look_up(documents, path)
