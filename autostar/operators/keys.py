"""Surrogate keys and one-row-per-grain selection, both without single-task steps.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition runs in one task in
Spark. ``assign_sequential_keys`` gives the same gap-free 1..N numbering from a
distributed range sort: the sorted rows are written once to the shared
checkpoint folder with their (partition, position) id, the per-partition row
counts (one number per partition) give each partition's offset, and the key is
offset + position. Writing the sorted rows pins the range boundaries, so a lost
executor cannot renumber half of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autostar.sources.storage import new_work_path

SOURCE_POSITION = "_src_pos"
_POS = "_sorted_pos"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_source_position(df: DataFrame) -> DataFrame:
    """Tag every row with a unique id fixed by its place in the input files.

    Used as the last tie-break of an ordering, so that runs of identical rows
    (which may be a large share of a delivery) spread over many sort partitions
    instead of landing in one.
    """
    return df.withColumn(SOURCE_POSITION, F.monotonically_increasing_id())


def one_per_grain(df: DataFrame, grain: Sequence[str], choice: Sequence[Column]) -> DataFrame:
    """Keep the first row of every grain under the ``choice`` ordering.

    NULL grain values form groups of their own. Spark plans the ``row_number
    = 1`` filter as a group limit that runs before the shuffle too, so a grain
    holding a large share of the rows sends only one row per map task.
    """
    w = Window.partitionBy(*grain).orderBy(*choice)
    return df.withColumn("_choice_rn", F.row_number().over(w)).where(F.col("_choice_rn") == 1).drop("_choice_rn")


def join_per_key(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Add each key's row of ``values`` to ``rows``; no key is NULL.

    Spark splits a hot key only when both sides are shuffled for the join. An aggregate already lies
    by its key, so a plain join would send a large group to one task; a null-safe one shuffles it anew.
    """
    other = values.withColumnRenamed(key, "_key")
    return rows.join(other, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")


def assign_sequential_keys(
    df: DataFrame,
    order: Sequence[Column],
    key: str,
    work_paths: list[str] | None = None,
    offset: int | Column = 0,
) -> DataFrame:
    """Add ``key`` numbering the rows ``offset+1 .. offset+N`` in ``order``.

    The ordering should be total (end it with a unique column) so that the
    numbering is repeatable. The result reads an intermediate table written to
    the checkpoint folder; its path is appended to ``work_paths`` so the caller
    can remove it once the result is stored.
    """
    spark = df.sparkSession
    columns = df.columns
    path = new_work_path(spark, key)
    if work_paths is not None:
        work_paths.append(path)
    df.orderBy(*order).withColumn(_POS, F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    sorted_rows = spark.read.parquet(path)

    part = F.shiftright(F.col(_POS), _ROW_BITS).alias("_part")
    index = F.col(_POS).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One row per sort partition, so this is bounded by the shuffle partition count.
    counts = sorted((row["_part"], row["count"]) for row in sorted_rows.groupBy(part).count().collect())
    if not counts:
        return sorted_rows.select(F.lit(None).cast("bigint").alias(key), *columns)
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    # The offsets table has one row per partition: a proven bound, so it is broadcast.
    table = spark.createDataFrame(offsets, "_part long, _offset long")
    start = offset if isinstance(offset, Column) else F.lit(offset).cast("bigint")
    joined = sorted_rows.join(F.broadcast(table), F.shiftright(F.col(_POS), _ROW_BITS) == F.col("_part"))
    return joined.select((start + F.col("_offset") + index + 1).cast("bigint").alias(key), *columns)


def asc(cols: Sequence[str]) -> list[Column]:
    """Ascending order with NULL last, the order used for every key."""
    return [F.col(c).asc_nulls_last() for c in cols]
