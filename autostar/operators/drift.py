"""How far change batches depart from the snapshot, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.operators.keys import join_per_key
from autostar.sources.schema import SOURCE_NAMES


def _values(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each value occurs: ``keys``, ``value`` (a struct of column name and text) and ``n``."""
    # Minus zero equals zero, but is written differently.
    text = lambda c: F.col(c) + F.lit(0.0) if dict(rows.dtypes)[c] == "double" else F.col(c)
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).cast("string").alias("text")) for c in SOURCE_NAMES])
    return rows.select(*keys, F.explode(values).alias("value")).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))


def delivery_drift(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """For each batch and source column, how its values differ from those of the snapshot.

    - ``null_share``: share of the batch's rows without a value
    - ``unseen_share``: share of its values, counted by row, that the snapshot never holds; NULL without values
    - ``distance``: half the summed differences between the shares of all values on both sides, a missing value being
      one of them; 0 for equal shares, 1 if no value is common

    Values are counted on each side before they meet. Those that only the snapshot has need no row of their own: their
    shares are what the common ones leave to one.
    """
    size = snapshot.count()
    batches = _values(changes, "batch_id")
    rows = batches.groupBy("batch_id", "value.column_name").agg(F.sum("n").alias("rows"))
    known = _values(snapshot).withColumnRenamed("n", "before")
    both = batches.join(known.withColumnRenamed("value", "same"), F.col("value").eqNullSafe(F.col("same")), "left")
    both = both.select("batch_id", "value.column_name", "value.text", "n", F.coalesce("before", F.lit(0)).alias("before"))
    both = both.join(rows, ["batch_id", "column_name"])
    here, there = F.col("n") / F.col("rows"), F.col("before") / F.lit(max(1, size))
    present = F.col("text").isNotNull()
    return both.groupBy("batch_id", "column_name").agg(
        (F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)) / F.max("rows")).alias("null_share"),
        (F.sum(F.when(present, F.when(F.col("before") == 0, F.col("n")).otherwise(0))) / F.sum(F.when(present, F.col("n")))).alias("unseen_share"),
        ((F.sum(F.abs(here - there) - there) + (1.0 if size else 0.0)) / 2).alias("distance"),
    )


_COLUMNS = ", ".join(SOURCE_NAMES)
_TEXTS = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in SOURCE_NAMES)
# Expected result (DuckDB): a full outer join of the shares on both sides.
DELIVERY_DRIFT_SQL = f"""
WITH s AS (UNPIVOT (SELECT {_TEXTS} FROM vehicle_records) ON {_COLUMNS}),
b AS (UNPIVOT (SELECT batch_id, {_TEXTS} FROM record_changes) ON {_COLUMNS}),
names AS (SELECT unnest([{", ".join(f"'{c}'" for c in SOURCE_NAMES)}]) AS name),
size AS (SELECT batch_id, count(*) AS n FROM record_changes GROUP BY batch_id),
ps AS (SELECT name, value, count(*) / (SELECT count(*) FROM vehicle_records) AS p FROM s GROUP BY ALL),
pb AS (SELECT b.batch_id, b.name, b.value, count(*) AS k, count(*) / any_value(z.n) AS p FROM b JOIN size z ON z.batch_id = b.batch_id GROUP BY ALL),
cells AS (
  SELECT z.batch_id, m.name, coalesce((SELECT sum(p) FROM pb WHERE pb.batch_id = z.batch_id AND pb.name = m.name), 0) AS filled,
         coalesce((SELECT sum(p) FROM ps WHERE ps.name = m.name), 0) AS filled_before
  FROM size z CROSS JOIN names m
),
diff AS (
  SELECT g.batch_id, g.name, sum(abs(coalesce(pb.p, 0) - coalesce(ps.p, 0))) AS d,
         sum(CASE WHEN ps.value IS NULL THEN pb.k ELSE 0 END) / sum(pb.k) AS unseen
  FROM (SELECT batch_id, name, value FROM pb UNION SELECT z.batch_id, ps.name, ps.value FROM ps CROSS JOIN size z) g
  LEFT JOIN pb ON pb.batch_id = g.batch_id AND pb.name = g.name AND pb.value = g.value
  LEFT JOIN ps ON ps.name = g.name AND ps.value = g.value
  GROUP BY ALL
)
SELECT c.batch_id, c.name AS column_name, CAST(1 - c.filled AS DOUBLE) AS null_share, CAST(d.unseen AS DOUBLE) AS unseen_share,
       CAST((coalesce(d.d, 0) + abs(c.filled - c.filled_before)) / 2 AS DOUBLE) AS distance
FROM cells c LEFT JOIN diff d ON d.batch_id = c.batch_id AND d.name = c.name"""
