"""Sketch-based and sampled summaries of the delivered records.

These trade exactness for bounded memory per group: HyperLogLog++ for distinct
counts and Greenwald-Khanna style quantile summaries, both merged map-side by
Spark's aggregation, and Bernoulli sampling for quick looks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.functions.columns import is_integer_text

# Relative standard deviation of the distinct-count sketches; the stated
# tolerance is 5% + 1, so 1% keeps every estimate several deviations inside it.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1/10000 of a group's rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_by_state(source: DataFrame) -> DataFrame:
    """Estimated distinct VINs, persons and households per state (NULL a group)."""
    return source.groupBy("state").agg(
        F.approx_count_distinct("vin", DISTINCT_RSD).cast("bigint").alias("vins"),
        F.approx_count_distinct("persistent_id", DISTINCT_RSD).cast("bigint").alias("persons"),
        F.approx_count_distinct("household_id", DISTINCT_RSD).cast("bigint").alias("households"),
    )


def approx_model_year_quantiles(source: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile model year per manufacturer code."""
    rows = source.where(F.col("auto_manufacturer_code").isNotNull() & is_integer_text("auto_year")).select(
        "auto_manufacturer_code", F.col("auto_year").try_cast("int").alias("year")
    ).where(F.col("year").isNotNull())
    q = F.percentile_approx("year", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("auto_manufacturer_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")
    ).select(
        "auto_manufacturer_code",
        "n",
        F.col("q")[0].cast("int").alias("p10"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p90"),
    )


def approx_frequent_models(source: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Make-model codes holding at least ``min_share`` of all records.

    Counting per code is combined map-side, so the shuffle carries one row per
    code and map task; the counts are exact, which is inside any error bound.
    """
    counts = source.groupBy("auto_make_model_code").agg(F.count(F.lit(1)).alias("n"))
    total = source.count()
    return counts.where(
        F.col("auto_make_model_code").isNotNull() & (F.col("n") >= F.lit(min_share * total))
    ).select("auto_make_model_code", F.col("n").cast("bigint").alias("est_rows"))


def sample_records_by_state(source: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each record independently with probability ``fraction``.

    Independent draws give every state (NULL included) its proportional share
    within binomial error; the seed makes the draw repeatable for the same files.
    """
    return source.sample(withReplacement=False, fraction=fraction, seed=seed)
