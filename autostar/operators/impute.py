"""Predicting missing fuel codes from vehicle attributes.

A back-off frequency classifier: for each vehicle without a fuel code, take
the most common fuel code among labelled vehicles that share its most
specific attribute combination seen at least ``min_support`` times, falling
back to coarser combinations and finally to the overall most common code.
Training is a handful of group-by counts, prediction a few joins, so both
scale with the number of vehicles and never gather a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL = "vehicle_fuel_code"

# Attribute combinations from most to least specific.
BACKOFF_LEVELS: tuple[tuple[str, ...], ...] = (
    ("auto_make_model_code", "auto_year"),
    ("auto_make_model_code",),
    ("auto_model_code",),
    ("vehicle_class_description", "vehicle_style_code", "auto_year"),
    ("vehicle_class_description", "auto_year"),
    ("vehicle_class_description",),
    ("auto_make_code",),
    ("vehicle_style_code",),
)


def _mode_per_key(labelled: DataFrame, key: Sequence[str], min_support: int, level: int) -> DataFrame:
    counts = labelled.groupBy(*key, LABEL).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*key)
    best = Window.partitionBy(*key).orderBy(F.col("n").desc(), F.col(LABEL).asc())
    return (
        counts.withColumn("support", F.sum("n").over(w))
        .withColumn("rn", F.row_number().over(best))
        .where((F.col("rn") == 1) & (F.col("support") >= min_support))
        .select(*[F.col(k).alias(f"_l{level}_{k}") for k in key], F.col(LABEL).alias(f"_p{level}"))
    )


def fit_predict(
    labelled: DataFrame,
    unlabelled: DataFrame,
    levels: Sequence[Sequence[str]] = BACKOFF_LEVELS,
    min_support: int = 3,
) -> DataFrame:
    """``unlabelled`` with a ``predicted_fuel_code`` column."""
    fallback = (
        labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(LABEL)).first()
    )
    default = fallback[LABEL] if fallback else None
    out = unlabelled
    guesses = []
    for i, key in enumerate(levels):
        table = _mode_per_key(labelled, key, min_support, i)
        cond = None
        for k in key:
            c = F.col(k) == F.col(f"_l{i}_{k}")
            cond = c if cond is None else cond & c
        out = out.join(table, cond, "left").drop(*[f"_l{i}_{k}" for k in key])
        guesses.append(F.col(f"_p{i}"))
    prediction = F.coalesce(*guesses, F.lit(default))
    return out.withColumn("predicted_fuel_code", prediction).drop(*[f"_p{i}" for i in range(len(levels))])


def fuel_code_imputation(dim_vehicle: DataFrame, min_support: int = 3) -> DataFrame:
    """Predicted fuel code for every vehicle whose fuel code is missing."""
    labelled = dim_vehicle.where(F.col(LABEL).isNotNull())
    unlabelled = dim_vehicle.where(F.col(LABEL).isNull()).drop(LABEL)
    return fit_predict(labelled, unlabelled, min_support=min_support).select("vin", "predicted_fuel_code")


def holdout_accuracy(dim_vehicle: DataFrame, folds: int = 5, min_support: int = 3) -> tuple[float, float]:
    """Accuracy on a held-out fifth of labelled vehicles (chosen by VIN hash),
    and the accuracy of always answering the most common training code."""
    labelled = dim_vehicle.where(F.col(LABEL).isNotNull())
    held = F.pmod(F.xxhash64("vin"), F.lit(folds)) == 0
    train, test = labelled.where(~held), labelled.where(held)
    predicted = fit_predict(train, test.withColumnRenamed(LABEL, "_truth"), min_support=min_support)
    top = train.groupBy(LABEL).count().orderBy(F.col("count").desc(), F.col(LABEL)).first()[LABEL]
    row = predicted.agg(
        F.avg((F.col("predicted_fuel_code") == F.col("_truth")).cast("double")).alias("acc"),
        F.avg((F.col("_truth") == F.lit(top)).cast("double")).alias("base"),
    ).first()
    return float(row["acc"]), float(row["base"])
