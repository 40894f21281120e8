"""Vehicle classes that households own together."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.operators.keys import join_per_key
from autostar.sources.storage import new_work_path


def classes_owned_together(star: Mapping[str, DataFrame], least_share: float = 0.1) -> DataFrame:
    """Every set of two or more vehicle classes that ``least_share`` of all households own in full.

    Returns ``classes`` (sorted), ``households``, ``share`` and ``lift``: how many times as often the set occurs as it would
    if classes were owned independently. Households count once, however many vehicles of a class they
    have; those without a known class still count among all households. Sets are grown from frequent-pattern trees.
    """
    spark = star["fact_vehicle_ownership"].sparkSession
    owned = star["fact_vehicle_ownership"].select("dim_household_key", F.col("dim_vehicle_key").alias("vehicle_key")).distinct()
    classes = star["dim_vehicle"].select("vehicle_key", "vehicle_class_description")
    path = new_work_path(spark, "owned-classes")
    owned = join_per_key(owned, classes, "vehicle_key")
    owned.groupBy("dim_household_key").agg(F.collect_set("vehicle_class_description").alias("items")).write.parquet(path)
    households = spark.read.parquet(path)
    total = households.count()
    # The share is checked again below, so that rounding in the threshold loses no set.
    found = FPGrowth(minSupport=max(0.0, least_share * (1 - 1e-9)), itemsCol="items").fit(households).freqItemsets
    found = found.where(F.col("freq") / F.lit(max(1, total)) >= least_share).select(F.array_sort("items").alias("classes"), F.col("freq").alias("households"))
    found = found.withColumn("share", F.col("households") / F.lit(max(1, total)))
    # Single classes come first in every set's growth, and there are at most one over the share times the classes of a household.
    single = found.where(F.size("classes") == 1).select(F.col("classes")[0].alias("class"), F.col("share").alias("alone"))
    sets = found.where(F.size("classes") > 1)
    chance = sets.select("classes", F.explode("classes").alias("class")).join(single, "class").groupBy("classes").agg(F.product("alone").alias("chance"))
    return sets.join(chance, "classes").select("classes", "households", "share", (F.col("share") / F.col("chance")).alias("lift"))
