"""How likely households are to take on another vehicle, learnt from what they did a year earlier."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autostar.functions.columns import date_of_key
from autostar.sources.storage import new_work_path

YEAR = 365


def acquisitions(star: Mapping[str, DataFrame]) -> DataFrame:
    """The day each household was first seen with each of its vehicles: ``household_key``, ``vehicle_key``, ``day``."""
    fact = star["fact_vehicle_ownership"].select("dim_household_key", "dim_vehicle_key", "dim_date_first_key")
    first = fact.groupBy("dim_household_key", "dim_vehicle_key").agg(F.min("dim_date_first_key").alias("key"))
    return first.select(F.col("dim_household_key").alias("household_key"), "dim_vehicle_key", F.unix_date(date_of_key("key")).alias("day"))


def _band(column: str) -> Column:
    """Place of a one-letter band; 0 without one."""
    return F.coalesce(F.ascii(column) - 64, F.lit(0)).cast("double")


def _known_at(taken: DataFrame, cutoff: int) -> DataFrame:
    """What was seen of each household up to a day, and whether it took on a vehicle in the year after."""
    before, age = F.col("day") <= cutoff, F.lit(cutoff) - F.col("day")
    count = lambda condition: F.count(F.when(condition, 1)).cast("double")
    seen = taken.groupBy("household_key").agg(
        count(before).alias("vehicles"),
        count(before & (age < YEAR)).alias("last_year"),
        count(before & (age < 3 * YEAR)).alias("last_three_years"),
        F.min(F.when(before, age)).alias("since_last"),
        F.max(F.when(before, age)).alias("since_first"),
        (count(~before & (F.col("day") <= cutoff + YEAR)) > 0).alias("acquired"),
    )
    return seen.where("vehicles > 0")


def _features(known: DataFrame, households: DataFrame) -> DataFrame:
    yearly = F.col("vehicles") / (F.col("since_first") / YEAR + 1)
    columns = {
        "vehicles": F.log1p("vehicles"), "last_year": F.log1p("last_year"), "last_three_years": F.log1p("last_three_years"),
        "yearly": F.log1p(yearly), "since_last": F.log1p("since_last"), "since_first": F.log1p("since_first"),
        "stated": F.log1p(F.greatest(F.lit(0), F.coalesce("number_of_vehicles_per_household", F.lit(0)))),
        "value": _band("home_market_value"), "income": _band("income_estimated_household"),
        "children": F.coalesce((F.col("presence_of_children") == "Y").cast("double"), F.lit(0.5)),
        "owner": F.coalesce((F.col("home_owner_renter") == "O").cast("double"), F.lit(0.5)),
    }
    return known.join(households, "household_key").select("household_id", "acquired", *[c.cast("double").alias(n) for n, c in columns.items()])


def vehicle_purchase_propensity(star: Mapping[str, DataFrame], cutoff: int | None = None) -> DataFrame:
    """Score every household that had a vehicle by ``cutoff`` (days since 1970; default: a year before the last first sighting).

    ``score`` is the chance that it takes on another within the 365 days after, ``acquired`` whether it did. The model is
    fitted to the year before the cut-off, so that nothing later enters a score. Where no household was
    known a year earlier there is nothing to learn from, and all score 0.5.
    """
    spark = star["fact_vehicle_ownership"].sparkSession
    path = new_work_path(spark, "acquisitions")
    acquisitions(star).write.parquet(path)
    taken = spark.read.parquet(path)
    if cutoff is None:
        # Vehicles of one household can be seen again later, so the latest day comes from the fact itself.
        last = star["fact_vehicle_ownership"].agg(F.unix_date(date_of_key(F.max("dim_date_first_key")))).first()[0]
        cutoff = (last or 0) - YEAR
    households = star["dim_household"]
    past = _features(_known_at(taken, cutoff - YEAR), households)
    present = _features(_known_at(taken, cutoff), households)
    if past.isEmpty():
        return present.select("household_id", F.lit(0.5).alias("score"), "acquired")
    names = present.columns[2:]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(past)
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(rows.select(F.col("acquired").cast("double").alias("label"), "features"))
    # The fitted weights as a plain expression score without leaving generated code.
    weighted = sum((F.col(n) * w for n, w in zip(names, model.coefficients.tolist())), F.lit(float(model.intercept)))
    return present.select("household_id", (1 / (1 + F.exp(-weighted))).alias("score"), "acquired")
