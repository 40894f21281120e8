"""The ownership fact: one row per qualifying source record.

Each record resolves its six entity keys by inner joins on the dimension
grains, its two date keys by computing ``yyyyMMdd`` (every valid date is in the
date dimension by construction, so no join is needed), and three measures:

* ``vehicle_rank_in_household``: 1 + fact rows of the household with a newer
  model year, NULL counting newest (``RANK() ... ORDER BY year DESC``).
* ``total_vehicles_global``: the fact's row count.
* ``regional_avg_year``: mean non-NULL model year of the fact rows of the ZIP.

The measures are computed from small aggregates joined back rather than from
windows over the fact, because a household (a fleet owner) or the NULL ZIP may
hold a large share of all rows and a window would put it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autostar.functions.columns import date_key, parse_date_lenient, parse_date_strict
from autostar.operators.keys import SOURCE_POSITION, assign_sequential_keys, with_source_position
from autostar.sources.storage import new_work_path

FACT_COLUMNS = (
    "fact_key",
    "dim_geography_key",
    "dim_contact_key",
    "dim_vehicle_key",
    "dim_person_key",
    "dim_address_key",
    "dim_household_key",
    "dim_date_first_key",
    "dim_date_last_key",
    "vehicle_rank_in_household",
    "total_vehicles_global",
    "regional_avg_year",
)

# Fact rows numbered by persistent_id, vin, then the other columns. Person and
# vehicle keys number those ids in the same order, so the keys stand in for them.
FACT_ORDER = (
    "dim_person_key",
    "dim_vehicle_key",
    "dim_geography_key",
    "dim_contact_key",
    "dim_address_key",
    "dim_household_key",
    "dim_date_first_key",
    "dim_date_last_key",
    "vehicle_rank_in_household",
    "regional_avg_year",
)

GEO_GRAIN = ("fips_state_county_code", "census_tract", "census_block_group", "census_block")


def qualifying_records(staging: DataFrame) -> DataFrame:
    """Source rows that can reach the fact, narrowed to the join columns."""
    if SOURCE_POSITION not in staging.columns:
        staging = with_source_position(staging)
    return staging.where(
        F.col("persistent_id").isNotNull()
        & F.col("vin").isNotNull()
        & F.col("household_id").isNotNull()
        & F.col("fips_state_county_code").isNotNull()
        & F.col("address_id").isNotNull()
        & F.col("first_seen_date").isNotNull()
    ).select(
        "persistent_id",
        "vin",
        "household_id",
        *GEO_GRAIN,
        "email",
        "address_id",
        date_key(parse_date_strict("first_seen_date", "first_seen_date")).alias("dim_date_first_key"),
        date_key(parse_date_lenient("last_seen_date")).alias("dim_date_last_key"),
        SOURCE_POSITION,
    )


def resolve_keys(records: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Inner-join records to the entity dimensions on their grains.

    Person and contact share ``persistent_id``; they are combined into one
    lookup first so the records shuffle once for both. The dimensions grow with
    the delivery, and their files are far smaller than their rows in memory, so
    they are joined by sorting instead of being broadcast whole to every executor.
    """
    geo = dims["dim_geography"].select(
        *[F.col(c).alias(f"g_{c}") for c in GEO_GRAIN], F.col("geography_key").alias("dim_geography_key")
    )
    person = dims["dim_person"].select(F.col("persistent_id").alias("p_id"), F.col("person_key").alias("dim_person_key"))
    contact = dims["dim_contact"].select(
        F.col("persistent_id").alias("c_id"), F.col("email").alias("c_email"), F.col("contact_key").alias("dim_contact_key")
    )
    person_contact = contact.join(person.hint("merge"), F.col("c_id") == F.col("p_id")).drop("p_id")
    vehicle = dims["dim_vehicle"].select(
        F.col("vin").alias("v_vin"), F.col("vehicle_key").alias("dim_vehicle_key"), "auto_year"
    )
    address = dims["dim_address"].select(
        F.col("address_id").alias("a_id"), F.col("address_key").alias("dim_address_key"), "zip5"
    )
    household = dims["dim_household"].select(
        F.col("household_id").alias("h_id"), F.col("household_key").alias("dim_household_key")
    )
    r = records
    r = r.join(
        geo.hint("merge"),
        (F.col("fips_state_county_code") == F.col("g_fips_state_county_code"))
        & F.col("census_tract").eqNullSafe(F.col("g_census_tract"))
        & F.col("census_block_group").eqNullSafe(F.col("g_census_block_group"))
        & F.col("census_block").eqNullSafe(F.col("g_census_block")),
    )
    r = r.join(person_contact.hint("merge"), (F.col("persistent_id") == F.col("c_id")) & F.col("email").eqNullSafe(F.col("c_email")))
    r = r.join(vehicle.hint("merge"), F.col("vin") == F.col("v_vin"))
    r = r.join(address.hint("merge"), F.col("address_id") == F.col("a_id"))
    r = r.join(household.hint("merge"), F.col("household_id") == F.col("h_id"))
    return r.select(
        "dim_geography_key",
        "dim_contact_key",
        "dim_vehicle_key",
        "dim_person_key",
        "dim_address_key",
        "dim_household_key",
        "dim_date_first_key",
        "dim_date_last_key",
        "auto_year",
        "zip5",
        SOURCE_POSITION,
    )


def household_ranks(resolved: DataFrame) -> DataFrame:
    """``(dim_household_key, auto_year) -> vehicle_rank_in_household``.

    Counts per household and year are aggregated map-side first, so the window
    runs over at most one row per distinct year of each household.
    """
    counts = resolved.groupBy("dim_household_key", "auto_year").agg(F.count(F.lit(1)).alias("n"))
    newer_first = Window.partitionBy("dim_household_key").orderBy(F.col("auto_year").desc_nulls_first())
    before = F.sum("n").over(newer_first.rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(
        F.col("dim_household_key").alias("r_household_key"),
        F.col("auto_year").alias("r_year"),
        (F.coalesce(before, F.lit(0)) + 1).cast("bigint").alias("vehicle_rank_in_household"),
    )


def zip_year_means(resolved: DataFrame) -> DataFrame:
    """``zip5 -> regional_avg_year``; NULL ZIP is one group."""
    return resolved.groupBy(F.col("zip5").alias("z_zip5")).agg(
        F.avg(F.col("auto_year").cast("double")).alias("regional_avg_year")
    )


def add_measures(resolved: DataFrame, total: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach rank, global total and ZIP mean to resolved fact rows (plus the ``keep`` columns)."""
    ranks = household_ranks(resolved)
    zips = zip_year_means(resolved)
    out = resolved.join(
        ranks,
        (F.col("dim_household_key") == F.col("r_household_key")) & F.col("auto_year").eqNullSafe(F.col("r_year")),
    ).join(zips, F.col("zip5").eqNullSafe(F.col("z_zip5")))
    return out.select(
        "dim_geography_key",
        "dim_contact_key",
        "dim_vehicle_key",
        "dim_person_key",
        "dim_address_key",
        "dim_household_key",
        "dim_date_first_key",
        "dim_date_last_key",
        "vehicle_rank_in_household",
        F.lit(total).cast("bigint").alias("total_vehicles_global"),
        "regional_avg_year",
        SOURCE_POSITION,
        *keep,
    )


def build_fact(staging: DataFrame, dims: dict[str, DataFrame], work_paths: list[str] | None = None) -> DataFrame:
    """Build the conformed fact from staging and the stored dimensions.

    The resolved rows are written once to the checkpoint folder: the three
    measures and the numbering each read them, and the global count comes from
    the written files' metadata.
    """
    spark = staging.sparkSession
    resolved = resolve_keys(qualifying_records(staging), dims)
    path = new_work_path(spark, "fact_resolved")
    if work_paths is not None:
        work_paths.append(path)
    resolved.write.mode("overwrite").parquet(path)
    resolved = spark.read.parquet(path)
    total = resolved.count()
    measured = add_measures(resolved, total)
    order = [F.col(c).asc_nulls_last() for c in FACT_ORDER] + [F.col(SOURCE_POSITION).asc()]
    keyed = assign_sequential_keys(measured, order, "fact_key", work_paths)
    return keyed.select(*FACT_COLUMNS)


def refresh_fact(
    fact: DataFrame,
    changes: DataFrame,
    dims: dict[str, DataFrame],
    work_paths: list[str] | None = None,
) -> DataFrame:
    """The fact after change batches: existing rows keep their keys, the
    change records that qualify are appended with keys above the current
    maximum, and the three measures are recomputed over all rows against the
    refreshed dimensions (a household's new vehicles move its ranks, a ZIP's
    mean follows its new rows and addresses)."""
    spark = fact.sparkSession
    new = resolve_keys(qualifying_records(changes), dims).withColumn("fact_key", F.lit(None).cast("bigint"))
    vehicle = dims["dim_vehicle"].select(F.col("vehicle_key").alias("_vk"), "auto_year")
    address = dims["dim_address"].select(F.col("address_key").alias("_ak"), "zip5")
    old = (
        fact.join(vehicle, F.col("dim_vehicle_key") == F.col("_vk"))
        .join(address, F.col("dim_address_key") == F.col("_ak"))
        .select(*[c for c in new.columns if c not in ("auto_year", "zip5", SOURCE_POSITION)], "auto_year", "zip5",
                F.lit(None).cast("bigint").alias(SOURCE_POSITION))
    )
    both = old.unionByName(new)
    path = new_work_path(spark, "fact_refresh")
    if work_paths is not None:
        work_paths.append(path)
    both.write.mode("overwrite").parquet(path)
    both = spark.read.parquet(path)
    total = both.count()
    top = fact.agg(F.max("fact_key")).first()[0] or 0
    measured = add_measures(both, total, keep=("fact_key",))
    kept = measured.where(F.col("fact_key").isNotNull()).select(*FACT_COLUMNS)
    added = measured.where(F.col("fact_key").isNull()).drop("fact_key")
    order = [F.col(c).asc_nulls_last() for c in FACT_ORDER] + [F.col(SOURCE_POSITION).asc()]
    keyed = assign_sequential_keys(added, order, "fact_key", work_paths, offset=int(top))
    return kept.unionByName(keyed.select(*FACT_COLUMNS))
