"""Vehicle histories across households, straight from the delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.functions.columns import parse_date_lenient
from autostar.operators.keys import asc, join_per_key, one_per_grain


def vin_resale_history(source: DataFrame) -> DataFrame:
    """Per VIN seen under two or more households: owner count, first and last
    owning household, and first and last sighting.

    Two aggregation levels, (vin, household) then vin, each combined map-side,
    so a VIN or household holding many rows never meets one task whole.
    """
    first = parse_date_lenient("first_seen_date")
    last = parse_date_lenient("last_seen_date")
    rows = source.where(F.col("vin").isNotNull()).select(
        "vin", "household_id", first.alias("first_seen"), last.alias("last_seen")
    )
    hh = F.col("household_id")
    per_owner = rows.groupBy("vin", "household_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    # Earliest first-seen (NULL last), then smallest id; latest last-seen (NULL earliest), then largest id.
    earliest = F.struct(F.col("first_seen").isNull().alias("n"), F.col("first_seen").alias("d"), hh.alias("h"))
    latest = F.struct(F.col("last_seen").isNotNull().alias("n"), F.col("last_seen").alias("d"), hh.alias("h"))
    per_vin = per_owner.groupBy("vin").agg(
        F.count(hh).alias("owner_count"),
        F.min(F.when(hh.isNotNull(), earliest)).alias("first_owner"),
        F.max(F.when(hh.isNotNull(), latest)).alias("last_owner"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_vin.where(F.col("owner_count") >= 2).select(
        "vin",
        F.col("owner_count").cast("bigint").alias("owner_count"),
        F.col("first_owner.h").alias("first_household_id"),
        F.col("last_owner.h").alias("last_household_id"),
        "first_seen",
        "last_seen",
    )


OWNER_COLUMNS = ("persistent_id", "household_id", "full_address", "city", "state", "zip5")


def current_vehicle_owners(source: DataFrame) -> DataFrame:
    """Each vehicle's present owner and address, and how the owner may be reached.

    Records rank by their latest sighting (the later of the two seen dates; none comes last), then by
    delivery. E-mail and phone come from the owner's best-ranked record that has one, whatever
    its vehicle. Owners who asked not to be called have no phone.
    """
    sighted = F.greatest(parse_date_lenient("first_seen_date"), parse_date_lenient("last_seen_date"))
    rows = source.where(F.col("persistent_id").isNotNull()).withColumn("last_sighted", sighted)
    newest = [F.col("last_sighted").desc_nulls_last(), F.col("delivered_at").desc()]
    cars = rows.where(F.col("vin").isNotNull()).select("vin", *OWNER_COLUMNS, "last_sighted", "delivered_at")
    current = one_per_grain(cars, ("vin",), [*newest, *asc(OWNER_COLUMNS)])

    def best(column: str):
        """The column's value in the first of an owner's records that has one, by the same ranking."""
        value = F.struct(
            F.col("last_sighted").isNull().alias("never"),
            (-F.unix_date("last_sighted")).alias("sighted"),
            (-F.unix_micros("delivered_at")).alias("delivered"),
            F.col(column).alias("value"),
        )
        return F.min(F.when(F.col(column).isNotNull(), value))["value"]

    may_call = ~F.coalesce(F.bool_or(F.col("dnc") == "Y"), F.lit(False))
    owners = rows.groupBy("persistent_id").agg(best("email").alias("email"), F.when(may_call, best("phone")).alias("phone"))
    return join_per_key(current, owners, "persistent_id").select("vin", *OWNER_COLUMNS, "last_sighted", "email", "phone")


_LENIENT = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"
)

# Expected-result SQL (DuckDB) over a view named vehicle_records.
VIN_RESALE_HISTORY_SQL = f"""
WITH r AS (
  SELECT vin, household_id, {_LENIENT.format(c="first_seen_date")} AS f, {_LENIENT.format(c="last_seen_date")} AS l
  FROM vehicle_records WHERE vin IS NOT NULL
),
o AS (
  SELECT vin, count(DISTINCT household_id) AS owner_count, min(f) AS first_seen, max(l) AS last_seen
  FROM r GROUP BY vin HAVING count(DISTINCT household_id) >= 2
),
fh AS (
  SELECT vin, household_id FROM (
    SELECT vin, household_id, row_number() OVER (PARTITION BY vin ORDER BY f ASC NULLS LAST, household_id ASC) AS rn
    FROM r WHERE household_id IS NOT NULL) x WHERE rn = 1
),
lh AS (
  SELECT vin, household_id FROM (
    SELECT vin, household_id, row_number() OVER (PARTITION BY vin ORDER BY l DESC NULLS LAST, household_id DESC) AS rn
    FROM r WHERE household_id IS NOT NULL) x WHERE rn = 1
)
SELECT o.vin, CAST(o.owner_count AS BIGINT) AS owner_count, fh.household_id AS first_household_id,
       lh.household_id AS last_household_id, o.first_seen, o.last_seen
FROM o JOIN fh ON o.vin = fh.vin JOIN lh ON o.vin = lh.vin
"""
