"""Checks on a delivery before it is loaded: value problems, exact repeats and
a per-column profile. Each runs as one or two aggregation passes; results are
unpivoted on the executors, nothing is looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autostar.functions.columns import has_space, is_integer_text, is_iso_date
from autostar.sources.schema import SOURCE_NAMES

ID_COLUMNS = ("household_id", "persistent_id", "address_id", "vin")
_SEP = "::"


def value_checks() -> list[tuple[str, str, F.Column]]:
    """``(column, problem, predicate)`` for every counted value problem (63 in all)."""
    checks = [(c, "null", F.col(c).isNull()) for c in SOURCE_NAMES]
    checks.append(("auto_year", "not_integer", F.col("auto_year").isNotNull() & ~is_integer_text("auto_year")))
    for c in ("first_seen_date", "last_seen_date"):
        checks.append((c, "not_date", F.col(c).isNotNull() & ~is_iso_date(c)))
    checks.append(("full_address", "no_space", F.col("full_address").isNotNull() & ~has_space("full_address")))
    for c in ID_COLUMNS:
        checks.append((c, "blank", F.col(c).rlike(r"^\s*$")))
    return checks


def value_validation(source: DataFrame) -> DataFrame:
    """Count of rows per ``(column_name, problem)``; zero counts included."""
    checks = value_checks()
    counts = source.agg(
        *[F.count(F.when(pred, 1)).alias(f"{col}{_SEP}{problem}") for col, problem, pred in checks]
    )
    long = counts.unpivot([], counts.columns, "check", "row_count")
    parts = F.split(F.col("check"), _SEP)
    return long.select(
        parts.getItem(0).alias("column_name"),
        parts.getItem(1).alias("problem"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def duplicate_record_summary(source: DataFrame) -> DataFrame:
    """Total, distinct and repeated rows, comparing all columns (NULL equal to NULL)."""
    groups = source.groupBy(*source.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("n") > 1, 1)).cast("bigint").alias("repeated_groups"),
    ).select(
        "total_rows",
        "distinct_rows",
        "repeated_groups",
        (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def _as_text(field: T.StructField) -> F.Column:
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)  # -0.0 and 0.0 are one value
    return col.cast("string")


def staging_profile(source: DataFrame) -> DataFrame:
    """Per input column: position, present values and distinct present values.

    All columns are profiled in one shuffle: rows are unpivoted to
    ``(column, value)`` pairs, which are de-duplicated map-side first.
    """
    fields = source.schema.fields
    pairs = source.select(
        F.explode(
            F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), _as_text(f).alias("value")) for i, f in enumerate(fields)])
        ).alias("p")
    ).select("p.ordinal", "p.value")
    per_value = pairs.groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("ordinal").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null_count"),
        F.count("value").alias("distinct_count"),
    )
    names = source.sparkSession.createDataFrame(
        [(f.name.lower(), i + 1) for i, f in enumerate(fields)], "column_name string, ordinal int"
    )
    return names.join(per_column, "ordinal", "left").select(
        "column_name",
        "ordinal",
        F.coalesce("non_null_count", F.lit(0)).cast("bigint").alias("non_null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
    )


AUDIT_CHECKS = (
    "lost_person",
    "lost_vin",
    "lost_household",
    "lost_county",
    "lost_address",
    "lost_first_seen",
    "orphan_geography",
    "orphan_contact",
    "orphan_vehicle",
    "orphan_person",
    "orphan_address",
    "orphan_household",
    "orphan_date_first",
    "orphan_date_last",
    "repeated_household",
    "repeated_person",
    "repeated_address",
    "repeated_vehicle",
    "repeated_contact",
    "repeated_geography",
)

_ORPHANS = (
    ("orphan_geography", "dim_geography_key", "dim_geography", "geography_key"),
    ("orphan_contact", "dim_contact_key", "dim_contact", "contact_key"),
    ("orphan_vehicle", "dim_vehicle_key", "dim_vehicle", "vehicle_key"),
    ("orphan_person", "dim_person_key", "dim_person", "person_key"),
    ("orphan_address", "dim_address_key", "dim_address", "address_key"),
    ("orphan_household", "dim_household_key", "dim_household", "household_key"),
    ("orphan_date_first", "dim_date_first_key", "dim_date", "date_key"),
    ("orphan_date_last", "dim_date_last_key", "dim_date", "date_key"),
)

_REPEATS = (
    ("repeated_household", "dim_household", ("household_id",)),
    ("repeated_person", "dim_person", ("persistent_id",)),
    ("repeated_address", "dim_address", ("address_id",)),
    ("repeated_vehicle", "dim_vehicle", ("vin",)),
    ("repeated_contact", "dim_contact", ("persistent_id", "email")),
    ("repeated_geography", "dim_geography", ("fips_state_county_code", "census_tract", "census_block_group", "census_block")),
)


def integrity_audit(source: DataFrame, star) -> DataFrame:
    """Source rows lost on the way to the fact (each under its first failing
    check), fact keys missing from their dimension, and repeated grains.

    Always returns all 20 checks. Every count is an aggregate; the fact is
    reduced to its distinct keys before each anti-join.
    """
    spark = source.sparkSession
    known = star["dim_address"].select(F.col("address_id").alias("_aid")).distinct().withColumn("_known", F.lit(True))
    rows = source.select("persistent_id", "vin", "household_id", "fips_state_county_code", "address_id", "first_seen_date")
    rows = rows.join(known, F.col("address_id") == F.col("_aid"), "left")
    reason = (
        F.when(F.col("persistent_id").isNull(), "lost_person")
        .when(F.col("vin").isNull(), "lost_vin")
        .when(F.col("household_id").isNull(), "lost_household")
        .when(F.col("fips_state_county_code").isNull(), "lost_county")
        .when(F.col("_known").isNull(), "lost_address")
        .when(F.col("first_seen_date").isNull(), "lost_first_seen")
    )
    lost = rows.select(reason.alias("check_name")).where(F.col("check_name").isNotNull()).groupBy("check_name").count()

    fact = star["fact_vehicle_ownership"]
    parts = [lost]
    for check, fk, dim, pk in _ORPHANS:
        keys = fact.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).count()
        missing = keys.join(star[dim].select(F.col(pk).alias("_k")), "_k", "left_anti")
        parts.append(missing.agg(F.sum("count").alias("count")).select(F.lit(check).alias("check_name"), "count"))
    for check, dim, grain in _REPEATS:
        groups = star[dim].groupBy(*grain).count()
        parts.append(
            groups.agg(F.sum(F.col("count") - 1).alias("count")).select(F.lit(check).alias("check_name"), "count")
        )
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(AUDIT_CHECKS)], "check_name string, _ord int")
    return (
        names.join(found, "check_name", "left")
        .select("check_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


def _q(name: str) -> str:
    return f'"{name}"'


_SQL_ISO_DATE = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL)"


def _value_validation_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, 'null' AS problem, count(*) FILTER (WHERE {_q(c)} IS NULL) AS n FROM vehicle_records"
             for c in SOURCE_NAMES]
    parts.append("SELECT 'auto_year', 'not_integer', count(*) FILTER (WHERE auto_year IS NOT NULL AND NOT regexp_full_match(auto_year, '-?[0-9]+')) FROM vehicle_records")
    for c in ("first_seen_date", "last_seen_date"):
        parts.append(f"SELECT '{c}', 'not_date', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_SQL_ISO_DATE.format(c=c)}) FROM vehicle_records")
    parts.append("SELECT 'full_address', 'no_space', count(*) FILTER (WHERE full_address IS NOT NULL AND instr(full_address, ' ') = 0) FROM vehicle_records")
    for c in ID_COLUMNS:
        parts.append(f"SELECT '{c}', 'blank', count(*) FILTER (WHERE regexp_full_match({c}, '[\\s\\x0B]*')) FROM vehicle_records")
    return "SELECT column_name, problem, CAST(n AS BIGINT) AS row_count FROM (\n" + "\nUNION ALL ".join(parts) + "\n) t"


# Expected-result SQL (DuckDB) for the checks above, over a view named vehicle_records.
VALUE_VALIDATION_SQL = _value_validation_sql()

DUPLICATE_RECORD_SUMMARY_SQL = (
    "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows, "
    "CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups, "
    "CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows FROM ("
    "SELECT count(*) AS n FROM vehicle_records GROUP BY "
    + ", ".join(_q(c) for c in SOURCE_NAMES + ["delivered_at"])
    + ") g"
)

STAGING_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS ordinal, CAST(count({_q(c)}) AS BIGINT) AS non_null_count, "
    f"CAST(count(DISTINCT {_q(c)}) AS BIGINT) AS distinct_count FROM vehicle_records"
    for i, c in enumerate(SOURCE_NAMES + ["delivered_at"], start=1)
) + "\n) t"
