"""Applying change batches to dimensions by their declared change type.

* Type 1 (household, person, address, contact): a known grain keeps its key
  and takes the attributes of its newest batch, NULLs included.
* Type 0 (vehicle, geography): a known grain never changes.
* Both: a new grain is appended with the next keys above the current maximum,
  numbered by the batch that first brings it, then by grain.

Applying batches one after another in ``batch_id`` order has a closed form, so
all batches are applied in one pass: choose one row per (batch, grain) with
the dimension's choice rule, then keep the newest (type 1) or first (type 0)
batch per grain. Repeated rows and a batch delivered twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autostar.functions.columns import parse_date_lenient, parse_date_strict
from autostar.operators.dimensions import (
    _SEEN,
    DimensionSpec,
    date_rows,
    latest_seen_first,
)
from autostar.operators.keys import asc, assign_sequential_keys, one_per_grain


def batch_versions(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One chosen row per (batch_id, grain), with the dimension's choice rule."""
    rows = spec.project(changes, F.col("batch_id"), parse_date_lenient("last_seen_date").alias(_SEEN))
    return one_per_grain(rows, ("batch_id", *spec.grain), latest_seen_first(spec)).drop(_SEEN)


def _grain_match(spec: DimensionSpec, left: str, right: str) -> Column:
    cond = None
    for g in spec.grain:
        c = F.col(f"{left}.{g}").eqNullSafe(F.col(f"{right}.{g}"))
        cond = c if cond is None else cond & c
    return cond


def refresh_dimension(
    dim: DataFrame,
    changes: DataFrame,
    spec: DimensionSpec,
    work_paths: list[str] | None = None,
) -> DataFrame:
    """The dimension after applying every change batch in ``batch_id`` order."""
    versions = batch_versions(changes, spec)
    by_grain = Window.partitionBy(*spec.grain)
    # A grain's batches are few (at most one row per batch), so this window is small per grain.
    newest_first = by_grain.orderBy(F.col("batch_id").desc())
    oldest_first = by_grain.orderBy(F.col("batch_id").asc())
    keep = newest_first if spec.change_type == 1 else oldest_first
    picked = (
        versions.withColumn("_first_batch", F.min("batch_id").over(by_grain))
        .withColumn("_rn", F.row_number().over(keep))
        .where(F.col("_rn") == 1)
        .drop("_rn", "batch_id")
    )
    d, p = dim.alias("d"), picked.alias("p")
    known = d.join(p, _grain_match(spec, "d", "p"), "left")
    matched = F.col("p._first_batch").isNotNull()
    if spec.change_type == 1:
        cols = [F.when(matched, F.col(f"p.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in spec.columns]
    else:
        cols = [F.col(f"d.{c}").alias(c) for c in spec.columns]
    existing = known.select(F.col(f"d.{spec.key}").alias(spec.key), *cols)

    new = p.join(d, _grain_match(spec, "p", "d"), "left_anti").select("_first_batch", *spec.columns)
    top = dim.agg(F.max(spec.key)).first()[0] or 0
    order = [F.col("_first_batch").asc(), *asc(spec.grain)]
    appended = assign_sequential_keys(new, order, spec.key, work_paths, offset=int(top))
    return existing.unionByName(appended.select(*spec.output_columns))


def refresh_date_dimension(dim_date: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the dates the change batches bring; existing rows never change."""
    both = F.array(
        parse_date_strict("first_seen_date", "first_seen_date"), parse_date_lenient("last_seen_date")
    )
    dates = changes.select(F.explode(both).alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    added = date_rows(dates).join(dim_date.select("date_key"), "date_key", "left_anti")
    return dim_date.unionByName(added)


def change_batch_summary(dim_household: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per batch: rows, households, and how many are new, changed or unchanged
    against the household dimension as refreshed by the earlier batches."""
    versions = batch_versions(changes, spec)
    attrs = F.struct(*[F.col(c) for c in spec.columns])
    w = Window.partitionBy(*spec.grain).orderBy("batch_id")
    with_prev = versions.select(
        "batch_id", *spec.grain, attrs.alias("cur"), F.lag(attrs).over(w).alias("prev_batch")
    )
    base = dim_household.select(
        *[F.col(g).alias(f"_b_{g}") for g in spec.grain], F.struct(*[F.col(c) for c in spec.columns]).alias("base")
    )
    cond = None
    for g in spec.grain:
        c = F.col(g).eqNullSafe(F.col(f"_b_{g}"))
        cond = c if cond is None else cond & c
    joined = with_prev.join(base, cond, "left")
    before = F.coalesce(F.col("prev_batch"), F.col("base"))
    status = (
        F.when(before.isNull(), "new")
        .when(~F.col("cur").eqNullSafe(before), "changed")
        .otherwise("unchanged")
    )
    per_batch = joined.select("batch_id", status.alias("status")).groupBy("batch_id").agg(
        F.count(F.when(F.col("status") == "new", 1)).alias("new_households"),
        F.count(F.when(F.col("status") == "changed", 1)).alias("changed_households"),
    )
    totals = changes.groupBy("batch_id").agg(
        F.max("batch_ts").alias("batch_ts"),
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_distinct("household_id").alias("households"),
    )
    out = totals.join(per_batch, "batch_id", "left")
    new = F.coalesce("new_households", F.lit(0))
    changed = F.coalesce("changed_households", F.lit(0))
    return out.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "batch_ts",
        F.col("batch_rows").cast("bigint").alias("batch_rows"),
        F.col("households").cast("bigint").alias("households"),
        new.cast("bigint").alias("new_households"),
        changed.cast("bigint").alias("changed_households"),
        (F.col("households") - new - changed).cast("bigint").alias("unchanged_households"),
    ).orderBy("batch_id")


def dimension_history(
    dim: DataFrame, changes: DataFrame, spec: DimensionSpec, work_paths: list[str] | None = None
) -> DataFrame:
    """Every state that the rows of a type 1 dimension with a single grain column went through.

    The dimension as it stands is version 1 of its rows; a batch adds a version only where an attribute
    differs from the latest one. ``from_batch`` brought a version (NULL: the dimension), ``to_batch``
    replaced it (NULL: it still holds). Keys are those of :func:`refresh_dimension`.
    """
    (grain,) = spec.grain
    states = dim.select(F.lit(None).cast("bigint").alias("from_batch"), *spec.columns).unionByName(
        batch_versions(changes, spec).withColumnRenamed("batch_id", "from_batch")
    )
    # At most one row per batch and grain, so each window is small.
    in_turn = Window.partitionBy(grain).orderBy(F.col("from_batch").asc_nulls_first())
    state = F.struct(*spec.columns)
    versions = (
        states.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_turn)))
        .where(~F.col("_same"))
        .withColumn("version", F.row_number().over(in_turn))
        .withColumn("to_batch", F.lead("from_batch").over(in_turn))
    )
    keys = refresh_dimension(dim, changes, spec, work_paths).select(spec.key, grain)
    return versions.join(keys, grain).select(spec.key, grain, "version", *[c for c in spec.columns if c != grain], "from_batch", "to_batch")


def _refresh_sql(dim: str,key: str, grain, columns, where, change_type: int, exprs=None) -> str:
    """Expected-result SQL (DuckDB) for one dimension refresh, in closed form."""
    from autostar.operators import star_sql

    exprs = exprs or {}
    select = ", ".join(f"{exprs.get(c, c)} AS {c}" for c in columns)
    choice = ", ".join(["_seen DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in columns])
    on = " AND ".join(f"{{a}}.{g} IS NOT DISTINCT FROM {{b}}.{g}" for g in grain)
    pick_batch = "f.last_batch" if change_type == 1 else "f.first_batch"
    if change_type == 1:
        kept = ", ".join(f"CASE WHEN p.first_batch IS NOT NULL THEN p.{c} ELSE d.{c} END AS {c}" for c in columns)
    else:
        kept = ", ".join(f"d.{c} AS {c}" for c in columns)
    order_new = ", ".join(["p.first_batch"] + [f"p.{g} ASC NULLS LAST" for g in grain])
    return f"""{star_sql.STAR_CTES.rstrip()},
ch AS (SELECT {select}, batch_id, {star_sql._SEEN} AS _seen FROM record_changes WHERE {where}),
ver AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, {", ".join(grain)} ORDER BY {choice}) AS _rn FROM ch) x
  WHERE _rn = 1
),
firsts AS (SELECT {", ".join(grain)}, min(batch_id) AS first_batch, max(batch_id) AS last_batch FROM ver GROUP BY {", ".join(grain)}),
pick AS (
  SELECT v.*, f.first_batch FROM ver v JOIN firsts f ON {on.format(a="v", b="f")} AND v.batch_id = {pick_batch}
),
existing AS (
  SELECT d.{key}, {kept} FROM {dim} d LEFT JOIN pick p ON {on.format(a="d", b="p")}
),
added AS (
  SELECT CAST((SELECT coalesce(max({key}), 0) FROM {dim}) + row_number() OVER (ORDER BY {order_new}) AS BIGINT) AS {key},
         {", ".join(f"p.{c}" for c in columns)}
  FROM pick p WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE {on.format(a="d", b="p")})
)
SELECT * FROM existing UNION ALL SELECT * FROM added"""


def _refresh_sqls() -> dict[str, str]:
    from autostar.operators import star_sql as s

    street = {
        "street_number": "substr(full_address, 1, instr(full_address, ' ') - 1)",
        "street_name": "substr(full_address, instr(full_address, ' ') + 1)",
    }
    return {
        "dim_household": _refresh_sql("dim_household", "household_key", ["household_id"], s.HOUSEHOLD_COLUMNS,
                                      "household_id IS NOT NULL", 1),
        "dim_person": _refresh_sql("dim_person", "person_key", ["persistent_id"], s.PERSON_COLUMNS,
                                   "persistent_id IS NOT NULL", 1),
        "dim_address": _refresh_sql("dim_address", "address_key", ["address_id"], s.ADDRESS_COLUMNS,
                                    "address_id IS NOT NULL AND instr(full_address, ' ') > 0", 1, street),
        "dim_contact": _refresh_sql("dim_contact", "contact_key", ["persistent_id", "email"], s.CONTACT_COLUMNS,
                                    "persistent_id IS NOT NULL", 1),
        "dim_vehicle": _refresh_sql("dim_vehicle", "vehicle_key", ["vin"], s.VEHICLE_COLUMNS, "vin IS NOT NULL", 0,
                                    {"auto_year": "CAST(auto_year AS INTEGER)"}),
        "dim_geography": _refresh_sql("dim_geography", "geography_key", s.GEO_GRAIN, s.GEOGRAPHY_COLUMNS,
                                      "fips_state_county_code IS NOT NULL", 0),
    }


# Expected-result SQL (DuckDB) over views vehicle_records and record_changes.
REFRESH_SQL = _refresh_sqls()
REFRESH_DIM_HOUSEHOLD_SQL = REFRESH_SQL["dim_household"]
REFRESH_DIM_PERSON_SQL = REFRESH_SQL["dim_person"]
REFRESH_DIM_ADDRESS_SQL = REFRESH_SQL["dim_address"]
REFRESH_DIM_CONTACT_SQL = REFRESH_SQL["dim_contact"]
REFRESH_DIM_VEHICLE_SQL = REFRESH_SQL["dim_vehicle"]
REFRESH_DIM_GEOGRAPHY_SQL = REFRESH_SQL["dim_geography"]


def _refresh_date_sql() -> str:
    from autostar.operators import star_sql as s

    d = "x.d"
    return f"""{s.STAR_CTES.rstrip()}
SELECT * FROM dim_date
UNION ALL
SELECT {s._date_key(d)} AS date_key, {d} AS full_date, CAST(year({d}) AS INTEGER) AS year,
       CAST(month({d}) AS INTEGER) AS month, CAST(day({d}) AS INTEGER) AS day,
       CAST(quarter({d}) AS INTEGER) AS quarter, dayname({d}) AS weekday
FROM (
  SELECT CAST(first_seen_date AS DATE) AS d FROM record_changes WHERE first_seen_date IS NOT NULL
  UNION
  SELECT {s._SEEN} AS d FROM record_changes
) x
WHERE {d} IS NOT NULL AND {s._date_key(d)} NOT IN (SELECT date_key FROM dim_date)"""


REFRESH_DIM_DATE_SQL = _refresh_date_sql()


def _change_batch_summary_sql() -> str:
    from autostar.operators import star_sql as s

    cols = s.HOUSEHOLD_COLUMNS
    attrs = [c for c in cols if c != "household_id"]
    choice = ", ".join(["_seen DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in cols])
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in attrs)
    differs = " OR ".join(
        f"v.{c} IS DISTINCT FROM (CASE WHEN v.prev_batch IS NOT NULL THEN v.prev_{c} ELSE d.{c} END)" for c in attrs
    )
    return f"""{s.STAR_CTES.rstrip()},
ch AS (SELECT {", ".join(cols)}, batch_id, {s._SEEN} AS _seen FROM record_changes WHERE household_id IS NOT NULL),
ver AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, household_id ORDER BY {choice}) AS _rn FROM ch) x
  WHERE _rn = 1
),
seq AS (
  SELECT *, lag(batch_id) OVER w AS prev_batch, {lags}
  FROM ver WINDOW w AS (PARTITION BY household_id ORDER BY batch_id)
),
status AS (
  SELECT v.batch_id,
         CASE WHEN v.prev_batch IS NULL AND d.household_id IS NULL THEN 'new'
              WHEN {differs} THEN 'changed' ELSE 'unchanged' END AS status
  FROM seq v LEFT JOIN dim_household d ON v.household_id = d.household_id
),
per_batch AS (
  SELECT batch_id, count(*) FILTER (WHERE status = 'new') AS new_households,
         count(*) FILTER (WHERE status = 'changed') AS changed_households
  FROM status GROUP BY batch_id
),
totals AS (
  SELECT batch_id, max(batch_ts) AS batch_ts, count(*) AS batch_rows, count(DISTINCT household_id) AS households
  FROM record_changes GROUP BY batch_id
)
SELECT CAST(t.batch_id AS BIGINT) AS batch_id, t.batch_ts, CAST(t.batch_rows AS BIGINT) AS batch_rows,
       CAST(t.households AS BIGINT) AS households,
       CAST(coalesce(p.new_households, 0) AS BIGINT) AS new_households,
       CAST(coalesce(p.changed_households, 0) AS BIGINT) AS changed_households,
       CAST(t.households - coalesce(p.new_households, 0) - coalesce(p.changed_households, 0) AS BIGINT)
         AS unchanged_households
FROM totals t LEFT JOIN per_batch p ON t.batch_id = p.batch_id
ORDER BY t.batch_id"""


CHANGE_BATCH_SUMMARY_SQL = _change_batch_summary_sql()
