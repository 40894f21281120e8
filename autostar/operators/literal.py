"""The literal star: the star numbered before any de-duplication.

Dimension rows are numbered before ``DISTINCT``, so no row is removed, and the
fact joins the dimensions on natural keys that repeat. A
qualifying source row ``s`` therefore yields ``w(s) = g·c·v·p·a·h`` fact rows:
the number of geography rows with its county code, contact and person rows
with its person id, vehicle rows with its VIN, address rows with its address
id, and household rows with its household id.

``w`` grows with the product of key frequencies; on the delivered tables the
literal fact would hold about 10^9 rows at the smallest scale and 10^20 at the
largest. It is therefore kept in weighted form: one row per qualifying source
row with its six match counts and its weight, computed from per-key counts
with exact decimal arithmetic. Literal reports are weighted sums over it, so
they equal the reports over the materialised literal fact without building it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autostar.functions.columns import has_space, parse_int_strict
from autostar.operators.dimensions import ENTITY_SPECS, LITERAL, build_dimension
from autostar.sources.storage import new_work_path

WEIGHT = T.DecimalType(38, 0)


def key_counts(source: DataFrame, key: str, alias: str, where=None) -> DataFrame:
    """Rows per non-NULL value of ``key`` (combined map-side)."""
    rows = source.where(F.col(key).isNotNull() if where is None else where)
    return rows.groupBy(F.col(key).alias(f"_{alias}_key")).agg(F.count(F.lit(1)).alias(alias))


def weighted_fact(source: DataFrame) -> DataFrame:
    """One row per source row that reaches the literal fact, with its weight.

    Columns: the natural keys, ``g, c, v, p, a, h`` (``c`` equals ``p``: both
    count rows with the person id), and ``fact_rows = g·c·v·p·a·h`` as
    ``decimal(38,0)``. Rows with a zero factor are absent.
    """
    g = key_counts(source, "fips_state_county_code", "g")
    c = key_counts(source, "persistent_id", "c")
    v = key_counts(source, "vin", "v")
    a = key_counts(source, "address_id", "a", F.col("address_id").isNotNull() & has_space("full_address"))
    h = key_counts(source, "household_id", "h")
    rows = source.where(
        F.col("persistent_id").isNotNull()
        & F.col("vin").isNotNull()
        & F.col("household_id").isNotNull()
        & F.col("first_seen_date").isNotNull()
    ).select(
        "persistent_id", "vin", "household_id", "fips_state_county_code", "address_id", "first_seen_date", "last_seen_date"
    )
    # No key is NULL here. A null-safe join shuffles the counts anew, so that Spark can split a hot key.
    joined = (
        rows.join(g, F.col("fips_state_county_code").eqNullSafe(F.col("_g_key")))
        .join(c, F.col("persistent_id").eqNullSafe(F.col("_c_key")))
        .join(v, F.col("vin").eqNullSafe(F.col("_v_key")))
        .join(a, F.col("address_id").eqNullSafe(F.col("_a_key")))
        .join(h, F.col("household_id").eqNullSafe(F.col("_h_key")))
    )
    weight = F.lit(1).cast(WEIGHT)
    for f in ("g", "c", "v", "c", "a", "h"):
        weight = (weight * F.col(f).cast(WEIGHT)).cast(WEIGHT)
    return joined.select(
        "persistent_id",
        "vin",
        "household_id",
        "fips_state_county_code",
        "address_id",
        "first_seen_date",
        "last_seen_date",
        F.col("g").cast("bigint").alias("g"),
        F.col("c").cast("bigint").alias("c"),
        F.col("v").cast("bigint").alias("v"),
        F.col("c").cast("bigint").alias("p"),
        F.col("a").cast("bigint").alias("a"),
        F.col("h").cast("bigint").alias("h"),
        weight.alias("fact_rows"),
    )


def fact_fanout_estimate(source: DataFrame) -> DataFrame:
    """Rows the literal fact would have, without building it."""
    wf = weighted_fact(source)
    est = wf.agg(
        F.sum("fact_rows").alias("total"),
        F.count(F.lit(1)).alias("contributing_rows"),
        F.max("fact_rows").alias("max_row_weight"),
    )
    source_rows = source.count()
    return est.select(
        F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("literal_fact_rows"),
        F.lit(source_rows).cast("bigint").alias("source_rows"),
        F.col("contributing_rows").cast("bigint").alias("contributing_rows"),
        F.coalesce(F.col("max_row_weight").cast("double"), F.lit(0.0)).alias("max_row_weight"),
    )


def _attr_counts(source: DataFrame, key: str, attr: str, expr=None, where=None) -> DataFrame:
    """Literal dimension rows per (natural key, attribute value)."""
    rows = source.where(F.col(key).isNotNull() if where is None else where)
    value = F.col(attr) if expr is None else expr
    return rows.groupBy(F.col(key).alias("_k"), value.alias(attr)).agg(F.count(F.lit(1)).alias("_n"))


def _weighted_by(wf: DataFrame, key: str, factor: str, counts: DataFrame, *attrs: str) -> DataFrame:
    """Literal fact rows per attribute value: each source row's weight is split
    over the dimension rows it matches, ``w / factor`` per matching row."""
    joined = wf.join(counts, F.col(key) == F.col("_k"))
    share = (F.col("fact_rows") / F.col(factor).cast(WEIGHT)).cast(WEIGHT) * F.col("_n").cast(WEIGHT)
    return joined.groupBy(*attrs).agg(F.sum(share.cast(WEIGHT)).cast(WEIGHT).alias("vehicle_count"))


def _share(count, total: int):
    """``100 * count / total`` rounded half up to two places, exact in decimals."""
    t = F.lit(total).cast(WEIGHT)
    num = (F.col(count).cast(WEIGHT) * 20000 + t).cast(WEIGHT)
    den = (t * 2).cast(WEIGHT)
    hundredths = ((num - F.pmod(num, den)) / den).cast(WEIGHT)
    return F.when(t > 0, hundredths.cast("double") / F.lit(100.0))


def _total(wf: DataFrame) -> int:
    return wf.agg(F.sum("fact_rows").cast(WEIGHT)).first()[0] or 0


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once into the checkpoint folder for several uses."""
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _vehicle_groups(source: DataFrame, wf: DataFrame) -> DataFrame:
    """Literal fact rows per manufacturer, fuel code and model year, which reports by one of them add up."""
    values = ("auto_manufacturer_code", "vehicle_fuel_code", parse_int_strict("auto_year", "auto_year").alias("auto_year"))
    counts = source.where(F.col("vin").isNotNull()).groupBy(F.col("vin").alias("_k"), *values).agg(F.count(F.lit(1)).alias("_n"))
    return _weighted_by(wf, "vin", "v", counts, "auto_manufacturer_code", "vehicle_fuel_code", "auto_year")


def _vehicle_counts(source: DataFrame, wf: DataFrame, attr: str, expr=None, groups: DataFrame | None = None) -> DataFrame:
    if groups is not None:
        return groups.groupBy(attr).agg(F.sum("vehicle_count").cast(WEIGHT).alias("vehicle_count"))
    return _weighted_by(wf, "vin", "v", _attr_counts(source, "vin", attr, expr), attr)


def _top(df: DataFrame, attr: str, k: int) -> DataFrame:
    return df.orderBy(F.col("vehicle_count").desc(), F.col(attr).asc_nulls_last()).limit(k)


def literal_top_states(source: DataFrame, k: int = 10, wf: DataFrame | None = None) -> DataFrame:
    """Top states over the literal fact, with shares of all literal fact rows."""
    if wf is None:  # both the total and the states need the weights
        wf = _stored(weighted_fact(source).select("address_id", "a", "fact_rows"), "literal_weights")
    total = _total(wf)
    spaced = F.col("address_id").isNotNull() & has_space("full_address")
    state = _weighted_by(wf, "address_id", "a", _attr_counts(source, "address_id", "state", where=spaced), "state")
    return _top(state, "state", k).select("state", "vehicle_count", _share("vehicle_count", total).alias("market_share_pct"))


def literal_top_manufacturers(
    source: DataFrame, k: int = 5, wf: DataFrame | None = None, groups: DataFrame | None = None
) -> DataFrame:
    """The ``k`` manufacturer codes with most literal fact rows."""
    wf = weighted_fact(source) if wf is None else wf
    return _top(_vehicle_counts(source, wf, "auto_manufacturer_code", groups=groups), "auto_manufacturer_code", k)


def literal_fuel_distribution(source: DataFrame, wf: DataFrame | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Literal fact rows per fuel code, NULL included."""
    return _vehicle_counts(source, weighted_fact(source) if wf is None else wf, "vehicle_fuel_code", groups=groups)


def literal_ownership_by_gender(source: DataFrame, wf: DataFrame | None = None) -> DataFrame:
    """Literal fact rows per owner gender, NULL included."""
    wf = weighted_fact(source) if wf is None else wf
    return _weighted_by(wf, "persistent_id", "p", _attr_counts(source, "persistent_id", "gender"), "gender")


def literal_vehicles_by_year(source: DataFrame, wf: DataFrame | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Literal fact rows per known model year, ascending."""
    year = parse_int_strict("auto_year", "auto_year")
    counts = _vehicle_counts(source, weighted_fact(source) if wf is None else wf, "auto_year", year, groups)
    return counts.where(F.col("auto_year").isNotNull()).orderBy("auto_year")


def literal_rank_by_home_value(source: DataFrame, wf: DataFrame | None = None) -> DataFrame:
    """Mean literal rank per known home value band, ascending."""
    wf = weighted_fact(source) if wf is None else wf
    ranks = _literal_rank_by_home_value(source, wf, parse_int_strict("auto_year", "auto_year"))
    return ranks.select(
        F.col("group_value").alias("home_market_value"), F.col("value").alias("avg_cars_per_household")
    ).orderBy("home_market_value")


def literal_total_vehicles(source: DataFrame, wf: DataFrame | None = None) -> DataFrame:
    """Rows of the literal fact (its never-NULL total column counted), as ``decimal(38,0)``."""
    return (weighted_fact(source) if wf is None else wf).agg(
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast(WEIGHT).alias("total_vehicles_in_database")
    )


def literal_reports(source: DataFrame) -> DataFrame:
    """The seven reports over the literal star, in one long table.

    Columns: ``report``, ``group_value`` (the report's group as text, NULL
    kept), ``vehicle_count`` (literal fact rows, ``decimal(38,0)``) and
    ``value`` (share percentage or mean rank where the report has one).
    """
    def long(name, df, group, count="vehicle_count", value=None):
        return df.select(
            F.lit(name).alias("report"),
            F.col(group).cast("string").alias("group_value") if group else F.lit(None).cast("string").alias("group_value"),
            F.col(count).cast(WEIGHT).alias("vehicle_count") if count else F.lit(None).cast(WEIGHT).alias("vehicle_count"),
            (F.col(value) if value else F.lit(None)).cast("double").alias("value"),
        )

    # The weights feed all seven reports: compute them once into the checkpoint folder.
    used = ("persistent_id", "vin", "household_id", "address_id", "v", "p", "a", "h", "fact_rows")
    wf = _stored(weighted_fact(source).select(*used), "literal_weights")
    groups = _stored(_vehicle_groups(source, wf), "literal_vehicles")
    parts = [
        long("top_states", literal_top_states(source, wf=wf), "state", value="market_share_pct"),
        long("top_manufacturers", literal_top_manufacturers(source, wf=wf, groups=groups), "auto_manufacturer_code"),
        long("fuel_distribution", literal_fuel_distribution(source, wf=wf, groups=groups), "vehicle_fuel_code"),
        long("ownership_by_gender", literal_ownership_by_gender(source, wf=wf), "gender"),
        long("vehicles_by_year", literal_vehicles_by_year(source, wf=wf, groups=groups), "auto_year"),
        long("rank_by_home_value", literal_rank_by_home_value(source, wf=wf), "home_market_value", count=None,
             value="avg_cars_per_household"),
        long("total_vehicles", literal_total_vehicles(source, wf=wf), None, count="total_vehicles_in_database"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _literal_rank_by_home_value(source: DataFrame, wf: DataFrame, year) -> DataFrame:
    """Mean literal rank per home value band.

    A fact row's rank is 1 + the literal fact rows of its household with a
    newer model year (NULL newest). Per household and year the weight is
    ``W(H, y) = sum over its rows of w / v * (vehicle rows of the VIN with year y)``;
    each (H, y) weight splits over the household's rows by band in proportion
    ``h_b / h``.
    """
    vy = _attr_counts(source, "vin", "auto_year", year)
    per_year = wf.join(vy, F.col("vin") == F.col("_k")).groupBy("household_id", "auto_year").agg(
        F.sum(((F.col("fact_rows") / F.col("v").cast(WEIGHT)).cast(WEIGHT) * F.col("_n").cast(WEIGHT)).cast(WEIGHT))
        .cast("double").alias("W"),
        F.first("h").alias("h"),
    )
    newer = Window.partitionBy("household_id").orderBy(F.col("auto_year").desc_nulls_first())
    ranked = per_year.withColumn(
        "rank", F.coalesce(F.sum("W").over(newer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) + 1
    )
    bands = _attr_counts(source, "household_id", "home_market_value")
    joined = ranked.join(bands, F.col("household_id") == F.col("_k")).where(F.col("home_market_value").isNotNull())
    part = F.col("W") * F.col("_n") / F.col("h")
    return (
        joined.groupBy("home_market_value")
        .agg(F.sum(part).alias("n"), F.sum(part * F.col("rank")).alias("s"))
        .select(
            F.lit("rank_by_home_value").alias("report"),
            F.col("home_market_value").alias("group_value"),
            F.round(F.col("n")).cast(WEIGHT).alias("vehicle_count"),
            (F.col("s") / F.col("n")).alias("value"),
        )
    )


def literal_dimension(source_with_position: DataFrame, name: str, work_paths=None) -> DataFrame:
    """A dimension as literally written: one row per qualifying source row."""
    return build_dimension(source_with_position, ENTITY_SPECS[name], LITERAL, work_paths)


# Expected-result SQL (DuckDB) over a view named vehicle_records: per-key counts
# multiplied with exact 128-bit integers.
FACT_FANOUT_ESTIMATE_SQL = """
WITH s AS (SELECT * FROM vehicle_records),
g AS (SELECT fips_state_county_code AS k, count(*) AS n FROM s WHERE fips_state_county_code IS NOT NULL GROUP BY 1),
c AS (SELECT persistent_id AS k, count(*) AS n FROM s WHERE persistent_id IS NOT NULL GROUP BY 1),
v AS (SELECT vin AS k, count(*) AS n FROM s WHERE vin IS NOT NULL GROUP BY 1),
a AS (SELECT address_id AS k, count(*) AS n FROM s WHERE address_id IS NOT NULL AND instr(full_address, ' ') > 0 GROUP BY 1),
h AS (SELECT household_id AS k, count(*) AS n FROM s WHERE household_id IS NOT NULL GROUP BY 1),
w AS (
  SELECT CAST(g.n AS HUGEINT) * c.n * c.n * v.n * a.n * h.n AS w
  FROM s JOIN g ON s.fips_state_county_code = g.k JOIN c ON s.persistent_id = c.k JOIN v ON s.vin = v.k
  JOIN a ON s.address_id = a.k JOIN h ON s.household_id = h.k
  WHERE s.first_seen_date IS NOT NULL
)
SELECT CAST(coalesce((SELECT sum(w) FROM w), 0) AS DOUBLE) AS literal_fact_rows,
       CAST((SELECT count(*) FROM s) AS BIGINT) AS source_rows,
       CAST((SELECT count(*) FROM w) AS BIGINT) AS contributing_rows,
       CAST(coalesce((SELECT max(w) FROM w), 0) AS DOUBLE) AS max_row_weight
"""


def _literal_dimension_sql(key: str, lead: list[str], columns: list[str], where: str, exprs=None) -> str:
    exprs = exprs or {}
    select = ", ".join(f"{exprs.get(c, c)} AS {c}" for c in columns)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in lead + [c for c in columns if c not in lead])
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, {', '.join(columns)} "
        f"FROM (SELECT {select} FROM vehicle_records WHERE {where}) q"
    )


def _columns(name: str) -> list[str]:
    return list(ENTITY_SPECS[name].columns)


# Expected-result SQL (DuckDB) for the literal dimensions, over a view named vehicle_records.
DIM_HOUSEHOLD_LITERAL_SQL = _literal_dimension_sql(
    "household_key", ["household_id"], _columns("dim_household"), "household_id IS NOT NULL"
)
DIM_PERSON_LITERAL_SQL = _literal_dimension_sql(
    "person_key", ["persistent_id"], _columns("dim_person"), "persistent_id IS NOT NULL"
)
DIM_ADDRESS_LITERAL_SQL = _literal_dimension_sql(
    "address_key",
    ["address_id"],
    _columns("dim_address"),
    "address_id IS NOT NULL AND instr(full_address, ' ') > 0",
    {
        "street_number": "substr(full_address, 1, instr(full_address, ' ') - 1)",
        "street_name": "substr(full_address, instr(full_address, ' ') + 1)",
    },
)
DIM_VEHICLE_LITERAL_SQL = _literal_dimension_sql(
    "vehicle_key", ["vin"], _columns("dim_vehicle"), "vin IS NOT NULL", {"auto_year": "CAST(auto_year AS INTEGER)"}
)
DIM_CONTACT_LITERAL_SQL = _literal_dimension_sql(
    "contact_key", ["persistent_id", "email"], _columns("dim_contact"), "persistent_id IS NOT NULL"
)
DIM_GEOGRAPHY_LITERAL_SQL = _literal_dimension_sql(
    "geography_key",
    ["fips_state_county_code", "census_block"],
    _columns("dim_geography"),
    "fips_state_county_code IS NOT NULL",
)


_WEIGHTS_CTES = """WITH s AS (SELECT * FROM vehicle_records),
g AS (SELECT fips_state_county_code AS k, count(*) AS n FROM s WHERE fips_state_county_code IS NOT NULL GROUP BY 1),
c AS (SELECT persistent_id AS k, count(*) AS n FROM s WHERE persistent_id IS NOT NULL GROUP BY 1),
v AS (SELECT vin AS k, count(*) AS n FROM s WHERE vin IS NOT NULL GROUP BY 1),
a AS (SELECT address_id AS k, count(*) AS n FROM s WHERE address_id IS NOT NULL AND instr(full_address, ' ') > 0 GROUP BY 1),
h AS (SELECT household_id AS k, count(*) AS n FROM s WHERE household_id IS NOT NULL GROUP BY 1),
w AS (
  SELECT s.persistent_id, s.vin, s.household_id, s.fips_state_county_code, s.address_id, s.first_seen_date,
         s.last_seen_date, g.n AS g, c.n AS c, v.n AS v, c.n AS p, a.n AS a, h.n AS h,
         CAST(g.n AS HUGEINT) * c.n * v.n * c.n * a.n * h.n AS fact_rows
  FROM s JOIN g ON s.fips_state_county_code = g.k JOIN c ON s.persistent_id = c.k JOIN v ON s.vin = v.k
  JOIN a ON s.address_id = a.k JOIN h ON s.household_id = h.k
  WHERE s.vin IS NOT NULL AND s.first_seen_date IS NOT NULL
),
total AS (SELECT coalesce(sum(fact_rows), 0) AS t FROM w)
"""


def _weighted_report_sql(key: str, factor: str, attr: str, value: str | None = None, where: str = "") -> str:
    """Literal fact rows per attribute: each source row's weight split over the
    literal dimension rows it matches."""
    value = value or attr
    cond = f"{key} IS NOT NULL" + (f" AND {where}" if where else "")
    return f""", dim AS (SELECT {key} AS k, {value} AS {attr}, count(*) AS n FROM s WHERE {cond} GROUP BY 1, 2),
counts AS (
  SELECT dim.{attr}, sum((w.fact_rows // w.{factor}) * dim.n) AS vehicle_count
  FROM w JOIN dim ON w.{key} = dim.k GROUP BY dim.{attr}
)
"""


# Expected-result SQL (DuckDB) for the weighted literal fact and the literal
# reports that are whole numbers, over a view named vehicle_records.
FACT_VEHICLE_OWNERSHIP_LITERAL_SQL = _WEIGHTS_CTES + """SELECT persistent_id, vin, household_id, fips_state_county_code,
  address_id, first_seen_date, last_seen_date, CAST(g AS BIGINT) AS g, CAST(c AS BIGINT) AS c, CAST(v AS BIGINT) AS v,
  CAST(p AS BIGINT) AS p, CAST(a AS BIGINT) AS a, CAST(h AS BIGINT) AS h, CAST(fact_rows AS DECIMAL(38, 0)) AS fact_rows
FROM w"""

TOP_STATES_LITERAL_SQL = _WEIGHTS_CTES + _weighted_report_sql(
    "address_id", "a", "state", where="instr(full_address, ' ') > 0"
) + """SELECT state, CAST(vehicle_count AS DECIMAL(38, 0)) AS vehicle_count,
  CAST((20000 * vehicle_count + (SELECT t FROM total)) // (2 * (SELECT t FROM total)) AS DOUBLE) / 100 AS market_share_pct
FROM counts ORDER BY vehicle_count DESC, state ASC NULLS LAST LIMIT 10"""

TOP_MANUFACTURERS_LITERAL_SQL = _WEIGHTS_CTES + _weighted_report_sql("vin", "v", "auto_manufacturer_code") + """
SELECT auto_manufacturer_code, CAST(vehicle_count AS DECIMAL(38, 0)) AS vehicle_count
FROM counts ORDER BY vehicle_count DESC, auto_manufacturer_code ASC NULLS LAST LIMIT 5"""

FUEL_DISTRIBUTION_LITERAL_SQL = _WEIGHTS_CTES + _weighted_report_sql("vin", "v", "vehicle_fuel_code") + """
SELECT vehicle_fuel_code, CAST(vehicle_count AS DECIMAL(38, 0)) AS vehicle_count FROM counts"""

OWNERSHIP_BY_GENDER_LITERAL_SQL = _WEIGHTS_CTES + _weighted_report_sql("persistent_id", "p", "gender") + """
SELECT gender, CAST(vehicle_count AS DECIMAL(38, 0)) AS vehicle_count FROM counts"""

VEHICLES_BY_YEAR_LITERAL_SQL = _WEIGHTS_CTES + _weighted_report_sql(
    "vin", "v", "auto_year", value="CAST(auto_year AS INTEGER)"
) + """SELECT auto_year, CAST(vehicle_count AS DECIMAL(38, 0)) AS vehicle_count
FROM counts WHERE auto_year IS NOT NULL ORDER BY auto_year"""

TOTAL_VEHICLES_LITERAL_SQL = _WEIGHTS_CTES + """SELECT CAST(t AS DECIMAL(38, 0)) AS total_vehicles_in_database FROM total"""

STAR_BUILD_LITERAL_SQL = _WEIGHTS_CTES + """, dates AS (
  SELECT CAST(first_seen_date AS DATE) AS d FROM s WHERE first_seen_date IS NOT NULL
  UNION
  SELECT CASE WHEN regexp_full_match(last_seen_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(last_seen_date AS DATE) END FROM s
)
SELECT table_name, CAST(row_count AS DECIMAL(38, 0)) AS row_count FROM (
  SELECT 'dim_household' AS table_name, (SELECT count(*) FROM s WHERE household_id IS NOT NULL) AS row_count
  UNION ALL SELECT 'dim_person', (SELECT count(*) FROM s WHERE persistent_id IS NOT NULL)
  UNION ALL SELECT 'dim_address', (SELECT count(*) FROM s WHERE address_id IS NOT NULL AND instr(full_address, ' ') > 0)
  UNION ALL SELECT 'dim_vehicle', (SELECT count(*) FROM s WHERE vin IS NOT NULL)
  UNION ALL SELECT 'dim_contact', (SELECT count(*) FROM s WHERE persistent_id IS NOT NULL)
  UNION ALL SELECT 'dim_geography', (SELECT count(*) FROM s WHERE fips_state_county_code IS NOT NULL)
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dates WHERE d IS NOT NULL)
  UNION ALL SELECT 'fact_vehicle_ownership_literal', (SELECT t FROM total)
) x"""
