"""Source schema of the vehicle-ownership delivery and its validation.

A delivery is one wide table of 55 owner/vehicle columns followed by the
``delivered_at`` load timestamp. Identifiers, codes, model years and dates are
kept as text so that ZIP and FIPS codes keep their leading zeros and dirty
values survive staging untouched; only four numeric columns are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 55 source columns in delivery order, with their Spark types.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    # household
    ("household_id", T.StringType()),
    ("home_owner_renter", T.StringType()),
    ("home_market_value", T.StringType()),
    ("income_estimated_household", T.StringType()),
    ("number_of_vehicles_per_household", T.IntegerType()),
    ("presence_of_children", T.StringType()),
    # person
    ("persistent_id", T.StringType()),
    ("prefix", T.StringType()),
    ("first", T.StringType()),
    ("mi", T.StringType()),
    ("last", T.StringType()),
    ("gender", T.StringType()),
    # address
    ("address_id", T.StringType()),
    ("full_address", T.StringType()),
    ("address_line", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip5", T.StringType()),
    ("zip4", T.StringType()),
    ("county_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("address_type_indicator", T.StringType()),
    ("carrier_route", T.StringType()),
    ("scf_code", T.StringType()),
    ("delivery_point_bar_code", T.StringType()),
    ("dpv_indicator", T.StringType()),
    ("length_of_residence", T.IntegerType()),
    # vehicle
    ("vin", T.StringType()),
    ("auto_year", T.StringType()),
    ("auto_manufacturer_code", T.StringType()),
    ("auto_make_code", T.StringType()),
    ("auto_model_code", T.StringType()),
    ("auto_make_model_code", T.StringType()),
    ("vehicle_class_description", T.StringType()),
    ("vehicle_style_code", T.StringType()),
    ("vehicle_fuel_code", T.StringType()),
    ("mileage_code", T.StringType()),
    # contact
    ("email", T.StringType()),
    ("email_present", T.StringType()),
    ("email_match_type", T.StringType()),
    ("email_use_case", T.StringType()),
    ("phone", T.StringType()),
    ("dnc", T.StringType()),
    # geography
    ("fips_state_county_code", T.StringType()),
    ("cbsa_code", T.StringType()),
    ("cbsa_name", T.StringType()),
    ("msa_code", T.StringType()),
    ("msa_name", T.StringType()),
    ("census_tract", T.StringType()),
    ("census_block_group", T.StringType()),
    ("census_block", T.StringType()),
    ("time_zone", T.StringType()),
    # observation dates, ISO text
    ("first_seen_date", T.StringType()),
    ("last_seen_date", T.StringType()),
]

SOURCE_NAMES: list[str] = [name for name, _ in SOURCE_COLUMNS]
SOURCE_TYPES: dict[str, T.DataType] = dict(SOURCE_COLUMNS)
LOAD_COLUMN = "delivered_at"
RECORD_NAMES: list[str] = SOURCE_NAMES + [LOAD_COLUMN]

SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_COLUMNS])
RECORD_SCHEMA = T.StructType(
    list(SOURCE_SCHEMA.fields) + [T.StructField(LOAD_COLUMN, T.TimestampType(), True)]
)


class SchemaError(ValueError):
    """The delivered schema cannot be staged."""


def type_name(dtype: T.DataType | None) -> str | None:
    """Short Spark SQL type name (``string``, ``int``, ``bigint`` ...)."""
    return None if dtype is None else dtype.simpleString()


def schema_report(schema: T.StructType) -> list[tuple[str, str | None, str | None, str]]:
    """Compare a schema with the 55 expected columns.

    Returns ``(column_name, expected_type, found_type, status)`` tuples: one per
    expected column (``ok``, ``missing`` or ``type_mismatch``) followed by one
    per unexpected input column (``extra``). Names match regardless of case.
    Works on the schema alone, so no data is read.
    """
    found = {}
    for field in schema.fields:
        found.setdefault(field.name.lower(), field.dataType)
    rows = []
    for name, expected in SOURCE_COLUMNS:
        actual = found.get(name)
        if actual is None:
            status = "missing"
        elif actual == expected:
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((name, type_name(expected), type_name(actual), status))
    for field in schema.fields:
        lname = field.name.lower()
        if lname not in SOURCE_TYPES:
            rows.append((lname, None, type_name(field.dataType), "extra"))
    return rows


SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def schema_validation(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Report missing, mistyped and extra source columns as a DataFrame."""
    return spark.createDataFrame(schema_report(source.schema), SCHEMA_REPORT_SCHEMA)


def conform_source(source: DataFrame) -> DataFrame:
    """Check the 55 named columns and return the source with lower-case names.

    Columns whose type differs but can be cast without loss (for example a
    ``long`` count into ``int`` under ANSI rules) are cast; a value the target
    type cannot carry fails the job when the rows are read. A missing column
    fails at once. Extra columns pass through unchanged after the 55.
    """
    fields = source.schema.fields
    if [f.name for f in fields[: len(SOURCE_COLUMNS)]] == SOURCE_NAMES and all(
        f.dataType == SOURCE_TYPES[f.name] for f in fields[: len(SOURCE_COLUMNS)]
    ) and all(f.name == f.name.lower() for f in fields):
        return source  # already conformed
    lower = {}
    for field in fields:
        lower.setdefault(field.name.lower(), field)
    missing = [n for n in SOURCE_NAMES if n not in lower]
    if missing:
        raise SchemaError(f"source lacks columns: {', '.join(missing)}")
    exprs = []
    for name, dtype in SOURCE_COLUMNS:
        field = lower[name]
        col = F.col(f"`{field.name}`")
        if field.dataType != dtype:
            if isinstance(dtype, T.StringType) and not isinstance(field.dataType, T.StringType):
                raise SchemaError(f"column {name} is {type_name(field.dataType)}, expected string")
            col = col.cast(dtype)
        exprs.append(col.alias(name))
    extra = [f for n, f in lower.items() if n not in SOURCE_TYPES]
    for field in extra:
        exprs.append(F.col(f"`{field.name}`").alias(field.name.lower()))
    return source.select(*exprs)


def _schema_validation_sql() -> str:
    expected = ",\n    ".join(f"('{n}', '{t.simpleString()}')" for n, t in SOURCE_COLUMNS)
    return f"""WITH expected(column_name, expected_type) AS (VALUES
    {expected}
),
found AS (
  SELECT lower(column_name) AS column_name,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
           WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS found_type
  FROM (DESCRIBE vehicle_records) d
)
SELECT coalesce(e.column_name, f.column_name) AS column_name, e.expected_type, f.found_type,
       CASE WHEN f.found_type IS NULL THEN 'missing' WHEN e.expected_type IS NULL THEN 'extra'
            WHEN e.expected_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM expected e FULL OUTER JOIN found f ON e.column_name = f.column_name"""


# Expected-result SQL (DuckDB) over a view named vehicle_records.
SCHEMA_VALIDATION_SQL = _schema_validation_sql()
