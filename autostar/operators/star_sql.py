"""Expected-result SQL (DuckDB dialect) for the conformed dimensions and the
layout of the stored tables, over a view named ``vehicle_records``."""

from __future__ import annotations

_SEEN = (
    "CASE WHEN regexp_full_match(last_seen_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(last_seen_date AS DATE) END"
)


def _date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def _conformed_dim(name, key, grain, columns, where, exprs=None):
    """One row per grain (newest valid last-seen, then smallest attributes)."""
    exprs = exprs or {}
    select = ", ".join(f"{exprs.get(c, c)} AS {c}" for c in columns)
    choice = ", ".join([f"_seen DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c in columns])
    numbering = ", ".join(f"{g} ASC NULLS LAST" for g in grain)
    return f"""{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY {numbering}) AS BIGINT) AS {key}, {", ".join(columns)}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(grain)} ORDER BY {choice}) AS _rn
    FROM (SELECT {select}, {_SEEN} AS _seen FROM vehicle_records WHERE {where}) q
  ) r
  WHERE _rn = 1
)"""


HOUSEHOLD_COLUMNS = [
    "household_id", "home_owner_renter", "home_market_value", "income_estimated_household",
    "number_of_vehicles_per_household", "presence_of_children",
]
PERSON_COLUMNS = ["persistent_id", "prefix", "first", "mi", "last", "gender"]
ADDRESS_COLUMNS = [
    "address_id", "full_address", "street_number", "street_name", "address_line", "city", "state",
    "zip5", "zip4", "county_name", "latitude", "longitude", "address_type_indicator", "carrier_route",
    "scf_code", "delivery_point_bar_code", "dpv_indicator", "length_of_residence",
]
VEHICLE_COLUMNS = [
    "vin", "auto_year", "auto_manufacturer_code", "auto_make_code", "auto_model_code",
    "auto_make_model_code", "vehicle_class_description", "vehicle_style_code", "vehicle_fuel_code",
    "mileage_code",
]
CONTACT_COLUMNS = ["persistent_id", "email", "email_present", "email_match_type", "email_use_case", "phone", "dnc"]
GEOGRAPHY_COLUMNS = [
    "fips_state_county_code", "cbsa_code", "cbsa_name", "msa_code", "msa_name", "census_tract",
    "census_block_group", "census_block", "time_zone",
]
GEO_GRAIN = ["fips_state_county_code", "census_tract", "census_block_group", "census_block"]

_STREET = {
    "street_number": "substr(full_address, 1, instr(full_address, ' ') - 1)",
    "street_name": "substr(full_address, instr(full_address, ' ') + 1)",
}

DIMENSION_CTES = ",\n".join(
    [
        _conformed_dim("dim_household", "household_key", ["household_id"], HOUSEHOLD_COLUMNS,
                       "household_id IS NOT NULL"),
        _conformed_dim("dim_person", "person_key", ["persistent_id"], PERSON_COLUMNS,
                       "persistent_id IS NOT NULL"),
        _conformed_dim("dim_address", "address_key", ["address_id"], ADDRESS_COLUMNS,
                       "address_id IS NOT NULL AND instr(full_address, ' ') > 0", _STREET),
        _conformed_dim("dim_vehicle", "vehicle_key", ["vin"], VEHICLE_COLUMNS, "vin IS NOT NULL",
                       {"auto_year": "CAST(auto_year AS INTEGER)"}),
        _conformed_dim("dim_contact", "contact_key", ["persistent_id", "email"], CONTACT_COLUMNS,
                       "persistent_id IS NOT NULL"),
        _conformed_dim("dim_geography", "geography_key", GEO_GRAIN, GEOGRAPHY_COLUMNS,
                       "fips_state_county_code IS NOT NULL"),
        f"""dim_date AS (
  SELECT {_date_key("d")} AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(quarter(d) AS INTEGER) AS quarter, dayname(d) AS weekday
  FROM (
    SELECT CAST(first_seen_date AS DATE) AS d FROM vehicle_records WHERE first_seen_date IS NOT NULL
    UNION
    SELECT {_SEEN} AS d FROM vehicle_records
  ) x
  WHERE d IS NOT NULL
)""",
    ]
)

STAR_CTES = "WITH " + DIMENSION_CTES + "\n"


def _star(select: str) -> str:
    return STAR_CTES + select


DIM_HOUSEHOLD_SQL = _star("SELECT * FROM dim_household")
DIM_PERSON_SQL = _star("SELECT * FROM dim_person")
DIM_ADDRESS_SQL = _star("SELECT * FROM dim_address")
DIM_VEHICLE_SQL = _star("SELECT * FROM dim_vehicle")
DIM_CONTACT_SQL = _star("SELECT * FROM dim_contact")
DIM_GEOGRAPHY_SQL = _star("SELECT * FROM dim_geography")
DIM_DATE_SQL = _star("SELECT * FROM dim_date")


def _typed(columns, types):
    return [(c, types.get(c, "string")) for c in columns]


_STAR_COLUMNS = {
    "dim_household": [("household_key", "bigint")]
    + _typed(HOUSEHOLD_COLUMNS, {"number_of_vehicles_per_household": "int"}),
    "dim_person": [("person_key", "bigint")] + _typed(PERSON_COLUMNS, {}),
    "dim_address": [("address_key", "bigint")]
    + _typed(ADDRESS_COLUMNS, {"latitude": "double", "longitude": "double", "length_of_residence": "int"}),
    "dim_vehicle": [("vehicle_key", "bigint")] + _typed(VEHICLE_COLUMNS, {"auto_year": "int"}),
    "dim_contact": [("contact_key", "bigint")] + _typed(CONTACT_COLUMNS, {}),
    "dim_geography": [("geography_key", "bigint")] + _typed(GEOGRAPHY_COLUMNS, {}),
    "dim_date": [("date_key", "int"), ("full_date", "date"), ("year", "int"), ("month", "int"), ("day", "int"),
                 ("quarter", "int"), ("weekday", "string")],
    "fact_vehicle_ownership": [
        ("fact_key", "bigint"), ("dim_geography_key", "bigint"), ("dim_contact_key", "bigint"),
        ("dim_vehicle_key", "bigint"), ("dim_person_key", "bigint"), ("dim_address_key", "bigint"),
        ("dim_household_key", "bigint"), ("dim_date_first_key", "int"), ("dim_date_last_key", "int"),
        ("vehicle_rank_in_household", "bigint"), ("total_vehicles_global", "bigint"), ("regional_avg_year", "double"),
    ],
}

# The stored tables' layout; it does not depend on the rows.
TABLE_DESCRIBE_SQL = "SELECT * FROM (VALUES\n" + ",\n".join(
    f"  ('{table}', '{col}', CAST({i} AS INTEGER), '{dtype}')"
    for table, cols in _STAR_COLUMNS.items()
    for i, (col, dtype) in enumerate(cols, start=1)
) + "\n) AS t(table_name, column_name, ordinal, data_type)"
