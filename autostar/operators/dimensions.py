"""The seven dimensions of the vehicle-ownership star.

Six entity dimensions come from one builder driven by declarative specs. Two
modes are supported:

* ``conformed`` (default): one row per grain. When rows of one grain disagree,
  the row with the latest valid ``last_seen_date`` wins, then the smallest
  attribute values in output order (NULL last). Keys number grains 1..N.
* ``literal``: rows are numbered *before* any ``DISTINCT``, so every
  qualifying source row stays a dimension row. Keys number rows by the
  dimension's natural sort column(s), ties broken by the remaining columns.
  Kept for parity with reports computed that way.

The date dimension holds one row per observed date and is the same in both.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autostar.functions.columns import (
    date_key,
    has_space,
    parse_date_lenient,
    parse_date_strict,
    parse_int_strict,
    street_name,
    street_number,
    weekday_name,
)
from autostar.operators.keys import SOURCE_POSITION, asc, assign_sequential_keys, one_per_grain

CONFORMED = "conformed"
LITERAL = "literal"
_SEEN = "_last_seen"


@dataclass(frozen=True)
class DimensionSpec:
    """How one entity dimension is cut out of the source rows."""

    name: str
    key: str
    grain: tuple[str, ...]
    columns: tuple[str, ...]  # output columns after the key
    qualifies: Callable[[], Column]
    literal_order: tuple[str, ...]  # sort columns of the literal numbering
    change_type: int  # 0: rows never change once loaded; 1: overwritten in place
    derived: dict[str, Callable[[], Column]] = field(default_factory=dict)

    def project(self, staging: DataFrame, *extra: Column) -> DataFrame:
        """Qualifying rows with the output columns (derived ones computed)."""
        exprs = [(self.derived[c]() if c in self.derived else F.col(c)).alias(c) for c in self.columns]
        return staging.where(self.qualifies()).select(*exprs, *extra)

    @property
    def output_columns(self) -> list[str]:
        return [self.key, *self.columns]


HOUSEHOLD = DimensionSpec(
    name="dim_household",
    key="household_key",
    grain=("household_id",),
    columns=(
        "household_id",
        "home_owner_renter",
        "home_market_value",
        "income_estimated_household",
        "number_of_vehicles_per_household",
        "presence_of_children",
    ),
    qualifies=lambda: F.col("household_id").isNotNull(),
    literal_order=("household_id",),
    change_type=1,
)

PERSON = DimensionSpec(
    name="dim_person",
    key="person_key",
    grain=("persistent_id",),
    columns=("persistent_id", "prefix", "first", "mi", "last", "gender"),
    qualifies=lambda: F.col("persistent_id").isNotNull(),
    literal_order=("persistent_id",),
    change_type=1,
)

ADDRESS = DimensionSpec(
    name="dim_address",
    key="address_key",
    grain=("address_id",),
    columns=(
        "address_id",
        "full_address",
        "street_number",
        "street_name",
        "address_line",
        "city",
        "state",
        "zip5",
        "zip4",
        "county_name",
        "latitude",
        "longitude",
        "address_type_indicator",
        "carrier_route",
        "scf_code",
        "delivery_point_bar_code",
        "dpv_indicator",
        "length_of_residence",
    ),
    qualifies=lambda: F.col("address_id").isNotNull() & has_space("full_address"),
    literal_order=("address_id",),
    change_type=1,
    derived={
        "street_number": lambda: street_number("full_address"),
        "street_name": lambda: street_name("full_address"),
    },
)

VEHICLE = DimensionSpec(
    name="dim_vehicle",
    key="vehicle_key",
    grain=("vin",),
    columns=(
        "vin",
        "auto_year",
        "auto_manufacturer_code",
        "auto_make_code",
        "auto_model_code",
        "auto_make_model_code",
        "vehicle_class_description",
        "vehicle_style_code",
        "vehicle_fuel_code",
        "mileage_code",
    ),
    qualifies=lambda: F.col("vin").isNotNull(),
    literal_order=("vin",),
    change_type=0,
    derived={"auto_year": lambda: parse_int_strict("auto_year", "auto_year")},
)

CONTACT = DimensionSpec(
    name="dim_contact",
    key="contact_key",
    grain=("persistent_id", "email"),
    columns=("persistent_id", "email", "email_present", "email_match_type", "email_use_case", "phone", "dnc"),
    qualifies=lambda: F.col("persistent_id").isNotNull(),
    literal_order=("persistent_id", "email"),
    change_type=1,
)

GEOGRAPHY = DimensionSpec(
    name="dim_geography",
    key="geography_key",
    grain=("fips_state_county_code", "census_tract", "census_block_group", "census_block"),
    columns=(
        "fips_state_county_code",
        "cbsa_code",
        "cbsa_name",
        "msa_code",
        "msa_name",
        "census_tract",
        "census_block_group",
        "census_block",
        "time_zone",
    ),
    qualifies=lambda: F.col("fips_state_county_code").isNotNull(),
    literal_order=("fips_state_county_code", "census_block"),
    change_type=0,
)

ENTITY_SPECS: dict[str, DimensionSpec] = {
    s.name: s for s in (HOUSEHOLD, PERSON, ADDRESS, VEHICLE, CONTACT, GEOGRAPHY)
}

DATE_COLUMNS = ("date_key", "full_date", "year", "month", "day", "quarter", "weekday")


def latest_seen_first(spec: DimensionSpec) -> list[Column]:
    """The choice order among rows of one grain: newest valid last-seen date,
    then smallest attributes in output order, NULL last."""
    return [F.col(_SEEN).desc_nulls_last(), *asc(spec.columns)]


def choose_grain_rows(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per grain of ``spec`` chosen by :func:`latest_seen_first` (no key)."""
    rows = spec.project(staging, parse_date_lenient("last_seen_date").alias(_SEEN))
    return one_per_grain(rows, spec.grain, latest_seen_first(spec)).drop(_SEEN)


def build_dimension(
    staging: DataFrame,
    spec: DimensionSpec,
    mode: str = CONFORMED,
    work_paths: list[str] | None = None,
) -> DataFrame:
    """Build one entity dimension with its gap-free surrogate key."""
    if mode == CONFORMED:
        chosen = choose_grain_rows(staging, spec)
        keyed = assign_sequential_keys(chosen, asc(spec.grain), spec.key, work_paths)
        return keyed.select(*spec.output_columns)
    if mode == LITERAL:
        if SOURCE_POSITION not in staging.columns:
            raise ValueError("literal dimensions need staging tagged by with_source_position")
        rows = spec.project(staging, F.col(SOURCE_POSITION))
        rest = [c for c in spec.columns if c not in spec.literal_order]
        order = [*asc(spec.literal_order), *asc(rest), F.col(SOURCE_POSITION).asc()]
        keyed = assign_sequential_keys(rows, order, spec.key, work_paths)
        return keyed.select(*spec.output_columns)
    raise ValueError(f"unknown mode {mode!r}")


def observed_dates(staging: DataFrame) -> DataFrame:
    """Distinct dates seen as first-seen (strict) or last-seen (lenient) dates.

    One pass over the two columns; a bad first-seen date fails the job.
    """
    both = F.array(
        parse_date_strict("first_seen_date", "first_seen_date"),
        parse_date_lenient("last_seen_date"),
    )
    return (
        staging.select(F.explode(both).alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )


def date_rows(dates: DataFrame) -> DataFrame:
    """Calendar parts of a one-column ``full_date`` frame, in dimension layout."""
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        weekday_name(d).alias("weekday"),
    )


def build_date_dimension(staging: DataFrame) -> DataFrame:
    """One row per observed date; not a continuous calendar."""
    return date_rows(observed_dates(staging))
