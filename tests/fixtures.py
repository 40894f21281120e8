"""Small hand-made inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime

from autostar.sources.schema import RECORD_NAMES, RECORD_SCHEMA

GOLDEN_COLUMNS = (
    "household_id", "persistent_id", "gender", "vin", "auto_year", "auto_manufacturer_code",
    "vehicle_fuel_code", "address_id", "full_address", "state", "zip5", "fips_state_county_code",
    "census_block", "home_market_value", "first_seen_date", "last_seen_date",
)

# Ten invented ownership records; the columns not listed are NULL.
GOLDEN_ROWS = (
    ("H1", "P1", "M", "V1", "2010", "L", "G", "A1", "12 Oak St", "TX", "75001", "48001", "100", "B", "2019-12-30", "2020-02-29"),
    ("H1", "P1", "M", "V2", "2018", "L", "G", "A1", "12 Oak St", "TX", "75001", "48001", "100", "B", "2019-12-30", "bad"),
    ("H1", "P2", "F", "V3", "2018", "T", "D", "A1", "12 Oak St", "TX", "75001", "48001", "100", "B", "2020-02-29", None),
    ("H2", "P3", None, "V4", None, "L", "G", "A2", "PO BOX 7", "FL", "03301", "12001", "200", "C", "2020-02-29", "2021-07-04"),
    ("H2", "P4", "F", "V5", "1999", "F", "G", "A2", "PO BOX 7", "FL", "03301", "12001", "200", "C", "2020-02-29", "2021-02-30"),
    ("H3", "P5", "M", "V6", "2006", "T", None, "A3", "9 Elm Rd", "TX", "75001", "48001", "101", None, "2021-07-04", "2021-07-04"),
    ("H4", "P6", "M", "V7", "2001", "L", "G", "A4", "RURAL", "NY", "10001", "36001", "300", "A", "2019-12-30", "2022-10-01"),
    ("H5", "P7", "F", None, None, None, None, "A5", "1 Ash Ct", "NY", "10002", "36003", "400", "A", "2019-12-30", None),
    ("H6", "P8", "F", "V8", "2015", "L", "G", "A6", "2 Fir Ln", "NY", "10003", None, None, "A", "2019-12-30", None),
    ("H7", "P9", "M", "V9", "2015", "L", "G", "A7", "3 Bay Dr", "NY", "10004", "36005", "500", "A", None, None),
)

DELIVERED = datetime.datetime(2025, 1, 1, 12, 0, 0)


def records(spark, rows, columns=GOLDEN_COLUMNS):
    """A full 56-column record frame from partial rows (other columns NULL)."""
    full = []
    for i, row in enumerate(rows):
        values = dict(zip(columns, row))
        values.setdefault("delivered_at", DELIVERED + datetime.timedelta(minutes=i))
        full.append(tuple(values.get(name) for name in RECORD_NAMES))
    return spark.createDataFrame(full, RECORD_SCHEMA)


def golden(spark):
    return records(spark, GOLDEN_ROWS)
