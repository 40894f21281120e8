"""Properties: partition-count independence, report identities, and mode agreement."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from autostar.operators import literal, reports
from autostar.plans.star import STAR_TABLES, build_star, open_star
from autostar.sources.snapshot import read_source
from conftest import data_dir
from fixtures import records


def _snapshot(star):
    return {t: sorted(map(tuple, star[t].collect()), key=repr) for t in STAR_TABLES}


def test_star_does_not_depend_on_partition_count(spark):
    src = read_source(spark, data_dir("odd"))
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            root = os.path.join(tempfile.mkdtemp(prefix="parts-"), "star")
            build_star(spark, src.repartition(int(partitions)), root)
            results.append(_snapshot(open_star(spark, root)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_report_identities(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ident-"), "star")
    build_star(spark, read_source(spark, data_dir("sf0.01")), root)
    star = open_star(spark, root)
    n = star["fact_vehicle_ownership"].count()
    assert reports.total_vehicles(star).first()[0] == n
    assert {r[0] for r in star["fact_vehicle_ownership"].select("total_vehicles_global").distinct().collect()} == {n}
    assert reports.fuel_distribution(star).agg(F.sum("vehicle_count")).first()[0] == n
    assert reports.ownership_by_gender(star).agg(F.sum("vehicle_count")).first()[0] == n
    assert reports.registrations_by_month(star).agg(F.sum("vehicle_count")).first()[0] == n
    keys = [r[0] for r in star["dim_person"].select("person_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_modes_agree_when_no_key_repeats(spark):
    # made-up records whose natural keys never repeat
    rows = [
        (f"H{i}", f"P{i}", f"V{i}", str(1990 + i % 7), f"A{i}", f"{i} Elm St", ["TX", "FL", "NY"][i % 3],
         f"Z{i % 4}", f"{i:05d}", ["G", "D", None][i % 3], ["L", "T"][i % 2], ["M", "F", None][i % 3], "2020-01-01")
        for i in range(30)
    ]
    cols = ("household_id", "persistent_id", "vin", "auto_year", "address_id", "full_address", "state", "zip5",
            "fips_state_county_code", "vehicle_fuel_code", "auto_manufacturer_code", "gender", "first_seen_date")
    src = records(spark, rows, cols)
    root = os.path.join(tempfile.mkdtemp(prefix="modes-"), "star")
    build_star(spark, src, root)
    star = open_star(spark, root)

    def pairs(df):
        return sorted(((r[0], int(r[1])) for r in df.collect()), key=repr)

    assert pairs(literal.literal_fuel_distribution(src)) == pairs(reports.fuel_distribution(star))
    assert pairs(literal.literal_ownership_by_gender(src)) == pairs(reports.ownership_by_gender(star))
    assert pairs(literal.literal_vehicles_by_year(src)) == pairs(reports.vehicles_by_year(star))
    assert [tuple(r) for r in literal.literal_top_states(src).collect()] == [
        (r[0], r[1], r[2]) for r in reports.top_states(star).collect()
    ]
    assert int(literal.literal_total_vehicles(src).first()[0]) == reports.total_vehicles(star).first()[0]
