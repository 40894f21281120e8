"""The ten-record fixture: star sizes, measures and reports in both modes."""

from __future__ import annotations

import os
import tempfile

import pytest

from autostar.operators import literal, reports
from autostar.operators.dimensions import ENTITY_SPECS, LITERAL, build_dimension
from autostar.operators.keys import with_source_position
from autostar.plans.star import StarStore, build_star
from fixtures import golden


@pytest.fixture(scope="module")
def star(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="golden-"), "star")
    counts = {r.table_name: r.row_count for r in build_star(spark, golden(spark), root).collect()}
    return counts, StarStore(spark, root).tables()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_conformed_sizes(star):
    counts, _ = star
    assert [counts[t] for t in ("dim_household", "dim_person", "dim_address", "dim_vehicle", "dim_contact",
                                "dim_geography")] == [7, 9, 6, 9, 9, 6]
    assert counts["dim_date"] == 4
    assert counts["fact_vehicle_ownership"] == 6


def test_dates(star):
    _, tables = star
    got = {(r.date_key, r.weekday) for r in tables["dim_date"].collect()}
    assert got == {(20191230, "Monday"), (20200229, "Saturday"), (20210704, "Sunday"), (20221001, "Saturday")}


def test_fact_measures(star):
    _, tables = star
    fact = tables["fact_vehicle_ownership"].orderBy("fact_key").collect()
    vehicles = {r.vehicle_key: r.vin for r in tables["dim_vehicle"].collect()}
    by_vin = {vehicles[r.dim_vehicle_key]: r for r in fact}
    assert [by_vin[v].vehicle_rank_in_household for v in ("V1", "V2", "V3", "V4", "V5", "V6")] == [3, 1, 1, 1, 2, 1]
    assert {by_vin[v].dim_date_last_key for v in ("V2", "V3", "V5")} == {None}
    assert by_vin["V1"].regional_avg_year == pytest.approx(2013.0)
    assert by_vin["V5"].regional_avg_year == pytest.approx(1999.0)
    assert {r.total_vehicles_global for r in fact} == {6}
    assert [r.fact_key for r in fact] == list(range(1, 7))


def test_reports(star):
    _, tables = star
    top = [(r.state, r.vehicle_count, r.market_share_pct) for r in reports.top_states(tables).collect()]
    assert top == [("TX", 4, 66.67), ("FL", 2, 33.33)]
    assert [(r[0], r[1]) for r in reports.top_manufacturers(tables).collect()] == [("L", 3), ("T", 2), ("F", 1)]
    assert as_dict(reports.fuel_distribution(tables), 0, 1) == {"G": 4, "D": 1, None: 1}
    assert as_dict(reports.ownership_by_gender(tables), 0, 1) == {"M": 3, "F": 2, None: 1}
    assert [(r[0], r[1]) for r in reports.vehicles_by_year(tables).collect()] == [(1999, 1), (2006, 1), (2010, 1), (2018, 2)]
    ranks = [(r[0], round(r[1], 6)) for r in reports.rank_by_home_value(tables).collect()]
    assert ranks == [("B", 1.666667), ("C", 1.5)]
    assert reports.total_vehicles(tables).first()[0] == 6
    assert [(r[0], r[1]) for r in reports.vehicles_per_household(tables).collect()] == [("B", 3.0), ("C", 2.0)]


def test_literal_dimension_sizes(spark):
    staged = with_source_position(golden(spark))
    sizes = [build_dimension(staged, ENTITY_SPECS[n], LITERAL).count()
             for n in ("dim_household", "dim_person", "dim_address", "dim_vehicle", "dim_contact", "dim_geography")]
    assert sizes == [10, 10, 9, 9, 10, 9]


def test_literal_fanout_and_reports(spark):
    src = golden(spark)
    weights = sorted(int(r.fact_rows) for r in literal.weighted_fact(src).collect())
    assert weights == sorted([144, 144, 36, 8, 8, 4])
    est = literal.fact_fanout_estimate(src).first()
    assert (est.literal_fact_rows, est.source_rows, est.contributing_rows, est.max_row_weight) == (344.0, 10, 6, 144.0)
    out = literal.literal_reports(src).collect()
    rep = {}
    for r in out:
        count = None if r.vehicle_count is None else int(r.vehicle_count)
        rep.setdefault(r.report, []).append((r.group_value, count, r.value))
    assert rep["top_states"] == [("TX", 328, 95.35), ("FL", 16, 4.65)]
    assert [(g, n) for g, n, _ in rep["top_manufacturers"]] == [("L", 296), ("T", 40), ("F", 8)]
    assert {g: n for g, n, _ in rep["fuel_distribution"]} == {"G": 304, "D": 36, None: 4}
    assert {g: n for g, n, _ in rep["ownership_by_gender"]} == {"M": 292, "F": 44, None: 8}
    assert {g: n for g, n, _ in rep["vehicles_by_year"]} == {"1999": 8, "2006": 4, "2010": 144, "2018": 180}
    assert {g: round(v, 6) for g, _, v in rep["rank_by_home_value"]} == {"B": 81.0, "C": 5.0}
    assert rep["total_vehicles"][0][1] == 344


def test_literal_report_functions(spark):
    src = golden(spark)
    assert [(r[0], int(r[1]), r[2]) for r in literal.literal_top_states(src).collect()] == [
        ("TX", 328, 95.35), ("FL", 16, 4.65)]
    assert [(r[0], int(r[1])) for r in literal.literal_vehicles_by_year(src).collect()] == [
        (1999, 8), (2006, 4), (2010, 144), (2018, 180)]
    assert [(r[0], round(r[1], 6)) for r in literal.literal_rank_by_home_value(src).collect()] == [
        ("B", 81.0), ("C", 5.0)]
    assert int(literal.literal_total_vehicles(src).first()[0]) == 344


def test_literal_weights_are_computed_once_for_states_and_total(spark):
    files = literal.literal_top_states(golden(spark)).inputFiles()
    assert any("literal_weights" in f for f in files)


def test_literal_vehicle_reports_share_one_pass_over_the_weights(spark):
    rows_in = golden(spark)
    found = literal.literal_reports(rows_in)
    assert any("literal_vehicles" in f for f in found.inputFiles())
    rows = found.collect()
    for name, alone, column in (
        ("top_manufacturers", literal.literal_top_manufacturers(rows_in), "auto_manufacturer_code"),
        ("fuel_distribution", literal.literal_fuel_distribution(rows_in), "vehicle_fuel_code"),
        ("vehicles_by_year", literal.literal_vehicles_by_year(rows_in), "auto_year"),
    ):
        expected = {(None if r[column] is None else str(r[column]), r["vehicle_count"]) for r in alone.collect()}
        assert {(r["group_value"], r["vehicle_count"]) for r in rows if r["report"] == name} == expected
