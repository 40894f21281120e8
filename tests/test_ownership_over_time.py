"""Owners, households and vehicle stock over time, worked out again in plain Python."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest

from autostar.operators.dimensions import ENTITY_SPECS
from autostar.plans import jobs
from autostar.plans.star import build_star_by_name, ensure_star
from autostar.sources.snapshot import read_source
from conftest import data_dir

SCALE = "sf0.001"
last = lambda values: tuple((v is None, v or "") for v in values)


@pytest.fixture(scope="module")
def star(spark):
    tables = ensure_star(spark, data_dir(SCALE)).tables()
    return {name: tables[name].collect() for name in ("fact_vehicle_ownership", "dim_vehicle", "dim_address", "dim_household")}


def test_vehicles_in_operation(spark, star):
    state = {r.address_key: r.state for r in star["dim_address"]}
    year = {r.vehicle_key: r.auto_year for r in star["dim_vehicle"]}
    seen = defaultdict(set)
    for f in star["fact_vehicle_ownership"]:
        month = lambda key: key // 10000 * 12 + key // 100 % 100 - 1
        first = month(f.dim_date_first_key)
        for m in range(first, max(first, month(f.dim_date_last_key or 0)) + 1):
            seen[m // 12, m % 12 + 1, state[f.dim_address_key]].add(f.dim_vehicle_key)
    want = {}
    for key, vehicles in seen.items():
        ages = [key[0] - year[v] for v in vehicles if year[v] is not None]
        want[key] = (len(vehicles), pytest.approx(sum(ages) / len(ages)) if ages else None)
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.vehicles_in_operation(spark, data_dir(SCALE)).collect()} == want


def test_manufacturer_loyalty(spark, star):
    vehicle = {r.vehicle_key: r for r in star["dim_vehicle"]}
    fleets = defaultdict(dict)
    for f in star["fact_vehicle_ownership"]:
        vin = vehicle[f.dim_vehicle_key].vin
        fleets[f.dim_household_key][vin] = min(f.dim_date_first_key, fleets[f.dim_household_key].get(vin, 99999999))
    code = {r.vin: r.auto_manufacturer_code for r in star["dim_vehicle"]}
    moves = Counter()
    for fleet in fleets.values():
        vins = sorted(fleet, key=lambda v: (fleet[v], v))
        moves.update((code[a], code[b]) for a, b in zip(vins, vins[1:]))
    start = Counter()
    for (a, _), n in moves.items():
        start[a] += n
    got = {(r.from_code, r.to_code): (r.moves, r.share) for r in jobs.manufacturer_loyalty(spark, data_dir(SCALE)).collect()}
    assert got == {k: (n, pytest.approx(n / start[k[0]])) for k, n in moves.items()}


def _day(text):
    try:
        return datetime.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def test_current_vehicle_owners(spark):
    rows = [r for r in read_source(spark, data_dir(SCALE)).collect() if r.persistent_id is not None]
    sighted = lambda r: max(filter(None, (_day(r.first_seen_date), _day(r.last_seen_date))), default=datetime.date.min)
    rank = lambda r: (-sighted(r).toordinal(), -r.delivered_at.timestamp())
    columns = ("persistent_id", "household_id", "full_address", "city", "state", "zip5")
    vins, owners = defaultdict(list), defaultdict(list)
    for r in rows:
        owners[r.persistent_id].append(r)
        if r.vin is not None:
            vins[r.vin].append(r)

    def reach(owner, column):
        found = [(*rank(r), r[column]) for r in owners[owner] if r[column] is not None]
        return min(found)[-1] if found else None

    want = set()
    for vin, group in vins.items():
        r = min(group, key=lambda r: (rank(r), last(r[c] for c in columns)))
        silent = any(o.dnc == "Y" for o in owners[r.persistent_id])
        day = sighted(r) if sighted(r) != datetime.date.min else None
        want.add((vin, *(r[c] for c in columns), day, reach(r.persistent_id, "email"), None if silent else reach(r.persistent_id, "phone")))
    got = [tuple(r) for r in jobs.current_vehicle_owners(spark, data_dir(SCALE)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_household_history(spark, star):
    rows = jobs.household_history(spark, data_dir(SCALE)).collect()
    attributes = [c for c in ENTITY_SPECS["dim_household"].columns if c != "household_id"]
    households = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.version):
        households[r.household_id].append(r)
    for versions in households.values():
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        assert len({v.household_key for v in versions}) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.to_batch == b.from_batch and [a[c] for c in attributes] != [b[c] for c in attributes]
        assert versions[-1].to_batch is None
    known = {r.household_id: tuple(r[c] for c in attributes) for r in star["dim_household"]}
    assert {h: tuple(v[0][c] for c in attributes) for h, v in households.items() if v[0].from_batch is None} == known
    latest = {(v[-1].household_key, h, *(v[-1][c] for c in attributes)) for h, v in households.items()}
    assert latest == {tuple(r) for r in jobs.refresh_dim_household(spark, data_dir(SCALE)).collect()}
    assert any(len(v) > 1 for v in households.values())


def test_delivery_to_star(spark):
    folder = data_dir(SCALE)
    before = jobs.total_vehicles(spark, folder).first()[0]
    counts = dict(map(tuple, jobs.delivery_to_star(spark, folder).collect()))
    accepted = jobs.feed_ingest(spark, folder).count()
    assert len(counts) == 10
    assert counts["source"] == read_source(spark, folder).count() + accepted
    assert counts["feed_quarantine"] == jobs.feed_quarantine(spark, folder).count()
    assert counts["fact_vehicle_ownership"] > before == jobs.total_vehicles(spark, folder).first()[0]
    assert dict(map(tuple, jobs.delivery_to_star(spark, folder).collect())) == counts


def test_star_by_name(spark, star):
    read_source(spark, data_dir(SCALE)).createOrReplaceTempView("delivered_records")
    spark.sql("CREATE DATABASE IF NOT EXISTS by_name")
    spark.sql("CREATE OR REPLACE VIEW by_name.other AS SELECT 1 AS one")
    for _ in range(2):
        found = {r.table_name: r for r in build_star_by_name(spark, "Delivered_Records", "by_name").collect()}
        assert len(found) == 8 and found["dim_vehicle"].row_count == len(star["dim_vehicle"])
    assert spark.sql("SELECT count(*) FROM by_name.fact_vehicle_ownership").first()[0] == len(star["fact_vehicle_ownership"])
    assert spark.table("by_name.other").count() == 1
    assert not spark.catalog.tableExists("by_name.staging")
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        build_star_by_name(spark, "no_such_records", "by_name")
