"""The ownership fact and the reports over it, worked out again in plain Python from the delivered rows."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from autostar.plans import jobs
from autostar.plans.star import ensure_star
from autostar.sources.snapshot import read_source
from conftest import data_dir

SCALE = "sf0.001"
ATTRIBUTES = {"household": "dim_household_key", "vehicle": "dim_vehicle_key", "address": "dim_address_key", "person": "dim_person_key", "contact": "dim_contact_key"}


@pytest.fixture(scope="module")
def fact(spark):
    """Fact rows with the attributes of their dimension rows."""
    tables = ensure_star(spark, data_dir(SCALE)).tables()
    rows = {name: {r[f"{name}_key"]: r for r in tables[f"dim_{name}"].collect()} for name in ATTRIBUTES}
    return [SimpleNamespace(f=f, **{name: rows[name][f[key]] for name, key in ATTRIBUTES.items()}) for f in tables["fact_vehicle_ownership"].collect()]


def report(spark, name):
    return [tuple(r) for r in getattr(jobs, name)(spark, data_dir(SCALE)).collect()]


def as_date(key):
    return datetime.datetime.strptime(str(key), "%Y%m%d").date()


def test_one_fact_row_per_complete_record(spark, fact):
    keys = ("persistent_id", "vin", "household_id", "fips_state_county_code", "first_seen_date")
    want = Counter()
    for r in read_source(spark, data_dir(SCALE)).collect():
        if all(r[k] is not None for k in keys) and r.address_id is not None:
            want[(r.persistent_id, r.vin, r.household_id, r.address_id, int(r.first_seen_date.replace("-", "")))] += 1
    known = {x.address.address_id for x in fact}
    want = Counter({k: n for k, n in want.items() if k[3] in known})
    assert Counter((x.person.persistent_id, x.vehicle.vin, x.household.household_id, x.address.address_id, x.f.dim_date_first_key) for x in fact) == want


def test_measures(fact):
    years, zips = defaultdict(list), defaultdict(list)
    for x in fact:
        years[x.household.household_id].append(x.vehicle.auto_year)
        if x.vehicle.auto_year is not None:
            zips[x.address.zip5].append(x.vehicle.auto_year)
    newer = lambda a, b: b is not None and (a is None or a > b)
    for x in fact[:300]:
        own = x.vehicle.auto_year
        assert x.f.vehicle_rank_in_household == 1 + sum(newer(y, own) for y in years[x.household.household_id])
        assert x.f.total_vehicles_global == len(fact)
        mean = zips.get(x.address.zip5)
        assert x.f.regional_avg_year == (pytest.approx(sum(mean) / len(mean)) if mean else None)


def test_counts_by_one_attribute(spark, fact):
    fuel = Counter(x.vehicle.vehicle_fuel_code for x in fact)
    assert dict(report(spark, "fuel_distribution")) == fuel
    assert {r[0]: r[2] for r in report(spark, "fuel_mix_labeled")} == fuel
    assert dict(report(spark, "ownership_by_gender")) == Counter(x.person.gender for x in fact)
    assert report(spark, "vehicles_by_year") == sorted(Counter(x.vehicle.auto_year for x in fact if x.vehicle.auto_year is not None).items())
    states = Counter(x.address.state for x in fact)
    first = sorted(states.items(), key=lambda s: (-s[1], s[0] is None, s[0] or ""))[:10]
    assert [r[:2] for r in report(spark, "top_states")] == first
    assert {r[:3] for r in report(spark, "fuel_by_home_value")} == {(*k, n) for k, n in Counter((x.household.home_market_value, x.vehicle.vehicle_fuel_code) for x in fact).items()}
    makers = defaultdict(Counter)
    for x in fact:
        makers[x.address.state][x.vehicle.auto_manufacturer_code] += 1
    top = {(s, i + 1, m, n) for s, c in makers.items() for i, (m, n) in enumerate(sorted(c.items(), key=lambda v: (-v[1], v[0] is None, v[0] or ""))[:3])}
    assert set(report(spark, "top_manufacturers_by_state")) == top


def test_grouped_reports(spark, fact):
    fleets, months, tenure, zips, owners = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(list)
    for x in fact:
        fleets[x.household.household_id].append(x.vehicle)
        months[divmod(x.f.dim_date_first_key // 100, 100)].append(x.f.dim_date_last_key is not None)
        zips[x.address.zip5].append(x.vehicle.auto_year)
        owners[x.address.state, x.person.persistent_id].append(x.contact)
        if x.f.dim_date_last_key:
            tenure[x.vehicle.auto_manufacturer_code].append((as_date(x.f.dim_date_last_key) - as_date(x.f.dim_date_first_key)).days)
    known = lambda rows: [v.auto_year for v in rows if v.auto_year is not None] or [None]
    want = {(h, len({v.vin for v in rows}), len(rows), max(known(rows)), min(known(rows))) for h, rows in fleets.items()}
    assert {r[:5] for r in report(spark, "household_fleet_profile")} == want
    assert report(spark, "registrations_by_month") == sorted((*m, len(v), sum(v)) for m, v in months.items())
    assert {r[0]: r[1:] for r in report(spark, "ownership_tenure_by_manufacturer")} == {m: (len(d), pytest.approx(sum(d) / len(d)), max(d)) for m, d in tenure.items()}
    assert {r[0]: r[1] for r in report(spark, "regional_avg_year_by_zip")} == {z: len(v) for z, v in zips.items()}
    reach = defaultdict(lambda: [0, 0, 0])
    for (state, _), contacts in owners.items():
        reach[state][0] += 1
        reach[state][1] += any(c.email is not None for c in contacts)
        reach[state][2] += any(c.dnc == "N" and c.phone is not None for c in contacts)
    assert {r[0]: list(r[1:]) for r in report(spark, "contact_reach_by_state")} == reach
    assert sum(r[5] for r in report(spark, "household_segments")) == ensure_star(spark, data_dir(SCALE)).row_count("dim_household")
    assert all(n >= 0 for _, n, *_ in report(spark, "integrity_audit"))
