"""Purchases, classes owned together and misspelled customer entries."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from autostar.operators.baskets import classes_owned_together
from autostar.operators.propensity import acquisitions, vehicle_purchase_propensity
from autostar.plans.star import ensure_star
from conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return ensure_star(spark, data_dir("sf0.01")).tables()


def test_likelier_buyers_score_higher(star):
    rows = vehicle_purchase_propensity(star).collect()
    buyers, others = ([r.score for r in rows if r.acquired == x] for x in (True, False))
    assert min(len(buyers), len(others)) >= 200 and all(0 <= r.score <= 1 for r in rows)
    won = sum((a > b) + 0.5 * (a == b) for a in buyers for b in others)
    assert won / (len(buyers) * len(others)) >= 0.65


def test_later_purchases_do_not_change_scores(spark, star):
    days = sorted(r.day for r in acquisitions(star).select("day").collect())
    cutoff = days[len(days) // 2]
    fact = star["fact_vehicle_ownership"]
    earlier = {**star, "fact_vehicle_ownership": fact.join(star["dim_date"].where(f"unix_date(full_date) <= {cutoff}").selectExpr("date_key dim_date_first_key"), "dim_date_first_key")}
    scores = [{r.household_id: round(r.score, 9) for r in vehicle_purchase_propensity(s, cutoff).collect()} for s in (star, earlier)]
    assert scores[0] == scores[1]


def test_no_past_scores_alike(star):
    rows = vehicle_purchase_propensity(star, cutoff=-700_000).collect()
    assert not rows
    first = min(r.day for r in acquisitions(star).select("day").collect())
    assert {r.score for r in vehicle_purchase_propensity(star, cutoff=first + 10).collect()} == {0.5}


def test_classes_against_all_subsets(star):
    kind = {r.vehicle_key: r.vehicle_class_description for r in star["dim_vehicle"].collect()}
    owned = defaultdict(set)
    for r in star["fact_vehicle_ownership"].collect():
        owned[r.dim_household_key] |= {kind[r.dim_vehicle_key]} - {None}
    counts = Counter(s for classes in owned.values() for n in range(1, 5) for s in itertools.combinations(sorted(classes), n))
    share = {s: n / len(owned) for s, n in counts.items()}
    want = {}
    for s, n in counts.items():
        if len(s) > 1 and share[s] >= 0.1:
            chance = 1.0
            for c in s:
                chance *= share[c,]
            want[s] = (n, pytest.approx(share[s]), pytest.approx(share[s] / chance))
    got = {tuple(r.classes): (r.households, r.share, r.lift) for r in classes_owned_together(star).collect()}
    assert max(map(len, got)) < 5 and got == want
