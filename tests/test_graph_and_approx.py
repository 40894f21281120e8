"""Connected components against union-find; sketches within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from autostar.operators import approx, graph, impute
from autostar.operators.dimensions import ENTITY_SPECS, build_dimension
from autostar.sources.snapshot import read_source
from conftest import data_dir


def union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vehicle_owner_network(spark, scale):
    src = read_source(spark, data_dir(scale))
    rows = src.select("vin", "household_id").collect()
    nodes = {r.household_id for r in rows if r.household_id is not None}
    groups = {}
    for r in rows:
        if r.vin is not None and r.household_id is not None:
            groups.setdefault(r.vin, set()).add(r.household_id)
    want = union_find(nodes, groups)
    got = {r.household_id: (r.component_id, r.component_size) for r in graph.vehicle_owner_network(src).collect()}
    assert got == want


def test_owner_identity_clusters(spark):
    src = read_source(spark, data_dir("odd"))
    rows = src.where(F.col("persistent_id").isNotNull()).select("persistent_id", "phone", "email").collect()
    nodes = {r.persistent_id for r in rows}
    groups = {}
    for r in rows:
        if r.phone is not None:
            groups.setdefault(("p", r.phone), set()).add(r.persistent_id)
        if r.email is not None:
            groups.setdefault(("e", r.email.strip().lower()), set()).add(r.persistent_id)
    want = union_find(nodes, groups)
    got = {r.persistent_id: (r.cluster_id, r.cluster_size) for r in graph.owner_identity_clusters(src).collect()}
    assert got == want


def test_chain_needs_several_rounds(spark):
    # a path a-b-c-...: each link shares one made-up group id
    members = [(f"g{i}", f"n{i:02d}") for i in range(20)] + [(f"g{i}", f"n{i + 1:02d}") for i in range(20)]
    m = spark.createDataFrame(members, "group string, node string")
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(21)] + [("lonely",)], "node string")
    got = {r.node: r.component for r in graph.connected_components(nodes, graph.star_edges(m)).collect()}
    assert got["lonely"] == "lonely"
    assert {v for k, v in got.items() if k != "lonely"} == {"n00"}


def test_approx_distinct_within_error(spark):
    src = read_source(spark, data_dir("sf0.01"))
    exact = {
        r.state: r
        for r in src.groupBy("state").agg(
            F.count_distinct("vin").alias("vins"),
            F.count_distinct("persistent_id").alias("persons"),
            F.count_distinct("household_id").alias("households"),
        ).collect()
    }
    got = approx.approx_distinct_by_state(src).collect()
    assert {r.state for r in got} == set(exact)
    for r in got:
        for col in ("vins", "persons", "households"):
            t = exact[r.state][col]
            assert abs(r[col] - t) <= 0.05 * t + 1, (r.state, col, r[col], t)


def test_quantiles_within_error(spark):
    src = read_source(spark, data_dir("sf0.01"))
    rows = src.where(F.col("auto_manufacturer_code").isNotNull() & F.col("auto_year").rlike("^-?[0-9]+$")).select(
        "auto_manufacturer_code", F.col("auto_year").cast("int").alias("y")
    ).collect()
    years = {}
    for r in rows:
        years.setdefault(r.auto_manufacturer_code, []).append(r.y)
    for r in approx.approx_model_year_quantiles(src).collect():
        ys = years[r.auto_manufacturer_code]
        n = len(ys)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(y <= v for y in ys) >= (q - 0.01) * n
            assert sum(y < v for y in ys) <= (q + 0.01) * n


def test_frequent_models(spark):
    src = read_source(spark, data_dir("odd"))
    n = src.count()
    counts = {r[0]: r[1] for r in src.groupBy("auto_make_model_code").count().collect() if r[0] is not None}
    got = {r.auto_make_model_code: r.est_rows for r in approx.approx_frequent_models(src).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n


def test_sample_by_state(spark):
    src = read_source(spark, data_dir("sf0.1"))
    sample = approx.sample_records_by_state(src, seed=7)
    assert sample.exceptAll(src).count() == 0  # every kept row is an input row, never more often
    totals = {r[0]: r[1] for r in src.groupBy("state").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("state").count().collect()}
    for state, n in totals.items():
        k = kept.get(state, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 3, (state, k, n)
    again = approx.sample_records_by_state(src, seed=7)
    assert again.count() == sample.count() and again.exceptAll(sample).count() == 0


def test_fuel_imputation_beats_majority(spark):
    src = read_source(spark, data_dir("sf0.01"))
    acc, base = impute.holdout_accuracy(build_dimension(src, ENTITY_SPECS["dim_vehicle"]))
    assert acc >= base + 0.05, (acc, base)
    out = impute.fuel_code_imputation(build_dimension(src, ENTITY_SPECS["dim_vehicle"]))
    missing = build_dimension(src, ENTITY_SPECS["dim_vehicle"]).where(F.col("vehicle_fuel_code").isNull())
    assert out.count() == missing.count()
    assert out.where(F.col("predicted_fuel_code").isNull()).count() == 0
