"""Joins with per-key aggregates are split when half of all rows have one key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from autostar.operators.graph import star_edges, with_component_size
from autostar.operators.literal import weighted_fact

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
ROWS = 60_000


@pytest.fixture
def small_partitions(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_PARTITIONS}
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def half_hot(spark, **columns):
    key = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(0, ROWS, 1, 16).select(*((key if isinstance(c, str) else c).alias(n) for n, c in columns.items()))


def rows_and_plan(df):
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_component_sizes(spark, small_partitions):
    components = half_hot(spark, node=F.sha2(F.col("id").cast("string"), 256), component="hot")
    rows, plan = rows_and_plan(with_component_size(components))
    assert "skew=true" in plan
    assert {(r.component == "hot", r["size"]) for r in rows} == {(True, ROWS // 2), (False, 1)}
    assert len(rows) == ROWS


def test_links_to_the_smallest_member(spark, small_partitions):
    rows, plan = rows_and_plan(star_edges(half_hot(spark, group="hot", node=F.col("id"))))
    assert "skew=true" in plan
    assert sorted((r.u, r.v) for r in rows) == [(i, 0) for i in range(2, ROWS, 2)]


def test_literal_weights(spark, small_partitions):
    own = F.sha2(F.col("id").cast("string"), 256)
    source = half_hot(
        spark, persistent_id=own, vin=own, household_id="hot", fips_state_county_code=own, address_id=own,
        full_address=F.lit("1 Main"), first_seen_date=F.lit("20200101"), last_seen_date=F.lit("20200101"),
    )
    rows, plan = rows_and_plan(weighted_fact(source))
    assert "skew=true" in plan
    assert {(r.household_id == "hot", int(r.fact_rows)) for r in rows} == {(True, ROWS // 2), (False, 1)}
    assert len(rows) == ROWS
