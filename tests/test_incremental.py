"""A stored star brought up to date with change batches; the literal star."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from autostar.plans.star import LITERAL_FACT, StarStore, build_literal_star, build_star, open_star, refresh_star
from autostar.sources.snapshot import read_source
from autostar.sources.storage import load_table
from conftest import data_dir

SCALE = "sf0.001"


def test_refresh_star_keeps_keys_and_recomputes_measures(spark):
    base = tempfile.mkdtemp(prefix="refresh-")
    root, out = os.path.join(base, "star"), os.path.join(base, "star-refreshed")
    build_star(spark, read_source(spark, data_dir(SCALE)), root)
    changes = load_table(spark, data_dir(SCALE), "record_changes")
    counts = {r.table_name: r.row_count for r in refresh_star(spark, root, changes, out).collect()}
    before, after = open_star(spark, root), StarStore(spark, out).tables()

    old_fact = before["fact_vehicle_ownership"]
    new_fact = after["fact_vehicle_ownership"]
    n_old, n_new = old_fact.count(), new_fact.count()
    assert counts["fact_vehicle_ownership"] == n_new > n_old
    assert sorted(r[0] for r in new_fact.select("fact_key").collect()) == list(range(1, n_new + 1))
    assert new_fact.where(F.col("total_vehicles_global") != n_new).count() == 0
    # existing rows keep their keys and references
    cols = ["fact_key", "dim_vehicle_key", "dim_person_key", "dim_household_key", "dim_date_first_key"]
    assert old_fact.select(*cols).exceptAll(new_fact.select(*cols)).count() == 0
    # ranks equal a plain window over the refreshed fact
    years = after["dim_vehicle"].select(F.col("vehicle_key").alias("dim_vehicle_key"), "auto_year")
    w = Window.partitionBy("dim_household_key").orderBy(F.col("auto_year").desc_nulls_first())
    check = new_fact.join(years, "dim_vehicle_key").withColumn("want", F.rank().over(w))
    assert check.where(F.col("want") != F.col("vehicle_rank_in_household")).count() == 0
    # dimension keys of known grains never move
    for dim, key in (("dim_household", "household_key"), ("dim_vehicle", "vehicle_key")):
        grain = "household_id" if dim == "dim_household" else "vin"
        old = before[dim].select(grain, key)
        assert old.exceptAll(after[dim].select(grain, key)).count() == 0


def test_literal_star(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="literal-"), "star")
    src = read_source(spark, data_dir(SCALE))
    counts = {r.table_name: int(r.row_count) for r in build_literal_star(spark, src, root).collect()}
    assert counts["dim_household"] == src.where(F.col("household_id").isNotNull()).count()
    assert counts["dim_vehicle"] == src.where(F.col("vin").isNotNull()).count()
    stored = StarStore(spark, root).read(LITERAL_FACT)
    assert counts[LITERAL_FACT] == int(stored.agg(F.sum("fact_rows")).first()[0])
