"""Build, interrupted build, restart, failures and empty input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from autostar.operators.dimensions import CONFORMED
from autostar.plans import star
from autostar.plans.star import STAGING, STAR_TABLES, StarStore, build_star, open_star, resume_star
from autostar.sources.schema import SchemaError
from autostar.sources.snapshot import InvalidSourceValues, fingerprint, read_source
from autostar.sources.storage import write_json
from conftest import data_dir
from fixtures import GOLDEN_ROWS, records


def _snapshot(tables):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in tables.items()}


def _files(root):
    out = {}
    for dirpath, _, files in os.walk(root):
        for f in files:
            p = os.path.join(dirpath, f)
            if "_state" not in p:
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_resume_completes_and_is_idempotent(spark):
    src = read_source(spark, data_dir("sf0.001"))
    full_root = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    build_star(spark, src, full_root)
    expected = _snapshot(open_star(spark, full_root))

    root = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    build_star(spark, src, root)
    # Simulate a crash: one table lost its commit, another is half way, the fact is gone.
    os.remove(os.path.join(root, "dim_person", "_SUCCESS"))
    store = StarStore(spark, root)
    marker = os.path.join(root, "_state", "dim_vehicle.json")
    write_json(spark, marker, {**store.state("dim_vehicle"), "status": "writing"})
    # and a marker damaged on disk
    with open(os.path.join(root, "_state", "dim_address.json"), "a") as fh:
        fh.write("garbage")
    os.rename(os.path.join(root, "fact_vehicle_ownership"), os.path.join(root, "fact_gone"))

    counts = {r.table_name: r.row_count for r in resume_star(spark, src, root).collect()}
    assert _snapshot(open_star(spark, root)) == expected
    assert counts == {t: len(rows) for t, rows in expected.items()}
    assert not os.path.exists(store.path(STAGING))

    before = _files(root)
    resume_star(spark, src, root)
    assert _files(root) == before


def test_resume_leaves_a_running_build_alone(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="star-")
    source = records(spark, GOLDEN_ROWS).localCheckpoint()
    expected = _snapshot(star.build_source(spark, source, f"{base}/whole", reuse=False).tables())

    seen = {}

    def build_and_resume(spark, source, root):
        """A build that has its staging and one dimension when another application resumes."""
        store, source_id = StarStore(spark, root), fingerprint(star.stage_snapshot(source))
        store.write(STAGING, source, source_id, CONFORMED)
        whole = star.build_source(spark, source, f"{base}/whole", reuse=True)
        store.write("dim_person", whole.read("dim_person"), source_id, CONFORMED)
        before = _files(root)
        monkeypatch.setattr(star, "resume_star", resume_star)
        seen["resumed"] = star.build_source(spark, source, f"{base}/shared", reuse=True, resume=True)
        assert _files(root) == before
        return resume_star(spark, source, root)

    monkeypatch.setattr(star, "resume_star", build_and_resume)
    built = star.build_source(spark, source, f"{base}/shared", reuse=False)
    assert built.root != seen["resumed"].root
    assert _snapshot(built.tables()) == _snapshot(seen["resumed"].tables()) == expected


def test_resume_copies_what_a_stopped_build_completed(spark, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    base, source = tempfile.mkdtemp(prefix="star-"), records(spark, GOLDEN_ROWS).localCheckpoint()
    expected = _snapshot(star.build_source(spark, source, f"{base}/whole", reuse=False).tables())
    with monkeypatch.context() as stopped, pytest.raises(RuntimeError, match="stopped"):
        stopped.setattr(star, "build_fact", fail)
        star.build_source(spark, source, f"{base}/cut", reuse=False)
    before = _files(f"{base}/cut")
    monkeypatch.setattr(star, "build_dimension", fail)
    assert _snapshot(star.build_source(spark, source, f"{base}/cut", reuse=True, resume=True).tables()) == expected
    after = _files(f"{base}/cut")
    assert {p: t for p, t in after.items() if p in before and "/build-" in p} == {p: t for p, t in before.items() if "/build-" in p}


def test_rerun_writes_identical_tables(spark):
    src = read_source(spark, data_dir("odd"))
    root = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    build_star(spark, src, root)
    first = _snapshot(open_star(spark, root))
    build_star(spark, src, root)
    assert _snapshot(open_star(spark, root)) == first


def test_bad_first_seen_date_fails_before_writing(spark):
    rows = list(GOLDEN_ROWS)
    rows[0] = rows[0][:14] + ("bad",) + rows[0][15:]
    root = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    with pytest.raises(InvalidSourceValues):
        build_star(spark, records(spark, rows), root)
    assert not any(os.path.exists(os.path.join(root, t)) for t in STAR_TABLES)


def test_non_integer_year_fails(spark):
    rows = list(GOLDEN_ROWS)
    rows[6] = rows[6][:4] + ("n/a",) + rows[6][5:]
    root = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    with pytest.raises(InvalidSourceValues):
        build_star(spark, records(spark, rows), root)


def test_missing_column_fails(spark):
    src = records(spark, GOLDEN_ROWS).drop("vin")
    with pytest.raises(SchemaError):
        build_star(spark, src, os.path.join(tempfile.mkdtemp(prefix="star-"), "star"))


def test_empty_source(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    counts = build_star(spark, records(spark, []), root).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [(t, 0) for t in STAR_TABLES]
    from autostar.operators import reports

    assert reports.total_vehicles(open_star(spark, root)).first()[0] == 0


def test_tables_readable_after_staging_is_gone(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    build_star(spark, records(spark, GOLDEN_ROWS), root)
    assert not os.path.exists(os.path.join(root, STAGING))
    fact = open_star(spark, root)["fact_vehicle_ownership"]
    assert fact.agg(F.count(F.lit(1))).first()[0] == 6


def test_register_star_touches_only_its_tables(spark):
    from autostar.plans.star import register_star

    root = os.path.join(tempfile.mkdtemp(prefix="star-"), "star")
    build_star(spark, records(spark, GOLDEN_ROWS), root)
    spark.sql("CREATE DATABASE IF NOT EXISTS ownership_test")
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("unrelated_view")
    spark.sql("CREATE TABLE IF NOT EXISTS ownership_test.unrelated (x int) USING parquet")
    current = spark.catalog.currentDatabase()
    try:
        names = register_star(spark, root, "ownership_test", make_current=True)
        assert names == [f"ownership_test.{t}" for t in STAR_TABLES]
        listed = {r.tableName for r in spark.sql("SHOW TABLES IN ownership_test").collect() if not r.isTemporary}
        assert listed == set(STAR_TABLES) | {"unrelated"}
        assert spark.table("fact_vehicle_ownership").count() == 6
    finally:
        spark.catalog.setCurrentDatabase(current)
