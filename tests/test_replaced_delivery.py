"""Stored results follow the delivery: replaced tables, table folders and folders that gain files."""

from __future__ import annotations

import os

import pytest

from autostar.plans import jobs
from conftest import data_dir


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the first ``rows`` vehicle records (and feed lines) as a delivery of two part files each."""
    records = spark.read.parquet(os.path.join(data_dir("sf0.001"), "vehicle_records.parquet"))
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "feed_lines.parquet"))

    def deliver(rows: int, mode: str = "overwrite", after: int = 0) -> str:
        for name, table in (("vehicle_records", records.orderBy("delivered_at", "vin")), ("feed_lines", lines.orderBy("line_id"))):
            part = table.offset(after).limit(rows)
            part.repartition(2).write.mode(mode).parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return deliver


def test_star_follows_a_replaced_delivery(spark, folder):
    path = folder(400)
    first = jobs.total_vehicles(spark, path).first()[0]
    assert jobs.total_vehicles(spark, path).first()[0] == first
    path = folder(150)
    second = jobs.total_vehicles(spark, path).first()[0]
    assert 0 < second < first
    assert {r.table_name: r.row_count for r in jobs.star_build(spark, path).collect()}["fact_vehicle_ownership"] == second
    assert spark.table("autostar.fact_vehicle_ownership").count() == second


def test_streams_read_folders_new_files_and_replaced_deliveries(spark, folder):
    def vins(path):
        return {r[0] for r in spark.read.parquet(f"{path}/vehicle_records.parquet").select("vin").distinct().collect()} - {None}

    path = folder(300)
    assert {r.vin for r in jobs.stream_new_vins(spark, path).collect()} == vins(path)
    folder(100, "append", 300)
    assert {r.vin for r in jobs.stream_new_vins(spark, path).collect()} == vins(path)
    folder(80)
    assert {r.vin for r in jobs.stream_new_vins(spark, path).collect()} == vins(path)


def test_feed_returns_the_lines_of_this_delivery(spark, folder):
    path = folder(60)
    jobs.feed_ingest(spark, path).collect()
    folder(50, after=60)
    ids = {r[0] for r in spark.read.parquet(f"{path}/feed_lines.parquet").select("line_id").collect()}
    assert {r.line_id for r in jobs.feed_ingest(spark, path).collect()} <= ids
    assert {r.line_id for r in jobs.feed_quarantine(spark, path).collect()} <= ids
