"""Schema checks, the typed snapshot and the fact preview."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from autostar.operators import reports
from autostar.plans import jobs
from autostar.sources.schema import SOURCE_NAMES, SchemaError, conform_source, schema_report
from autostar.sources.storage import load_table
from conftest import data_dir
from fixtures import GOLDEN_ROWS, records


def test_schema_report_on_delivered_table(spark):
    rows = schema_report(load_table(spark, data_dir("sf0.001"), "vehicle_records").schema)
    assert len(rows) == 56
    assert [r for r in rows if r[3] != "ok"] == [("delivered_at", None, "timestamp", "extra")]


def test_schema_report_finds_missing_mistyped_and_case(spark):
    src = records(spark, GOLDEN_ROWS)
    odd = src.drop("vin").withColumnRenamed("STATE", "State").withColumn("latitude", F.col("latitude").cast("string"))
    report = {r[0]: r[1:] for r in schema_report(odd.withColumn("Extra_Col", F.lit(1)).schema)}
    assert report["vin"] == ("string", None, "missing")
    assert report["state"] == ("string", "string", "ok")
    assert report["latitude"] == ("double", "string", "type_mismatch")
    assert report["extra_col"] == (None, "int", "extra")


def test_snapshot_keeps_every_row_and_extra_columns(spark):
    src = records(spark, GOLDEN_ROWS + GOLDEN_ROWS).withColumn("Batch_Note", F.lit("x"))
    staged = conform_source(src)
    assert staged.count() == 20
    assert staged.columns == SOURCE_NAMES + ["delivered_at", "batch_note"]


def test_snapshot_fails_on_missing_or_uncarriable_values(spark):
    with pytest.raises(SchemaError):
        conform_source(records(spark, GOLDEN_ROWS).drop("first_seen_date"))
    bad = records(spark, GOLDEN_ROWS).withColumn("length_of_residence", F.lit("ten"))
    with pytest.raises(Exception):
        conform_source(bad).collect()


def test_fact_preview_rows_come_from_the_fact(spark):
    star = jobs._star(spark, data_dir("sf0.001"))
    preview = reports.fact_preview(star)
    assert preview.count() == 10
    assert preview.exceptAll(star["fact_vehicle_ownership"]).count() == 0
    assert preview.columns == star["fact_vehicle_ownership"].columns


def test_source_from_catalog_table(spark):
    from autostar.sources.snapshot import read_source_table

    load_table(spark, data_dir("sf0.001"), "vehicle_records").createOrReplaceTempView("delivered_records")
    src = read_source_table(spark, "delivered_records")
    assert src.columns == SOURCE_NAMES + ["delivered_at"]
    assert src.count() == load_table(spark, data_dir("sf0.001"), "vehicle_records").count()
