"""Physical plans: no Python in the hot path, no single-task windows over rows,
filters and column pruning reaching the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from autostar.functions.columns import is_iso_date, parse_date_lenient
from autostar.operators import fact, reports
from autostar.operators.dimensions import ENTITY_SPECS, choose_grain_rows
from autostar.operators.keys import asc, with_source_position
from autostar.plans import jobs
from autostar.plans.star import ensure_star
from autostar.sources.snapshot import read_source
from conftest import data_dir

SCALE = "sf0.001"


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    ["top_states", "rank_by_home_value", "vehicles_per_household", "integrity_audit", "value_validation",
     "staging_profile", "vin_resale_history", "fact_fanout_estimate", "feed_quarantine", "refresh_dim_contact"],
)
def test_no_python_in_plans(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir(SCALE)))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_dimension_choice_limits_before_shuffle(spark):
    src = read_source(spark, data_dir(SCALE))
    text = plan(choose_grain_rows(src, ENTITY_SPECS["dim_household"]))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "SinglePartition" not in text
    assert "PushedFilters: [IsNotNull(household_id)]" in text
    assert "ReadSchema: struct<household_id:string,home_owner_renter:string" in text
    assert "vin:string" not in text


def test_key_numbering_is_a_range_sort(spark):
    src = read_source(spark, data_dir(SCALE))
    chosen = choose_grain_rows(src, ENTITY_SPECS["dim_vehicle"])
    text = plan(chosen.orderBy(*asc(["vin"])))
    assert "rangepartitioning" in text
    assert "SinglePartition" not in text


def test_fact_measures_have_no_global_window(spark):
    star = ensure_star(spark, data_dir(SCALE)).tables()
    src = with_source_position(read_source(spark, data_dir(SCALE)))
    resolved = fact.resolve_keys(fact.qualifying_records(src), star)
    text = plan(fact.add_measures(resolved, 1))
    assert "SinglePartition" not in text
    assert "windowspecdefinition(dim_household_key" in text.replace(" ", "")


def test_reports_aggregate_before_joining(spark):
    star = ensure_star(spark, data_dir(SCALE)).tables()
    text = plan(reports.top_states(star))
    # the fact is reduced per address key before it meets the address dimension
    tree = text.split("\n\n")[0]
    join_line = next(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    assert any("HashAggregate" in line for line in tree.splitlines()[join_line:])
    assert "ReadSchema: struct<dim_address_key:bigint,total_vehicles_global:bigint>" in text


def test_neighbours_are_found_without_broadcasts(spark):
    assert "BroadcastExchange" not in plan(jobs.nearest_households(spark, data_dir(SCALE)))


def test_fact_joins_growing_dimensions_without_broadcasts(spark):
    star = ensure_star(spark, data_dir(SCALE)).tables()
    records = fact.qualifying_records(with_source_position(read_source(spark, data_dir(SCALE))))
    text = plan(fact.resolve_keys(records, star))
    assert "BroadcastExchange" not in text and "SortMergeJoin" in text


def test_dates_are_read_without_a_pattern(spark):
    text = plan(spark.range(1).selectExpr("string(id) as d").select(parse_date_lenient("d"), is_iso_date("d")))
    assert "gettimestamp" not in text.lower() and "to_date" not in text.lower()
