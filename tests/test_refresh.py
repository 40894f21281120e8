"""Change batches: the one-pass refresh equals applying batches one by one."""

from __future__ import annotations

import pandas as pd
import pytest

from autostar.operators.dimensions import ENTITY_SPECS, build_dimension
from autostar.operators.refresh import change_batch_summary, refresh_date_dimension, refresh_dimension
from autostar.sources.snapshot import read_source
from autostar.sources.storage import load_table
from conftest import data_dir

SCALE = "sf0.001"


def _na(v):
    return None if pd.isna(v) else v


def _seen_key(row):
    d = row["_seen"]
    return (0, -d.toordinal()) if d is not None else (1, 0)


def _choose(rows: list[dict], spec) -> dict:
    def key(r):
        attrs = []
        for c in spec.columns:
            v = r[c]
            attrs.append((1, "") if v is None else (0, v))
        return (_seen_key(r), attrs)

    return min(rows, key=key)


def _brute_force(spark, spec):
    """Apply batches in order, in plain Python, starting from the stored dimension."""
    import datetime

    src = read_source(spark, data_dir(SCALE))
    dim = build_dimension(src, spec).toPandas()
    table = {tuple(_na(r[g]) for g in spec.grain): {c: _na(r[c]) for c in spec.output_columns} for _, r in dim.iterrows()}
    changes = load_table(spark, data_dir(SCALE), "record_changes")
    projected = spec.project(changes, changes.batch_id, changes.last_seen_date).toPandas()
    for batch_id in sorted(projected.batch_id.unique()):
        rows = projected[projected.batch_id == batch_id]
        groups: dict = {}
        for _, r in rows.iterrows():
            rec = {c: _na(r[c]) for c in spec.columns}
            try:
                rec["_seen"] = datetime.date.fromisoformat(r["last_seen_date"]) if isinstance(r["last_seen_date"], str) and len(r["last_seen_date"]) == 10 else None
            except ValueError:
                rec["_seen"] = None
            groups.setdefault(tuple(rec[g] for g in spec.grain), []).append(rec)
        top = max(v[spec.key] for v in table.values()) if table else 0
        new = []
        for grain, recs in groups.items():
            chosen = _choose(recs, spec)
            if grain in table:
                if spec.change_type == 1:
                    table[grain] = {spec.key: table[grain][spec.key], **{c: chosen[c] for c in spec.columns}}
            else:
                new.append((grain, chosen))
        new.sort(key=lambda t: [((1, "") if v is None else (0, v)) for v in t[0]])
        for i, (grain, chosen) in enumerate(new, start=1):
            table[grain] = {spec.key: top + i, **{c: chosen[c] for c in spec.columns}}
    return table


def _normalize(v):
    if isinstance(v, float) and v != v:
        return None
    return v


@pytest.mark.parametrize("name", ["dim_household", "dim_vehicle", "dim_contact", "dim_geography", "dim_address"])
def test_refresh_equals_batch_by_batch(spark, name):
    spec = ENTITY_SPECS[name]
    src = read_source(spark, data_dir(SCALE))
    changes = load_table(spark, data_dir(SCALE), "record_changes")
    got = refresh_dimension(build_dimension(src, spec), changes, spec).collect()
    want = _brute_force(spark, spec)
    got_map = {tuple(r[g] for g in spec.grain): {c: _normalize(r[c]) for c in spec.output_columns} for r in got}
    assert len(got) == len(got_map)
    assert got_map.keys() == want.keys()
    for k, v in want.items():
        assert got_map[k] == {c: _normalize(x) for c, x in v.items()}, k
    keys = sorted(r[spec.key] for r in got)
    assert keys == list(range(1, len(keys) + 1))


def test_refresh_twice_changes_nothing(spark):
    spec = ENTITY_SPECS["dim_household"]
    src = read_source(spark, data_dir(SCALE))
    changes = load_table(spark, data_dir(SCALE), "record_changes")
    once = refresh_dimension(build_dimension(src, spec), changes, spec)
    doubled = refresh_dimension(build_dimension(src, spec), changes.unionByName(changes), spec)
    assert sorted(once.collect()) == sorted(doubled.collect())


def test_refresh_date_adds_only_new_dates(spark):
    from autostar.operators.dimensions import build_date_dimension

    src = read_source(spark, data_dir(SCALE))
    changes = load_table(spark, data_dir(SCALE), "record_changes")
    base = build_date_dimension(src)
    refreshed = refresh_date_dimension(base, changes)
    assert refreshed.select("date_key").distinct().count() == refreshed.count()
    assert base.join(refreshed, list(base.columns), "left_anti").count() == 0


def test_change_batch_summary_adds_up(spark):
    spec = ENTITY_SPECS["dim_household"]
    src = read_source(spark, data_dir(SCALE))
    changes = load_table(spark, data_dir(SCALE), "record_changes")
    out = change_batch_summary(build_dimension(src, spec), changes, spec).collect()
    assert [r.batch_id for r in out] == sorted(r.batch_id for r in out)
    assert sum(r.batch_rows for r in out) == changes.count()
    for r in out:
        assert r.new_households + r.changed_households + r.unchanged_households == r.households
        assert min(r.new_households, r.changed_households, r.unchanged_households) >= 0
