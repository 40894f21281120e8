"""Shared fixtures: one local Spark session and DuckDB over the test tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest

TABLES = ("vehicle_records", "record_changes", "feed_lines", "code_dictionary", "owner_enquiries", "record_deletions")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from autostar.session import get_session

    scratch = tempfile.mkdtemp(prefix="autostar-test-")
    session = get_session(
        "local[8]",
        app_name="autostar-tests",
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(scale: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, sql: str, scale: str, ordered: bool = False):
    """The Spark result equals the DuckDB statement's result as a multiset
    (or as a sequence when ``ordered``); doubles compared to six places."""
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(scale)
    cur = con.execute(sql)
    want = cur.fetchall()
    cols = [d[0] for d in cur.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalized_rows(got), normalized_rows(want)
        assert len(g) == len(w), (len(g), len(w))
        for a, b in zip(g, w):
            assert a == b, (a, b)
