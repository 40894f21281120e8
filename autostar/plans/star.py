"""Building, resuming and opening the stored star.

A star lives in one folder: one Parquet table per dimension and fact, a
``staging`` snapshot that exists only during a build, and ``_state`` markers.
Each table is written whole by one Spark job and then marked done with the
fingerprint of the delivery it came from. A build therefore never leaves a
table that mixes two runs, and a restart keeps exactly the tables that are
already complete for the same delivery.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autostar.operators.dimensions import CONFORMED, ENTITY_SPECS, LITERAL, build_date_dimension, build_dimension
from autostar.operators.fact import build_fact, refresh_fact
from autostar.operators.keys import SOURCE_POSITION, with_source_position
from autostar.operators.literal import weighted_fact
from autostar.operators.refresh import refresh_date_dimension, refresh_dimension
from autostar.sources.snapshot import (
    buildability_checks,
    check_buildable,
    fingerprint,
    read_source,
    read_source_table,
    stage_snapshot,
)
from autostar.sources.storage import delete_path, is_committed, qualified, read_json, write_json

DIMENSIONS = (
    "dim_household",
    "dim_person",
    "dim_address",
    "dim_vehicle",
    "dim_contact",
    "dim_geography",
    "dim_date",
)
FACT = "fact_vehicle_ownership"
STAR_TABLES = (*DIMENSIONS, FACT)
STAGING = "staging"
FORMAT_VERSION = 1

COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


class StarStore:
    """Paths and commit markers of one stored star."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _marker(self, table: str) -> str:
        return f"{self.root}/_state/{table}.json"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def tables(self) -> Mapping[str, DataFrame]:
        """The star's tables by name, each opened on first use."""
        return _OpenedOnUse(self, STAR_TABLES)

    def state(self, table: str) -> dict | None:
        return read_json(self.spark, self._marker(table))

    def is_done(self, table: str, source_id: str, mode: str) -> bool:
        st = self.state(table)
        return bool(
            st
            and st.get("status") == "done"
            and st.get("source") == source_id
            and st.get("mode") == mode
            and st.get("version") == FORMAT_VERSION
            and is_committed(self.spark, self.path(table))
        )

    def write(self, table: str, df: DataFrame, source_id: str, mode: str, checks=()) -> dict:
        """Replace one table: mark it in progress, write it whole, mark it done.

        Returns the row count and any ``checks`` aggregates, observed while the
        rows were written (no second pass).
        """
        state = {"status": "writing", "source": source_id, "mode": mode, "version": FORMAT_VERSION}
        write_json(self.spark, self._marker(table), state)
        written = Observation(f"rows_{table}_{uuid.uuid4().hex}")
        observed = df.observe(written, F.count(F.lit(1)).alias("rows"), *checks)
        observed.write.mode("overwrite").parquet(self.path(table))
        metrics = dict(written.get)
        write_json(self.spark, self._marker(table), {**state, "status": "done", "rows": int(metrics["rows"])})
        return metrics

    def row_count(self, table: str) -> int:
        st = self.state(table) or {}
        if "rows" in st:
            return int(st["rows"])
        return self.read(table).count()

    def drop_staging(self) -> None:
        write_json(self.spark, self._marker(STAGING), {"status": "dropped"})
        delete_path(self.spark, self.path(STAGING))

    def counts_frame(self) -> DataFrame:
        rows = [(t, self.row_count(t)) for t in STAR_TABLES]
        return self.spark.createDataFrame(rows, COUNTS_SCHEMA)


class _OpenedOnUse(Mapping):
    def __init__(self, store: StarStore, names):
        self._store, self._names, self._open = store, tuple(names), {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = self._store.read(name)
        return self._open[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def default_star_root(spark: SparkSession, data_dir: str) -> str:
    """Star folder for a delivery folder, below the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:16]
    return f"{warehouse}/autostar/star-{tag}"


def _build(store: StarStore, source: DataFrame, mode: str, keep_done: bool) -> DataFrame:
    spark = store.spark
    source = stage_snapshot(source)
    source_id = fingerprint(source)
    todo = [t for t in STAR_TABLES if not (keep_done and store.is_done(t, source_id, mode))]
    if not todo:
        if keep_done and (store.state(STAGING) or {}).get("status") != "dropped":
            store.drop_staging()
        return store.counts_frame()

    work: list[str] = []
    try:
        observed = None
        if not (keep_done and store.is_done(STAGING, source_id, mode)):
            observed = store.write(STAGING, source, source_id, mode, checks=buildability_checks())
        staging = with_source_position(store.read(STAGING))
        check_buildable(staging, observed)

        def build_one(name: str) -> None:
            if name == "dim_date":
                dim = build_date_dimension(staging)
            else:
                dim = build_dimension(staging, ENTITY_SPECS[name], mode, work)
            store.write(name, dim, source_id, mode)

        # The dimensions only read staging, so their jobs run side by side.
        pending = [name for name in DIMENSIONS if name in todo]
        if pending:
            with ThreadPoolExecutor(max_workers=len(pending)) as pool:
                for done in [pool.submit(build_one, name) for name in pending]:
                    done.result()
        if FACT in todo:
            dims = {name: store.read(name) for name in DIMENSIONS}
            store.write(FACT, build_fact(staging, dims, work), source_id, mode)
        store.drop_staging()
    finally:
        for path in work:
            delete_path(spark, path)
    return store.counts_frame()


def build_star(spark: SparkSession, source: DataFrame, root: str, mode: str = CONFORMED) -> DataFrame:
    """Full refresh: stage, write seven dimensions and the fact, drop staging.

    Returns ``(table_name, row_count)`` for the eight written tables. Fails
    before writing any star table when a first-seen date or model year is
    malformed.
    """
    if mode != CONFORMED:
        raise ValueError("the stored star is conformed; literal results are computed by autostar.operators.literal")
    return _build(StarStore(spark, root), source, mode, keep_done=False)


def resume_star(spark: SparkSession, source: DataFrame, root: str, mode: str = CONFORMED) -> DataFrame:
    """Finish an interrupted build: keep tables complete for this delivery,
    rebuild missing, partial or outdated ones, then drop staging.

    The builders are deterministic, so the result equals one uninterrupted run.
    """
    return _build(StarStore(spark, root), source, mode, keep_done=True)


_ROOT_LOCKS: dict[str, threading.Lock] = {}
_ROOT_LOCKS_GUARD = threading.Lock()


def _root_lock(root: str) -> threading.Lock:
    with _ROOT_LOCKS_GUARD:
        return _ROOT_LOCKS.setdefault(root, threading.Lock())


def build_delivery(spark: SparkSession, data_dir: str, reuse: bool, resume: bool = False) -> StarStore:
    """The stored star of a delivery folder, built in a folder of its own and then published.

    Stars are kept by the delivery's identity, so a replaced delivery gets a new star. A build never touches the
    files of another one; publishing it switches one small file. With ``reuse`` a published star is
    returned as it is. With ``resume`` the tables that the last unfinished build completed are copied into the new
    one. That build may still be running, as its own files are only read.
    """
    return build_source(spark, read_source(spark, data_dir), default_star_root(spark, data_dir), reuse, resume)


def _copy_done(stopped: StarStore, store: StarStore, source_id: str) -> None:
    """Copy the tables that another build of the same source has completed; a build writes each table once."""
    for name in STAR_TABLES:
        if stopped.is_done(name, source_id, CONFORMED):
            store.write(name, stopped.read(name), source_id, CONFORMED)


def build_source(spark: SparkSession, source: DataFrame, base: str, reuse: bool, resume: bool = False) -> StarStore:
    """Like :func:`build_delivery`, for any source rows; their stars are kept below ``base``."""
    area = f"{base}/{fingerprint(stage_snapshot(source))}"
    published = read_json(spark, f"{area}/published.json")
    if reuse and published:
        return StarStore(spark, published["root"])
    started = read_json(spark, f"{area}/started.json")
    root = f"{area}/build-{uuid.uuid4().hex}"
    if resume and started and started != published:
        _copy_done(StarStore(spark, started["root"]), StarStore(spark, root), fingerprint(stage_snapshot(source)))
    write_json(spark, f"{area}/started.json", {"root": root})
    resume_star(spark, source, root)
    write_json(spark, f"{area}/published.json", {"root": root})
    return StarStore(spark, root)


def ensure_star(spark: SparkSession, data_dir: str, resume: bool = False) -> StarStore:
    """The published star of a delivery folder, built when there is none.

    Calls from several threads of one application build a given star once.
    """
    with _root_lock(default_star_root(spark, data_dir)):
        return build_delivery(spark, data_dir, reuse=True, resume=resume)


def open_star(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """Read a stored star from its folder, e.g. in a later session."""
    return StarStore(spark, root).tables()


def refresh_star(spark: SparkSession, root: str, changes: DataFrame, out_root: str) -> DataFrame:
    """Apply change batches to the star stored at ``root``, writing the result
    to ``out_root``: dimensions by their change type (type 1 overwrite, type 0
    append only, dates append only), then the fact with existing keys kept, the
    qualifying change records appended and all measures recomputed.

    Returns ``(table_name, row_count)`` of the refreshed star. Parquet tables
    cannot be rewritten while they are read, so the refreshed star goes to a
    new folder; readers switch to it once it is complete.
    """
    source = StarStore(spark, root)
    target = StarStore(spark, out_root)
    # A finished table counts only for this base star and these changes.
    base = (source.state(FACT) or {}).get("source")
    changes_id = f"{base}-{fingerprint(changes)}"
    mode = "refresh"
    work: list[str] = []
    try:
        def refresh_one(name: str) -> None:
            if target.is_done(name, changes_id, mode):
                return
            dim = source.read(name)
            if name == "dim_date":
                out = refresh_date_dimension(dim, changes)
            else:
                out = refresh_dimension(dim, changes, ENTITY_SPECS[name], work)
            target.write(name, out, changes_id, mode)

        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            for done in [pool.submit(refresh_one, name) for name in DIMENSIONS]:
                done.result()
        if not target.is_done(FACT, changes_id, mode):
            dims = {name: target.read(name) for name in DIMENSIONS}
            fact = refresh_fact(source.read(FACT), with_source_position(changes), dims, work)
            target.write(FACT, fact, changes_id, mode)
    finally:
        for path in work:
            delete_path(spark, path)
    return target.counts_frame()


LITERAL_FACT = "fact_vehicle_ownership_literal"
LITERAL_TABLES = (*DIMENSIONS, LITERAL_FACT)
LITERAL_COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.DecimalType(38, 0))]
)


def build_literal_star(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """The literal star (every qualifying source row kept), stored at ``root``.

    The six entity dimensions keep one row per qualifying source row; the date
    dimension is the usual one. The fact is stored in weighted form (one row
    per qualifying source row with the number of literal fact rows it stands
    for), since the literal fact itself grows with the product of key
    frequencies. Returns ``(table_name, row_count)`` where the fact's count is
    the number of literal fact rows, as ``decimal(38,0)``.
    """
    store = StarStore(spark, root)
    source = stage_snapshot(source)
    source_id = fingerprint(source)
    mode = LITERAL
    work: list[str] = []
    try:
        observed = store.write(STAGING, source, source_id, mode, checks=buildability_checks())
        staging = with_source_position(store.read(STAGING))
        check_buildable(staging, observed)

        def build_one(name: str) -> None:
            if name == "dim_date":
                dim = build_date_dimension(staging)
            else:
                dim = build_dimension(staging, ENTITY_SPECS[name], LITERAL, work)
            store.write(name, dim, source_id, mode)

        with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
            for done in [pool.submit(build_one, name) for name in DIMENSIONS]:
                done.result()
        store.write(LITERAL_FACT, weighted_fact(staging.drop(SOURCE_POSITION)), source_id, mode)
        store.drop_staging()
    finally:
        for path in work:
            delete_path(spark, path)
    fact_rows = store.read(LITERAL_FACT).agg(F.sum("fact_rows")).first()[0] or 0
    rows = [(t, Decimal(store.row_count(t))) for t in DIMENSIONS] + [(LITERAL_FACT, Decimal(fact_rows))]
    return spark.createDataFrame(rows, LITERAL_COUNTS_SCHEMA)


def register_star(
    spark: SparkSession, root: str, database: str, tables=STAR_TABLES, make_current: bool = False
) -> list[str]:
    """Expose a stored star in the session catalog as ``database.<table>``.

    Creates the database if needed and (re)points only the star's own table
    names at their folders; other tables of the database are left alone. The
    tables are external, so dropping them never deletes the stored files.
    With ``make_current`` the database becomes the session's current one, so
    reports can name tables bare. Returns the registered names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table in tables:
        name = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        location = StarStore(spark, root).path(table).replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
        names.append(f"{database}.{table}")
    if make_current:
        spark.catalog.setCurrentDatabase(database)
    return names


def build_star_by_name(spark: SparkSession, source_name: str, database: str) -> DataFrame:
    """Build the star from a catalog table and open its tables to queries by name in ``database``.

    Tables of an earlier build are replaced under their names once the new star is complete; other tables stay.
    Returns ``(table_name, column_count, row_count)`` as found under each name.
    """
    source = read_source_table(spark, source_name)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/autostar/by-name/{uuid.uuid4().hex}"
    build_star(spark, source, root)
    tables = {name: spark.table(name) for name in register_star(spark, root, database)}
    rows = [(name.rsplit(".", 1)[1], len(df.columns), df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")


def describe_star(spark: SparkSession, database: str, tables=STAR_TABLES) -> DataFrame:
    """Columns and types of the registered star tables, from the catalog."""
    rows = []
    for table in tables:
        for i, col in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, col.name.lower(), i, col.dataType))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")
