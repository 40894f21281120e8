"""Reading deliveries and staging a typed snapshot of them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autostar.functions.columns import is_integer_text, is_iso_date
from autostar.sources.schema import conform_source
from autostar.sources.storage import file_signatures, load_table


class InvalidSourceValues(ValueError):
    """Source values the star cannot be built from."""


def read_source(spark: SparkSession, data_dir: str, table: str = "vehicle_records") -> DataFrame:
    """The delivered source table, checked and typed (see :func:`conform_source`)."""
    return conform_source(load_table(spark, data_dir, table))


def read_source_table(spark: SparkSession, name: str) -> DataFrame:
    """A delivery registered in the catalog (``table`` or ``db.table``), checked and typed."""
    return conform_source(spark.table(name))


def stage_snapshot(source: DataFrame) -> DataFrame:
    """Every source row and column, typed, nothing trimmed or de-duplicated."""
    return conform_source(source)


def buildability_checks() -> list:
    """Counts of values the star cannot be built from: first-seen dates that
    are not real ``yyyy-MM-dd`` dates, and model years that are not integer
    text (or do not fit an int)."""
    return [
        F.count(F.when(F.col("first_seen_date").isNotNull() & ~is_iso_date("first_seen_date"), 1)).alias("dates"),
        F.count(F.when(F.col("auto_year").isNotNull() & ~is_integer_text("auto_year"), 1)).alias("years"),
        F.count(F.when(is_integer_text("auto_year") & F.col("auto_year").try_cast("int").isNull(), 1)).alias("big"),
    ]


def check_buildable(staging: DataFrame, observed: dict | None = None) -> None:
    """Fail before any star table is written when the star cannot be built.

    ``observed`` holds the counts of :func:`buildability_checks` when they
    were already gathered while writing staging; otherwise one pass over the
    two columns computes them.
    """
    bad = observed if observed is not None else staging.agg(*buildability_checks()).first().asDict()
    problems = []
    if bad["dates"]:
        problems.append(f"{bad['dates']} first_seen_date values are not yyyy-MM-dd dates")
    if bad["years"] or bad["big"]:
        problems.append(f"{bad['years'] + bad['big']} auto_year values are not integer text")
    if problems:
        raise InvalidSourceValues("; ".join(problems))


def fingerprint(source: DataFrame) -> str:
    """Identifies a delivery without reading its rows when it is made of files:
    schema plus each input file's path, length and modification time (one
    listing per folder). Other sources are identified by their content: row
    count and two order-independent hashes of all columns.
    """
    digest = hashlib.sha256(source.schema.json().encode())
    if files := source.inputFiles():
        for signature in file_signatures(source.sparkSession, files):
            digest.update(repr(signature).encode())
    else:
        row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in source.columns])
        row = source.agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(row_hash).alias("x"),
            F.sum(F.pmod(row_hash, F.lit(2_147_483_647))).alias("s"),
        ).first()
        digest.update(repr(tuple(row)).encode())
    return digest.hexdigest()[:24]


# Expected-result SQL (DuckDB): the snapshot is the delivery, row for row.
STAGE_SNAPSHOT_SQL = "SELECT * FROM vehicle_records"
