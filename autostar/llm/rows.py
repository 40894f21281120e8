"""An identity for every row of a table, whatever its own ids say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.sources.storage import new_work_path

_INDEX_BITS = 40  # low bits of a row's number that hold its place in the file


def numbered(table: DataFrame, label: str) -> DataFrame:
    """A stored copy of ``table`` with its columns inside ``document`` and a different number for each ``row``.

    As the copy is stored, a row keeps its number however often it is read, also after the loss of an
    executor; and no column of the table can clash with those that an operator adds.
    """
    path = new_work_path(table.sparkSession, label)
    table.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("document")).write.parquet(path)
    return table.sparkSession.read.parquet(path)


def stored_rows(documents: DataFrame) -> DataFrame:
    """Like :func:`numbered`, without a copy, for a table just as ``spark.read.parquet`` opened it.

    ``row`` is made of the file's place in the order of file names and the row's place in its file, which stay the same
    however often the files are read.
    """
    place = documents.metadataColumn("_metadata")
    files = sorted(r[0] for r in documents.select(place["file_path"]).distinct().collect())
    numbers = documents.sparkSession.createDataFrame(list(enumerate(files)), "number bigint, file string")
    document = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    rows = documents.select(place["file_path"].alias("file"), place["row_index"].alias("index"), document)
    row = F.shiftleft("number", _INDEX_BITS).bitwiseOR(F.col("index")).alias("row")
    return rows.join(F.broadcast(numbers), "file").select(row, "document")


def without_rows(rows: DataFrame, gone: DataFrame, label: str) -> DataFrame:
    """``rows`` but for those whose ``row`` is in ``gone``.

    The numbers in ``gone`` are stored first. Spark then knows how few they are, and need not shuffle whole documents to drop them.
    """
    path = new_work_path(rows.sparkSession, label)
    gone.select("row").write.parquet(path)
    return rows.join(rows.sparkSession.read.parquet(path), "row", "left_anti")
