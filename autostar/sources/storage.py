"""Where tables live: shared work folders, table paths and commit markers.

All file access goes through the Hadoop FileSystem of the session, so the same
code works on local disk in tests and on HDFS or object stores on a cluster.
Intermediate tables that cut lineage are written below the folder the session
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _jvm_fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs, jpath


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster configured. Only when none is configured does it
    set one below the session's warehouse folder, which is shared storage on a
    cluster and a local folder in local mode.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one intermediate table of this run."""
    return f"{checkpoint_root(spark).rstrip('/')}/autostar-work/{label}-{uuid.uuid4().hex}"


def _plain(uri: str) -> str:
    """A file's address as the file system lists it: ``file:///a%20b`` becomes ``file:/a b``."""
    return re.sub(r"^([A-Za-z][\w+.-]*):///+", r"\1:/", unquote(uri))


def file_signatures(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """``(path, length, modification time)`` of files as ``inputFiles`` names them, one listing per folder."""
    wanted = {_plain(p) for p in paths}
    out = []
    for folder in sorted({p.rsplit("/", 1)[0] for p in wanted}):
        fs, jpath = _jvm_fs(spark, folder)
        for status in fs.listStatus(jpath):
            name = status.getPath().toString()
            if name in wanted:
                out.append((name, int(status.getLen()), int(status.getModificationTime())))
    if missing := wanted - {name for name, _, _ in out}:
        raise FileNotFoundError(f"{len(missing)} input files are not listed in their folders, such as {min(missing)}")
    return sorted(out)


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, whatever folder the session was started in."""
    fs, jpath = _jvm_fs(spark, path)
    return fs.makeQualified(jpath).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this library created in the current run."""
    fs, jpath = _jvm_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (or overwrite) a small text file."""
    fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None when it does not exist."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return None
    sc = spark.sparkContext
    stream = fs.open(jpath)
    try:
        reader = sc._jvm.java.io.BufferedReader(sc._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while True:
            line = reader.readLine()
            if line is None:
                break
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    write_text(spark, path, json.dumps(payload, sort_keys=True))


def read_json(spark: SparkSession, path: str) -> dict | None:
    """A small JSON file, or None when it is missing or unreadable (e.g. cut short by a crash)."""
    try:
        text = read_text(spark, path)
    except Exception:  # a damaged marker counts as no marker
        return None
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """True when a Spark write to this folder committed (its ``_SUCCESS`` exists)."""
    return path_exists(spark, table_path.rstrip("/") + "/_SUCCESS")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
