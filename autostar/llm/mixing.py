"""Mixing document sources to weights that change over the course of training.

Each source has a schedule of weights over training progress (0 to 1). The area
under it gives the source's share of all tokens, and its running area says how
much of the source is wanted by any point in time. A document's place in its source,
in tokens, is turned into a training position by inverting that curve; sorting all
documents by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autostar.llm.rows import numbered, stored_rows
from autostar.sources.storage import new_work_path

#: (progress, weight) points from progress 0 to 1, joined by straight lines.
Schedule = Sequence[tuple[float, float]]

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_BITS = 10  # pieces into which the running sum of each source is cut


def area(schedule: Schedule) -> float:
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(schedule, schedule[1:]))


def share_out(total: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """Split ``total`` by weight; what exceeds a part's limit goes to the others by weight."""
    parts, open_ = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0}
    left = total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] >= limits[i] * weight}
        for i in full or open_:
            parts[i] = float(limits[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(limits[i] for i in full)
        open_ -= full
    return parts


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float]]:
    """(share of the area before, progress, weight, slope) for each stretch that has an area."""
    whole, done, out = area(schedule), 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        if t1 > t0 and w0 + w1 > 0:
            out.append((done / whole, t0, w0 / whole, (w1 - w0) / (t1 - t0) / whole))
            done += (t1 - t0) * (w0 + w1) / 2
    return out


def _position(segments: str, share: Column) -> Column:
    """Progress at which ``share`` of the schedule's area has passed."""
    s = F.element_at(F.filter(segments, lambda x: x["before"] <= share), -1)
    rest = share - s["before"]
    speed = s["weight"] + F.sqrt(F.greatest(F.lit(0.0), s["weight"] * s["weight"] + 2 * s["slope"] * rest))
    return F.least(F.lit(1.0), s["progress"] + F.when(rest > 0, 2 * rest / speed).otherwise(0.0))


def plan_mix(documents: DataFrame, schedules: dict[str | None, Schedule] | None = None, total_share: float = 1.0, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often, and when, a mix takes each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. Sizes are
    counted in words (runs of anything but ASCII white space; null: 0). ``schedules`` names
    the schedule of each source, None that of a null source; sources that it leaves out are not
    taken. Without it, sources in the order of their code points, null last, get mean weights of 1, 2, 3, 1, ...:
    the first kind fades out, the second is steady, the third grows. The mix holds
    ``total_share`` of all words, and at most ``max_repeats`` times a source's own.

    Documents are taken whole, in an order fixed by ``seed`` and ``doc_id``: all of them as
    often as the target allows, then the first ones once more, up to the document that the target cuts in its
    second half. Returns ``doc_id``, ``size``, ``source_size``, ``target`` (its source's words in the mix),
    ``taken`` (its own, repeats counted) and ``positions`` (training progress of each repeat, possibly none). Every row
    of a repeated ``doc_id`` counts. An empty table gives an empty result.
    """
    return _plan(documents, "doc_id", schedules, total_share, max_repeats, seed)


def _plan(documents: DataFrame, key: str, schedules: dict[str | None, Schedule] | None, total_share: float, max_repeats: int, seed: int) -> DataFrame:
    """The plan of :func:`plan_mix` with the column ``key`` of ``documents`` in place of ``doc_id``."""
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    # Documents without an id are ordered by their text, so that they spread over the buckets.
    order = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    path = new_work_path(spark, "document-sizes")
    bucket = F.shiftrightunsigned(order, 64 - _BUCKET_BITS)
    documents.select(F.col(key).alias("key"), "doc_id", "source", size.alias("size"), order.alias("order"), bucket.alias("bucket")).write.parquet(path)
    sizes = spark.read.parquet(path)

    # One row per source and bucket; a source that holds most rows is summed by all tasks.
    sums = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))

    # One row per source: as many as someone has set weights for.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    if schedules is None:
        shapes = ((1.5, 0.5), (2.0, 2.0), (1.5, 4.5))
        schedules = {r.source: ((0.0, shapes[i % 3][0]), (1.0, shapes[i % 3][1])) for i, r in enumerate(sources)}
    used = [schedules.get(r.source, ()) for r in sources]
    targets = share_out(total_share * sum(r.words for r in sources), [area(s) for s in used], [max_repeats * r.words for r in sources])
    rows = [(r.source, r.words, t, _segments(s)) for r, t, s in zip(sources, targets, used)]
    segment = "struct<before:double,progress:double,weight:double,slope:double>"
    goals = F.broadcast(spark.createDataFrame(rows, f"source string, source_size bigint, target double, segments array<{segment}>"))

    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same_bucket = placed["source"].eqNullSafe(sums["source"]) & (placed["bucket"] == sums["bucket"])
    placed = placed.join(sums, same_bucket).select(placed["*"], (F.col("start") + F.col("before")).alias("at"))
    placed = placed.join(goals, placed["source"].eqNullSafe(goals["source"])).drop("source")

    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - rounds * F.col("source_size")
    repeats = (rounds + F.when((rest > 0) & (F.col("at") + F.col("size") / 2 <= rest), 1).otherwise(0)).cast("int")
    middle = lambda k: (F.col("at") + F.col("size") / 2 + k * F.col("source_size")) / F.col("target")
    positions = F.transform(F.sequence(F.lit(1), "repeats"), lambda k: _position("segments", F.least(F.lit(1.0), middle(k - 1))))
    return placed.withColumn("repeats", repeats).select(
        F.col("key").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("repeats")).alias("taken"),
        F.when(F.col("repeats") > 0, positions).otherwise(F.array().cast("array<double>")).alias("positions"),
    )


def _ordered(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """``row``, ``position`` and ``document`` in training order, one for each of the ``positions`` of a row."""
    taken = positions.select("row", F.explode("positions").alias("position"))
    return rows.join(taken, "row").orderBy("position", "document.doc_id", "row")


def _plan_rows(rows: DataFrame, schedules: dict[str | None, Schedule] | None, total_share: float, max_repeats: int, seed: int) -> DataFrame:
    sized = rows.select("row", "document.doc_id", "document.text", "document.source")
    return _plan(sized, "row", schedules, total_share, max_repeats, seed)


def mix_documents(documents: DataFrame, schedules: dict[str | None, Schedule] | None = None, total_share: float = 1.0, max_repeats: int = 3, seed: int = 0, stored: bool = False) -> DataFrame:
    """``documents`` in training order: each as often as :func:`plan_mix` takes it, sorted by position.

    Rows with a repeated or null ``doc_id`` are documents of their own. The columns stay as they are. To tell rows
    apart, ``documents`` are copied first, unless they are ``stored``: a table just as ``spark.read.parquet`` opened it.
    """
    rows = stored_rows(documents) if stored else numbered(documents, "numbered-documents")
    return _ordered(rows, _plan_rows(rows, schedules, total_share, max_repeats, seed)).select("document.*")


def write_mix(documents: DataFrame, path: str, schedules: dict[str | None, Schedule] | None = None, total_share: float = 1.0, max_repeats: int = 3, seed: int = 0, stored: bool = False) -> DataFrame:
    """Store the documents of :func:`mix_documents` below ``path`` and return what the stored mix holds of each.

    The files follow the training order, one after the other; each row has the ``position``, the whole ``document`` and the
    identity of its input ``row``. ``stored`` is that of :func:`mix_documents`. Returns ``doc_id``, ``size``, ``source_size`` and ``target`` as :func:`plan_mix` does,
    ``taken`` (its words in the stored files, repeats counted) and ``copies`` (how often it is there), one row for each of
    ``documents``, also for those that the mix leaves out.
    """
    spark = documents.sparkSession
    rows = stored_rows(documents) if stored else numbered(documents, "numbered-documents")
    planned = new_work_path(spark, "mix-plan")
    _plan_rows(rows, schedules, total_share, max_repeats, seed).write.parquet(planned)
    plan = spark.read.parquet(planned)
    _ordered(rows, plan).write.option("compression", "zstd").parquet(path)

    copies = spark.read.parquet(path).groupBy("row").agg(F.count("*").alias("copies"))
    found = plan.join(copies, "row", "left").join(rows.select("row", "document.doc_id"), "row")
    copies = F.coalesce("copies", F.lit(0))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def source_mix(documents: DataFrame, stored: bool = False) -> DataFrame:
    """:func:`write_mix` into a new folder of the work area."""
    return write_mix(documents, new_work_path(documents.sparkSession, "source-mix"), stored=stored)
