"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learnt that turns vectors towards the corners of a cube, so that their signs lose as little of them as
possible (Gong and Lazebnik, "Iterative quantization: a procrustean approach to learning binary codes", CVPR 2011). The signs
are the bits of a vector's code. Vectors are not centred and bits change at zero: a cut through the middle of
the data would run through any group that holds a large part of it. Vectors that agree in any of many short substrings
of their codes are candidates (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012),
the Hamming distance of longer codes drops most false ones, and the original vectors decide. One rotation gives as
many bits as vectors have components; several, each learnt from other vectors, give enough for the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autostar.operators.graph import connected_components
from autostar.sources.storage import delete_path, new_work_path

_CHECK = 128  # bits whose Hamming distance is compared before vectors are
_BITS = 6144  # bits to choose from
_LEARN = 512  # vectors, or four for each component, that a rotation is learnt from
_PAIRS = 4000  # pairs that tell how often codes agree
_ROW = 8  # what a row of a table costs, in comparisons of two codes


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls, all of one length, scaled to length 1 in double precision."""
    v = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def learn_rotation(vectors: np.ndarray, random: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """An orthogonal matrix that brings ``vectors`` (unit length) close to the corners of a cube.

    In turn, every vector gets its nearest corner, and the matrix that best turns vectors into their corners follows.
    """
    rotation = np.linalg.qr(random.standard_normal((vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        corners = np.where(vectors @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(vectors.T @ corners)
        rotation = left @ right
    return rotation


def neighbours_at(vectors: np.ndarray, similarity: float, random: np.random.Generator) -> np.ndarray:
    """For each of ``vectors`` one at a cosine of ``similarity``, in the direction of another of them."""
    side = vectors[random.permutation(len(vectors))] + 1e-6 * random.standard_normal(vectors.shape)
    side -= (side * vectors).sum(axis=1, keepdims=True) * vectors
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
    return similarity * vectors + math.sqrt(1 - similarity**2) * side


def table_plan(n: int, miss: float, near: np.ndarray, other: np.ndarray) -> tuple[int, int]:
    """Bits of a substring and number of substrings for ``n`` vectors.

    ``near`` says in which bits pairs right at the threshold agree, ``other`` the same of any pairs. Longer substrings bring
    together fewer unrelated vectors but must be more, so that no more than ``miss`` of the near pairs agree in none. The
    least work wins; if no length gets that far, all bits are used in short substrings.
    """
    best = (math.inf, 8, near.shape[1] // 8)
    for bits in range(8, 41, 2):
        most = near.shape[1] // bits
        parts = near[:, : bits * most].reshape(len(near), most, bits).all(axis=2)
        first = np.where(parts.any(axis=1), parts.argmax(axis=1), most)  # where a pair is found
        tables = int(np.sort(first)[math.ceil((1 - miss) * len(first)) - 1]) + 1
        if tables <= most:
            met = n * float(other[:, : bits * tables].reshape(len(other), tables, bits).all(axis=2).mean())
            best = min(best, (tables * (_ROW + met), bits, tables))
    return best[1:]


def _candidates(vectors: DataFrame, n: int, similarity: float, miss: float, sample_rows: int) -> DataFrame:
    """Pairs (x, y) of ``vectors`` (id, embedding; all of one length) that share a substring and have close codes."""
    share = min(1.0, 1.2 * sample_rows / n)
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(sample_rows)
    sample = unit_vectors(drawn.select("embedding").toArrow().column(0).combine_chunks())
    r = np.random.default_rng(0)
    size = sample.shape[1]
    learnt = (sample[r.permutation(len(sample))[: max(_LEARN, 4 * size)]] for _ in range(-(-_BITS // size)))
    planes = np.concatenate([learn_rotation(some, r) for some in learnt], axis=1)
    planes = planes[:, r.permutation(planes.shape[1])]  # substrings mix bits of all rotations
    pairs = sample[r.integers(len(sample), size=_PAIRS)]
    signs = pairs @ planes >= 0
    near = signs == (neighbours_at(pairs, similarity, r) @ planes >= 0)
    bits, tables = table_plan(n, miss, near, signs == signs[r.permutation(_PAIRS)])
    # Of the near pairs, all but a few in a million should stay within the radius.
    apart = _CHECK - near[:, :_CHECK].sum(axis=1)
    radius = math.ceil(apart.mean() + 6 * max(apart.std(), 1.0))
    planes = planes[:, : max(_CHECK, bits * tables)]
    shared = vectors.sparkSession.sparkContext.broadcast(planes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = shared.value
        weights = 1 << np.arange(bits, dtype=np.int64)
        step = max(1, (1 << 22) // planes.shape[1])  # rows whose codes are made at once
        for batch in (whole.slice(i, step) for whole in batches for i in range(0, whole.num_rows, step)):
            code = unit_vectors(batch.column("embedding")) @ planes >= 0
            parts = code[:, : bits * tables].reshape(len(code), tables, bits) @ weights
            key = parts * tables + np.arange(tables)
            check = np.packbits(code[:, :_CHECK], axis=1).view(np.int64)
            row = np.repeat(np.arange(len(code)), tables)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.ravel()), batch.column("id").take(pa.array(row)), pa.array(check[row, 0]), pa.array(check[row, 1])],
                ["key", "id", "a", "b"],
            )

    kind = vectors.schema["id"].dataType.simpleString()
    rows = vectors.select("id", "embedding").mapInArrow(run, f"key bigint, id {kind}, a bigint, b bigint")
    other = rows.select("key", *(F.col(c).alias(f"other_{c}") for c in ("id", "a", "b")))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("other_a"))) + F.bit_count(F.col("b").bitwiseXOR(F.col("other_b")))
    close = rows.join(other, "key").where((F.col("id") < F.col("other_id")) & (distance <= radius))
    return close.select(F.col("id").alias("x"), F.col("other_id").alias("y")).distinct()


def _similar(pairs: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose original vectors have at least that cosine, as (u, v)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = np.einsum("ij,ij->i", unit_vectors(batch.column("e")), unit_vectors(batch.column("f")))
                yield batch.select(["u", "v"]).filter(pa.array(cosine >= similarity))

    both = pairs.join(vectors.select(F.col("id").alias("x"), F.col("embedding").alias("e")), "x")
    both = both.join(vectors.select(F.col("id").alias("y"), F.col("embedding").alias("f")), "y")
    kind = vectors.schema["id"].dataType.simpleString()
    return both.select(F.col("x").alias("u"), F.col("y").alias("v"), "e", "f").mapInArrow(run, f"u {kind}, v {kind}")


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = 0.95, miss: float = 0.005, sample_rows: int = 20_000) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``similarity``.

    ``embeddings`` has ``vec_id`` (one vector each) and ``embedding`` (an array of numbers); other columns are ignored. A row
    present several times comes back as often and counts as so many vectors.
    Equal vectors are compared once and counted as often as they come. A pair right at the threshold is
    overlooked with a chance of about ``miss``, closer ones less often; no pair below it is linked. The rotations are learnt
    from up to ``sample_rows`` vectors; all vectors are compared.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` (the smallest id that links lead to,
    itself included). Vectors that are null, empty, zero or hold null or non-finite numbers have no
    links; neither have vectors of different lengths with each other.
    """
    spark, work = embeddings.sparkSession, []

    def stored(df: DataFrame, label: str) -> DataFrame:
        work.append(new_work_path(spark, label))
        df.write.parquet(work[-1])
        return spark.read.parquet(work[-1])

    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = embeddings.where(finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes = stored(classes, "distinct-vectors")
    repeated = classes.where("n > 1").select("embedding", "id", F.col("n").alias("copies"))
    rows = embeddings.select("vec_id", "embedding").join(repeated, "embedding", "left")
    rows = stored(rows.select("vec_id", F.coalesce("id", "vec_id").alias("id"), "copies"), "vector-rows")

    links = rows.select(F.col("vec_id").alias("u"), F.col("id").alias("v")).limit(0)
    for length, n in classes.groupBy(F.size("embedding")).count().orderBy("count").collect():
        own = classes.where(F.size("embedding") == length)
        links = links.unionByName(_similar(_candidates(own, n, similarity, miss, sample_rows), own, similarity))
    links = stored(links, "vector-links")

    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    others = both.join(classes.select(F.col("id").alias("v"), "n"), "v").groupBy(F.col("u").alias("id")).agg(F.sum("n").alias("others"))
    found = connected_components(links.select(F.col("u").alias("node")).union(links.select("v")), links)

    one = rows.join(others, "id", "left").join(found.withColumnRenamed("node", "id"), "id", "left")
    path = new_work_path(spark, "near-duplicate-vectors")
    one.select(
        "vec_id",
        (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).write.parquet(path)
    for done in work:
        delete_path(spark, done)
    return spark.read.parquet(path)


def near_duplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """:func:`near_duplicate_vectors` at a cosine of 0.95, with ``kept`` for the smallest id of each component."""
    return near_duplicate_vectors(embeddings).withColumn("kept", F.col("vec_id") == F.col("component_id"))
