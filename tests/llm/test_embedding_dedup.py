"""Links and components of vectors against all pairs, and recall right above the threshold."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from autostar.llm.embedding_dedup import learn_rotation, near_duplicate_embeddings, near_duplicate_vectors


def all_links(vectors: np.ndarray, similarity: float = 0.95) -> np.ndarray:
    v = vectors.astype(np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    return np.triu(v @ v.T >= similarity, 1)


def smallest(n: int, links: np.ndarray) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in zip(*np.nonzero(links)):
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_delivered_vectors(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet")
    table = pq.read_table(path).sort_by("vec_id")
    links = all_links(np.array(table.column("embedding").to_pylist()))
    rows = near_duplicate_embeddings(spark.read.parquet(path)).orderBy("vec_id").collect()
    assert [r.vec_id for r in rows] == table.column("vec_id").to_pylist()
    counts = links.sum(axis=0) + links.sum(axis=1)
    assert sum(r.n_links for r in rows) >= 0.97 * counts.sum() and all(r.n_links <= c for r, c in zip(rows, counts))
    ids = table.column("vec_id").to_pylist()
    right = sum(r.component_id == ids[c] for r, c in zip(rows, smallest(len(rows), links)))
    assert right >= 0.97 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_recall_at_the_threshold(spark):
    r = np.random.default_rng(4)
    base = r.standard_normal((1500, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = r.standard_normal(base.shape)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = np.where(np.arange(1500) % 2, 0.951, 0.949)[:, None]
    vectors = np.concatenate([base, 3 * (cosine * base + np.sqrt(1 - cosine**2) * side)])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    rows = {x.vec_id: x for x in near_duplicate_vectors(table).collect()}
    assert sum(rows[i].n_links for i in range(1, 1500, 2)) >= 0.97 * 750
    assert not any(rows[i].n_links for i in range(0, 1500, 2))


@pytest.mark.parametrize("share", [1 / 3, 1 / 2])
@pytest.mark.parametrize("common", [0, 1])
def test_recall_in_a_large_group(spark, share, common):
    r = np.random.default_rng(6)
    vectors = r.standard_normal((1500, 64)) / 8
    group = int(1500 * share)
    vectors[:group] = vectors[0] + 0.2 * vectors[:group]  # pairs at a cosine of about 0.96
    vectors[:, 0] += common
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    links = all_links(vectors)
    rows = {x.vec_id: x.n_links for x in near_duplicate_vectors(table).collect()}
    counts = links.sum(axis=0) + links.sum(axis=1)
    assert counts.sum() > group * group / 4
    assert sum(rows.values()) >= 0.97 * counts.sum() and all(rows[i] <= c for i, c in enumerate(counts))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0], [1.0, 2.0], None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [2.0, 4.0], [1.0, 2.0, 0.0], [-1.0, -2.0], [1.0, 2.0], [1e-200, 2e-200]]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, id long")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    same = (0, 1, 8, 11, 12)
    assert got == {i: (4, 0) if i in same else (0, i) for i in range(len(rows))}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_repeated_rows_come_back_once_each(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, [1.0, 2.0, 3.01]), (3, [-3.0, 1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in near_duplicate_vectors(table).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]


def test_learnt_rotation_loses_less_than_a_random_one():
    r = np.random.default_rng(2)
    vectors = np.repeat(r.standard_normal((20, 32)), 30, axis=0) + 0.3 * r.standard_normal((600, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def loss(rotation):
        turned = vectors @ rotation
        return ((np.sign(turned) / np.sqrt(32) - turned) ** 2).sum()

    learnt = learn_rotation(vectors, np.random.default_rng(3))
    assert np.allclose(learnt @ learnt.T, np.eye(32))
    assert loss(learnt) < 0.8 * loss(learn_rotation(vectors, np.random.default_rng(3), rounds=0))
