"""Heap-ordered clustering against plain rounds over all vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from quartier.llm import centroid_clusters as clusters


def plain(rows: list[tuple[int, list[int]]], k: int, rounds: int) -> list[tuple]:
    x = np.array([v for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centres = x[order[:k]].copy()
    squares = lambda: ((x[:, None] - centres) ** 2).sum(axis=2)
    for _ in range(rounds):
        label = squares().argmin(axis=1)
        for c in range(len(centres)):
            if (label == c).any():
                centres[c] = x[label == c].sum(axis=0) // (label == c).sum()
    d = squares()
    return sorted((i, int(c), int(d[n, c]), centres[c].tolist()) for n, ((i, _), c) in enumerate(zip(rows, d.argmin(axis=1))))


@pytest.mark.parametrize("k, rounds", [(5, 10), (3, 0), (1, 2), (400, 2)])
def test_clusters_equal_plain_rounds(spark, k, rounds):
    """Ties, equal vectors, repeated ids and negative components; also more clusters than vectors."""
    rng = random.Random(k)
    rows = [(n % 180, [rng.choice([-1.5, 0.0, 0.25, 3.0]) + rng.randint(0, 2) / 8 for _ in range(3)]) for n in range(200)]
    df = spark.createDataFrame([(i, v, "other") for i, v in rows], "vec_id long, embedding array<float>, cluster string")
    got = clusters.centroid_clusters(df, k, rounds, scale=16, size=3).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in got) == plain([(i, [math.floor(16 * x) for x in v]) for i, v in rows], k, rounds)


def test_only_expired_vectors_are_looked_at_again(spark, tmp_path, monkeypatch):
    """Far groups settle at once, so later rounds put almost nothing back."""
    monkeypatch.setattr(clusters, "shared_folder", lambda spark: str(tmp_path))
    rng = random.Random(3)
    df = spark.createDataFrame([(n, [100.0 * (n % 4) + rng.random(), rng.random()]) for n in range(2000)], "vec_id long, embedding array<double>")
    clusters.centroid_clusters(df, 4, 10, size=2).collect()
    heap, = tmp_path.glob("heap-*")
    sizes = [spark.read.parquet(str(p)).count() for p in sorted(heap.iterdir(), key=lambda p: int(p.name))]
    assert sizes[0] == 2000 and len(sizes) > 1
    assert sum(sizes[1:]) < 2000 * (len(sizes) - 1) / 2


def test_unusable_vectors_take_no_part(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [1.0, math.inf]), (5, [math.nan, 1.0]), (6, [1.0]), (None, [1.0, 2.0])],
        "vec_id long, embedding array<double>")
    assert sorted((r.vec_id or 0, r.distance) for r in clusters.centroid_clusters(df, size=2).collect()) == [(0, 0), (1, 0)]
    assert clusters.centroid_clusters(df.where("vec_id = 2"), size=2).collect() == []
    with pytest.raises(Exception, match="must stay below"):
        clusters.centroid_clusters(spark.createDataFrame([(1, [1e9])], df.schema), size=1).collect()
