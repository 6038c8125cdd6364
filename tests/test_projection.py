"""The plane for plots, against NumPy's eigenvectors."""

from __future__ import annotations

import numpy as np

from quartier.plans.context import MarketJob
from quartier.plans.mllib_runs import segment_projection
from quartier.sources.folders import read_latest


def test_points_lie_on_the_two_directions_of_greatest_variance(spark, small_tables, tmp_path):
    rows = sorted(MarketJob(spark, small_tables).prepared.df.select("id", "scaled_features").collect())
    scaled = np.array([r["scaled_features"] for r in rows])
    values, vectors = np.linalg.eigh(np.cov(scaled.T))
    expected = vectors[:, [-1, -2]]
    expected *= np.sign(expected[np.abs(expected).argmax(axis=0), [0, 1]])

    points = sorted(segment_projection(spark, small_tables, str(tmp_path)).collect())
    assert [p["id"] for p in points] == [r["id"] for r in rows]
    np.testing.assert_allclose([(p["x"], p["y"]) for p in points], scaled @ expected, atol=1e-7)
    kept = read_latest(spark, f"{tmp_path}/projection_directions").orderBy("direction", "slot").collect()
    np.testing.assert_allclose([r["weight"] for r in kept], expected.T.ravel(), atol=1e-7)
    np.testing.assert_allclose([kept[0]["variance_share"], kept[-1]["variance_share"]], values[[-1, -2]] / values.sum(), atol=1e-9)
