"""k-means: blobs, reproducibility across partitionings, shared fits and laws of the MLlib fits."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quartier.operators import kmeans
from quartier.operators.kmeans import (
    assign_to_centres, grouped_kmeans, mllib_kmeans, multi_kmeans, reproducible_kmeans, round6,
)
from quartier.plans.context import MarketJob


def blobs(spark):
    rows = []
    i = 0
    for cx, cy in [(0, 0), (100, 0), (0, 100)]:
        for dx, dy in itertools.product((-1, 1), (-1, 1)):
            rows.append((i, [float(cx + dx), float(cy + dy)]))
            i += 1
    return spark.createDataFrame(rows, "id long, v array<double>")


def groups_of(labels):
    by = {}
    for r in labels.collect():
        by.setdefault(r["cluster"], set()).add(r["id"])
    return sorted(sorted(g) for g in by.values())


def test_mllib_finds_the_three_blobs(spark):
    df = blobs(spark)
    centres = mllib_kmeans(df, "v", 3, 1, 20)
    labels = assign_to_centres(df, "v", centres)
    assert groups_of(labels) == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]]
    wcss = labels.agg(F.sum(F.col("distance") ** 2)).first()[0]
    assert wcss == pytest.approx(24.0)


def test_mllib_returns_fewer_centres_for_few_distinct_points(spark):
    df = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(9)], "id long, v array<double>")
    assert len(mllib_kmeans(df, "v", 5, 1, 20)) == 3


def test_reproducible_kmeans_is_deterministic_lloyd(spark):
    # Brute-force restatement of the procedure with NumPy.
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(300, 3)) * 10, 3)
    ids = rng.permutation(1000)[:300]
    df = spark.createDataFrame([(int(i), list(map(float, v))) for i, v in zip(ids, x)], "id long, v array<double>")
    got = reproducible_kmeans(df, "v", 4, updates=5)
    order = np.argsort(ids)
    centres = x[order[:4]].copy()
    for _ in range(5):
        d2 = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
        lab = d2.argmin(1)
        for j in range(4):
            if (lab == j).any():
                centres[j] = [round6(v) for v in x[lab == j].mean(0)]
    d2 = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    lab = d2.argmin(1)
    expected = {int(i): int(l) for i, l in zip(ids, lab)}
    assert {r["id"]: r["cluster"] for r in got.labels.collect()} == expected
    assert np.allclose(np.array(got.centres), centres)


def test_reproducible_labels_ignore_partitioning(spark, small_tables):
    df = MarketJob(spark, small_tables).prepared.df.select("id", "scaled_features")
    one = reproducible_kmeans(df.coalesce(1), "scaled_features", 4).labels
    many = reproducible_kmeans(df.repartition(7), "scaled_features", 4).labels
    a = {r["id"]: r["cluster"] for r in one.collect()}
    b = {r["id"]: r["cluster"] for r in many.collect()}
    assert a == b


def test_multi_kmeans_equals_single_fits(spark, small_tables):
    df = MarketJob(spark, small_tables).prepared.df.select("id", "scaled_features")
    labels, model = multi_kmeans(df, "scaled_features", {11: 2, 12: 4})
    for key, k in ((11, 2), (12, 4)):
        single = reproducible_kmeans(df, "scaled_features", k)
        assert model[key] == single.centres
        got = {r["id"]: r["cluster"] for r in labels.filter(F.col("run") == key).collect()}
        assert got == {r["id"]: r["cluster"] for r in single.labels.collect()}


def test_grouped_kmeans_small_group_uses_its_rows(spark):
    rows = [(1, i, [float(i), 0.0]) for i in range(10)] + [(2, 100, [5.0, 5.0]), (2, 101, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "g long, id long, v array<double>")
    labels, model = grouped_kmeans(df, "g", "v", 4, 2)
    small = {r["id"]: (r["cluster"], r["distance"]) for r in labels.filter("g = 2").collect()}
    assert small == {100: (0, 0.0), 101: (1, 0.0)}
    assert len(model[2]) == 2


def test_fewer_rows_than_k_fails(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [1.0])], "id long, v array<double>")
    with pytest.raises(ValueError):
        reproducible_kmeans(df, "v", 3)


def test_round_half_away_from_zero():
    assert round6(0.0000005) == 0.000001
    assert round6(-0.0000005) == -0.000001
    assert round6(1.2345674) == 1.234567


def test_each_scrape_fit_equals_a_fit_on_that_scrape_alone(spark, small_tables):
    from quartier.operators.features import prepare_features
    from quartier.operators.snapshots import market_listings
    from quartier.plans.segments import segment_each_scrape
    from quartier.sources.tables import read_listings

    job = MarketJob(spark, small_tables)
    per_scrape = segment_each_scrape(spark, small_tables)
    listings = read_listings(spark, small_tables)
    scrapes = sorted(r[0] for r in listings.select("scrape_id").distinct().collect())
    for scrape_id in (scrapes[0], scrapes[-1]):
        prepared = prepare_features(market_listings(listings, scrape_id), job.run.features, job.run.as_of)
        single = reproducible_kmeans(prepared.df, "scaled_features", 4)
        want = {r["id"]: (r["cluster"], round(r["distance"], 9)) for r in single.labels.collect()}
        got = {
            r["id"]: (r["cluster"], round(r["distance"], 9))
            for r in per_scrape.filter(F.col("scrape_id") == scrape_id).collect()
        }
        assert got == want


def test_one_reading_of_a_row_serves_every_fit_of_its_group():
    rows = pd.DataFrame({"_g": [0, 0, 3], "_id": [1, 2, 3], "_v": [[1.0], [9.0], [4.0]]})
    model, fits = {5: [[0.0], [8.0]], 6: [[5.0]], 3: [[4.0]]}, {0: [5, 6]}
    (sums,) = kmeans._member_sums(model, 1, fits)(iter([rows]))
    assert {(g, j): (n, int(total[0]) // kmeans.UNITS) for g, j, n, total in sums.itertuples(index=False)} == {
        (5, 0): (1, 1), (5, 1): (1, 9), (6, 0): (2, 10), (3, 0): (1, 4)}
    labels = pd.concat(kmeans._labeller(model, 1, fits)(iter([rows])))
    assert sorted(zip(labels["_g"], labels["_id"], labels["cluster"], labels["distance"])) == [
        (3, 3, 0, 0.0), (5, 1, 0, 1.0), (5, 2, 1, 1.0), (6, 1, 0, 4.0), (6, 2, 0, 4.0)]
