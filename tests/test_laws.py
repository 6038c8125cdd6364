"""Jobs without reference SQL, checked by the laws their results must obey."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quartier.plans import context, features, market, mllib_runs
from quartier.plans.context import MarketJob
from quartier.sources.folders import read_latest
from quartier.sources.tables import read_listings


@pytest.fixture(scope="module")
def job(spark, small_tables):
    return MarketJob(spark, small_tables)


def test_mllib_segments_are_nearest_centre_labels(spark, small_tables, job):
    scaled = {r["id"]: np.array(r["scaled_features"]) for r in job.prepared.df.select("id", "scaled_features").collect()}
    centres = {r["cluster"]: (np.array(r["centre"]), r["members"]) for r in mllib_runs.kmeans_scaled(spark, small_tables).collect()}
    assert len(centres) <= 4
    assert sum(m for _, m in centres.values()) == len(scaled)
    matrix = np.array([centres[c][0] for c in sorted(centres)])
    x = np.array(list(scaled.values()))
    total = ((x - x.mean(0)) ** 2).sum()
    within = ((x[:, None] - matrix[None]) ** 2).sum(-1).min(1).sum()
    assert within <= total
    lo, hi = x.min(0), x.max(0)
    assert np.all(matrix >= lo - 1e-9) and np.all(matrix <= hi + 1e-9)
    report = mllib_runs.segment_listings(spark, small_tables).collect()
    assert len(report) == len(scaled)
    assert all(0 <= r["cluster"] <= 3 for r in report)


def test_raw_profile_laws(spark, small_tables, job):
    rows = mllib_runs.profile_raw_segments(spark, small_tables).collect()
    assert len(rows) <= 5
    assert sum(r["members"] for r in rows) == job.prepared.rows
    raw = np.array([r[0] for r in job.prepared.df.select("features").collect()])
    names = list(job.run.features)
    for r in rows:
        for name in ("price", "latitude", "longitude", "license"):
            s = names.index(name)
            assert raw[:, s].min() - 1e-9 <= r[name] <= raw[:, s].max() + 1e-9


def test_elbow_wcss_bounded_by_total_sum_of_squares(spark, small_tables, job):
    x = np.array([r[0] for r in job.prepared.df.select("scaled_features").collect()])
    total = ((x - x.mean(0)) ** 2).sum()
    for r in mllib_runs.elbow_curve(spark, small_tables).collect():
        assert 0 <= r["wcss"] <= total + 1e-6


def test_dashboard_prepares_the_market_once(spark, small_tables, tmp_path, monkeypatch):
    prepared, prepare = [], context.prepare_features
    monkeypatch.setattr(context, "prepare_features", lambda *args: prepared.append(args) or prepare(*args))
    mllib_runs.publish_listing_dashboard(spark, small_tables, str(tmp_path))
    assert len(prepared) == 1
    assert read_latest(spark, f"{tmp_path}/silhouette_by_k").count() == 2
    assert read_latest(spark, f"{tmp_path}/elbow").count() == 9


def test_approximate_aggregates_within_their_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    listings = read_listings(spark, tables)
    exact = {
        r["scrape_id"]: r
        for r in listings.groupBy("scrape_id").agg(
            F.count_distinct("host_id").alias("hosts"), F.count_distinct("id").alias("listings")
        ).collect()
    }
    for r in market.approx_distinct_hosts(spark, tables).collect():
        assert abs(r["hosts"] - exact[r["scrape_id"]]["hosts"]) <= 0.05 * exact[r["scrape_id"]]["hosts"]
        assert abs(r["listings"] - exact[r["scrape_id"]]["listings"]) <= 0.05 * exact[r["scrape_id"]]["listings"]
    from quartier.functions.cleaning import clean_price, is_missing

    prices = MarketJob(spark, tables).market.select("room_type", clean_price("price").alias("p")).filter(~is_missing("p"))
    groups: dict = {}
    for r in prices.collect():
        groups.setdefault(r["room_type"], []).append(r["p"])
    for r in market.approx_price_quantiles(spark, tables).collect():
        values = np.sort(np.array(groups[r["room_type"]]))
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in values
            # With tied values a rank interval [below, not above] holds the target rank.
            below, not_above = np.sum(values < v), np.sum(values <= v)
            assert below - 0.01 * n - 1 <= q * n <= not_above + 0.01 * n + 1


def test_feature_profiles_count_every_market_row(spark, small_tables, job):
    rows = features.feature_null_profile(spark, small_tables).collect()
    assert [r["slot"] for r in rows] == list(range(24))
    assert all(r["rows"] == job.prepared.rows for r in rows)
    drift = features.feature_drift_by_scrape(spark, small_tables).collect()
    assert all(r["std"] >= 0 for r in drift)


def test_stability_report_shape(spark, small_tables):
    rows = mllib_runs.cluster_stability_across_seeds(spark, small_tables).collect()
    assert {r["variant"] for r in rows} == {"seed", "partitions"}
    for r in rows:
        assert 1 <= r["centres"] <= 4
        assert r["wcss"] >= 0
        assert r["ari_vs_baseline"] is None or -1.0 <= r["ari_vs_baseline"] <= 1.0
