"""Physical plans: filters and column pruning reach the scan; no row-at-a-time Python UDFs."""

from __future__ import annotations

import pytest

from quartier.operators.features import assemble
from quartier.operators.snapshots import snapshot_listings
from quartier.plans import features, market, segments
from quartier.plans.context import MarketJob
from quartier.sources.tables import read_listings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_market_scan_is_filtered_and_pruned(spark, small_tables):
    job = MarketJob(spark, small_tables)
    plan = plan_of(assemble(job.market, job.run.features, job.run.as_of))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    assert any("EqualTo(scrape_id," in line for line in scans)
    assert all("description" not in line for line in scans)


@pytest.mark.parametrize(
    "job",
    [market.snapshot_listings, market.clean_listing_history, market.validate_listing_rows,
     features.prepare_listing_features, segments.segment_report],
)
def test_no_row_at_a_time_python(spark, small_tables, job):
    plan = plan_of(job(spark, small_tables))
    assert "BatchEvalPython" not in plan


def test_snapshot_window_is_partitioned_and_limited_before_the_shuffle(spark, small_tables):
    plan = plan_of(snapshot_listings(read_listings(spark, small_tables)))
    assert "WindowGroupLimit" in plan
    assert "hashpartitioning(scrape_id" in plan
