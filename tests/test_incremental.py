"""Idempotent upserts: current listings and the segments table."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from quartier.operators.incremental import VersionedTable, upserted
from quartier.operators.snapshots import current_listings, merge_scrape, snapshot_listings
from quartier.plans import segments
from quartier.sources.folders import write_step
from quartier.sources.tables import read_listings


def rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.drop("seen_scrapes").collect()), key=repr)


def test_merging_scrapes_in_any_order_and_twice_gives_current_listings(spark, small_tables):
    listings = read_listings(spark, small_tables)
    snaps = snapshot_listings(listings)
    scrape_ids = sorted(r[0] for r in snaps.select("scrape_id").distinct().collect())
    forward = None
    for s in scrape_ids:
        forward = merge_scrape(forward, snaps.filter(F.col("scrape_id") == s))
    backward = None
    for s in reversed(scrape_ids + scrape_ids[:1]):
        backward = merge_scrape(backward, snaps.filter(F.col("scrape_id") == s))
    want = rows(current_listings(listings))
    assert rows(forward) == want
    assert rows(backward) == want


def tables_with(spark, small_tables, listings):
    """A tables folder that holds these listings and the usual run settings."""
    folder = tempfile.mkdtemp(prefix="tables-")
    listings.write.parquet(f"{folder}/listings.parquet")
    spark.read.parquet(f"{small_tables}/segment_runs.parquet").write.parquet(f"{folder}/segment_runs.parquet")
    return folder


def test_segment_refresh_keeps_sources_and_models_apart_and_skips_what_is_applied(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="segments-")
    first = sorted(tuple(r) for r in segments.incremental_segment_refresh(spark, small_tables, folder).collect())
    versions = {name: VersionedTable(spark, f"{folder}/{name}").versions() for name in os.listdir(folder)}
    again = sorted(tuple(r) for r in segments.incremental_segment_refresh(spark, small_tables, folder).collect())
    assert first == again
    assert versions == {name: VersionedTable(spark, f"{folder}/{name}").versions() for name in os.listdir(folder)}
    listings = read_listings(spark, small_tables)
    assert len(first) == len({r[0] for r in first}) == listings.select("id").distinct().count()
    few = tables_with(spark, small_tables, listings.filter("id % 2 = 0"))
    other = segments.incremental_segment_refresh(spark, few, folder)
    assert other.filter("id % 2 = 1").isEmpty() and other.count() < len(first)


def test_late_scrapes_and_late_rows_reach_the_current_listings(spark, small_tables):
    from quartier.plans.market import refresh_current_listings

    listings = read_listings(spark, small_tables)
    scrapes = sorted(r[0] for r in listings.select("scrape_id").distinct().collect())
    folder = tempfile.mkdtemp(prefix="current-")
    early = listings.filter((F.col("scrape_id") != scrapes[1]) & ((F.col("scrape_id") != scrapes[-1]) | (F.col("id") % 3 > 0)))
    refresh_current_listings(spark, tables_with(spark, small_tables, early), folder)
    assert rows(refresh_current_listings(spark, small_tables, folder)) == rows(current_listings(listings))


def test_a_stop_between_table_and_log_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="table-")
    table = VersionedTable(spark, folder)
    part = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "id long, at long, v string")
    put = lambda new: lambda now: upserted(now, new, "id", ("at",))
    write_step(put(part)(None), folder, 1)  # written, but not logged
    assert table.apply(10, "x", put(part)) and not table.apply(10, "x", put(part))
    assert table.apply(9, "y", put(spark.createDataFrame([(1, 9, "old"), (3, 9, "c")], part.schema)))
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, 10, "a"), (2, 10, "b"), (3, 9, "c")]


def test_current_listings_refresh_is_restartable(spark, small_tables):
    from quartier.plans.market import refresh_current_listings

    folder = tempfile.mkdtemp(prefix="current-")
    first = rows(refresh_current_listings(spark, small_tables, folder))
    again = rows(refresh_current_listings(spark, small_tables, folder))
    assert first == again == rows(current_listings(read_listings(spark, small_tables)))
