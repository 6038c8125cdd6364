"""The change feed between scrapes, and tables brought up to date from it."""

from __future__ import annotations

from quartier.operators.changes import apply_changes, change_feed
from quartier.operators.snapshots import snapshot_listings
from quartier.sources.tables import read_listings


def test_a_listing_is_added_changed_removed_and_added_again(spark):
    nan = float("nan")
    rows = [
        (1, 10, "a", nan), (1, 20, "a", nan), (1, 30, "A", None), (1, 40, "A", None),
        (2, 10, "b", 0.0), (2, 20, "b", -0.0), (2, 40, "b", 0.0), (3, 20, None, 1.0), (3, 30, None, 1.0),
    ]
    feed = change_feed(spark.createDataFrame(rows, "id long, scrape_id long, name string, price double"))
    assert sorted(tuple(r)[:5] for r in feed.collect()) == [
        (10, 20, 3, "added", []), (20, 30, 1, "changed", ["name", "price"]), (20, 30, 2, "removed", []),
        (30, 40, 2, "added", []), (30, 40, 3, "removed", []),
    ]


def test_applying_the_feed_gives_the_next_snapshot(spark, small_tables):
    snaps = snapshot_listings(read_listings(spark, small_tables)).cache()
    first, second = sorted(r[0] for r in snaps.select("scrape_id").distinct().collect())[:2]
    feed = change_feed(snaps).where(f"to_scrape = {second}")
    plain = lambda df: sorted(map(repr, df.drop("scrape_id", "scraped_at").collect()))
    got = apply_changes(snaps.where(f"scrape_id = {first}"), feed)
    assert plain(got) == plain(snaps.where(f"scrape_id = {second}"))
