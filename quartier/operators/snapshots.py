"""Scrape snapshots, the market and the current-listings table.

Scraped rows arrive with exact repeats and re-scrapes (same listing and
scrape, later ``scraped_at``). A snapshot keeps, per scrape and listing, the
latest re-scrape. The market is the snapshot of the newest scrape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.functions.cleaning import clean_price, host_since_days, not_exempt_flag
from quartier.sources.tables import LISTING_COLUMNS, latest_scrape_id


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The row with the greatest ``order`` per ``keys``.

    A window over the keys shuffles each row once; Spark's window group limit
    trims candidates per task before the shuffle. Keys here are listing ids,
    whose groups hold a few rows each, so no task receives a hot key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def snapshot_listings(listings: DataFrame) -> DataFrame:
    """One row per (scrape_id, id): the latest re-scrape, all columns unchanged."""
    return latest_per_key(
        listings.select(*LISTING_COLUMNS), ["scrape_id", "id"], [F.col("scraped_at").desc()]
    )


def market_listings(listings: DataFrame, scrape_id: int | None = None) -> DataFrame:
    """Snapshot rows of one scrape, by default the newest.

    The scrape filter is a literal, so it reaches the Parquet scan (and prunes
    partitions of a snapshot table partitioned by scrape) before any shuffle.
    """
    if scrape_id is None:
        scrape_id = latest_scrape_id(listings)
    if scrape_id is None:
        return snapshot_listings(listings.limit(0))
    return snapshot_listings(listings.filter(F.col("scrape_id") == F.lit(scrape_id)))


def write_snapshot(listings: DataFrame, path: str) -> None:
    """Publish the snapshot table partitioned by scrape as a new version under ``path``."""
    from quartier.sources.folders import publish

    publish(snapshot_listings(listings), path, partition_by=("scrape_id",))


def current_listings(listings: DataFrame) -> DataFrame:
    """One row per listing: its latest state, first scrape and number of scrapes seen.

    Equivalent to merging every scrape in order with :func:`merge_scrape`, but
    done in one grouped pass.
    """
    w_all = Window.partitionBy("id")
    w_last = w_all.orderBy(F.col("scrape_id").desc(), F.col("scraped_at").desc())
    return (
        listings.select(*LISTING_COLUMNS)
        .withColumn("first_scrape_id", F.min("scrape_id").over(w_all))
        .withColumn("scrapes_seen", F.size(F.collect_set("scrape_id").over(w_all)).cast("int"))
        .withColumn("_pick", F.row_number().over(w_last))
        .filter("_pick = 1")
        .drop("_pick")
    )


def merge_scrape(current: DataFrame | None, scrape_rows: DataFrame) -> DataFrame:
    """Upsert one scrape's rows into a current-listings table keyed by id.

    ``current`` carries ``seen_scrapes`` (the distinct scrapes merged so far
    per listing), which makes the merge idempotent and independent of merge
    order: merging a scrape twice or out of order gives the same table.
    """
    incoming = scrape_rows.select(
        *LISTING_COLUMNS, F.array(F.col("scrape_id")).alias("seen_scrapes")
    )
    if current is not None:
        incoming = current.select(*LISTING_COLUMNS, "seen_scrapes").unionByName(incoming)
    w_all = Window.partitionBy("id")
    w_last = w_all.orderBy(F.col("scrape_id").desc(), F.col("scraped_at").desc())
    return (
        incoming
        .withColumn("_seen", F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_scrapes").over(w_all)))))
        .withColumn("_pick", F.row_number().over(w_last))
        .filter("_pick = 1")
        .drop("_pick", "seen_scrapes")
        .withColumnRenamed("_seen", "seen_scrapes")
        .withColumn("first_scrape_id", F.array_min("seen_scrapes"))
        .withColumn("scrapes_seen", F.size("seen_scrapes").cast("int"))
    )


def clean_listing_history(listings: DataFrame, as_of) -> DataFrame:
    """Cleaned price, licence flag and tenure for every distinct scraped row.

    No zero fill: unreadable values stay NULL (``NaN`` price text stays NaN),
    so the history shows exactly what could and could not be read.
    """
    distinct_rows = listings.select(
        "id", "scrape_id", "scraped_at", "price", "license", "host_since"
    ).dropDuplicates(["id", "scrape_id", "scraped_at"])
    return distinct_rows.select(
        "id", "scrape_id", "scraped_at",
        F.col("price").alias("price_text"),
        clean_price("price").alias("price"),
        F.col("license").alias("license_text"),
        not_exempt_flag("license").alias("license"),
        F.col("host_since").alias("host_since_text"),
        host_since_days("host_since", as_of).alias("host_since_days"),
    )
