"""Reading the listing tables and the clustering run settings."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = (
    "id", "scrape_id", "scraped_at", "name", "description", "host_id", "host_name",
    "host_since", "neighbourhood", "property_type", "room_type", "accommodates", "price",
    "license", "latitude", "longitude", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "reviews_per_month",
    "calculated_host_listings_count", "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms",
    "calculated_host_listings_count_shared_rooms", "availability_30", "availability_60",
    "availability_90", "availability_365", "number_of_reviews", "number_of_reviews_ltm",
    "number_of_reviews_l30d",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the listing warehouse."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def read_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_files")


@dataclass(frozen=True)
class SegmentRun:
    """One configured clustering run."""

    run_id: int
    purpose: str
    k: int
    space: str
    seed: int
    max_iter: int
    as_of: dt.date
    features: tuple[str, ...]
    selected: tuple[str, ...]

    @property
    def vector_column(self) -> str:
        """Feature column the run clusters on: scaled or raw vectors."""
        if self.space == "scaled":
            return "scaled_features"
        if self.space == "raw":
            return "features"
        raise ValueError(f"run {self.run_id}: unknown feature space {self.space!r}")


def load_segment_runs(spark: SparkSession, tables_dir: str) -> list[SegmentRun]:
    """All run settings, ordered by run id.

    The settings table is configuration (a handful of rows that does not grow
    with the data), so it is read onto the Spark driver.
    """
    rows = read_table(spark, tables_dir, "segment_runs").orderBy("run_id").collect()
    return [
        SegmentRun(
            run_id=int(r["run_id"]), purpose=r["purpose"], k=int(r["k"]), space=r["space"],
            seed=int(r["seed"]), max_iter=int(r["max_iter"]), as_of=r["as_of"],
            features=tuple(r["features"]), selected=tuple(r["selected"]),
        )
        for r in rows
    ]


def run_for(runs: list[SegmentRun], purpose: str) -> SegmentRun:
    """The first run (lowest id) with the given purpose."""
    for run in runs:
        if run.purpose == purpose:
            return run
    raise ValueError(f"no segment run with purpose {purpose!r}")


def latest_scrape_id(listings: DataFrame) -> int | None:
    """Greatest scrape id present; a single scalar aggregate over one column."""
    return listings.agg(F.max("scrape_id")).first()[0]
