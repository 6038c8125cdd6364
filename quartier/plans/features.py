"""Jobs that prepare and describe the market's feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.operators import features as feat
from quartier.operators.snapshots import snapshot_listings
from quartier.session import output_root
from quartier.sources.folders import publish, published
from quartier.plans.context import LISTING_FEATURES, SQL_FEATURES, SQL_MAIN_LABELS, MarketJob


def prepare_listing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned price, licence flag and tenure plus raw and scaled vectors, one row per listing.

    The means and deviations behind the scaled vectors are published beside the job's outputs.
    """
    job = MarketJob(spark, tables_dir)
    publish(job.prepared.stats_frame(spark).coalesce(1), f"{output_root(spark)}/scaler_stats")
    return job.prepared.df.select(
        "id", "price", "license", "host_since_days", "features", "scaled_features"
    )


def scaler_stats(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Mean and sample standard deviation of each zero-filled feature of the market.

    The statistics are published, so that later scoring scales alike.
    """
    job = MarketJob(spark, tables_dir)
    return published(job.prepared.stats_frame(spark).coalesce(1), path or f"{output_root(spark)}/scaler_stats")


def feature_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, NaNs and range of each feature of the market before zero fill."""
    job = MarketJob(spark, tables_dir)
    return feat.feature_null_profile(job.market, job.run.features, job.run.as_of)


def feature_drift_by_scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape and feature: rows, mean and spread of the zero-filled feature."""
    job = MarketJob(spark, tables_dir)
    return feat.feature_drift(snapshot_listings(job.listings), job.run.features, job.run.as_of)


def feature_matrix_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled raw vectors in long form: one row per listing and feature slot."""
    job = MarketJob(spark, tables_dir)
    labels = job.main_labels.labels.select("id", "cluster")
    labelled = job.prepared.df.select("id", "features").join(labels, "id")
    return feat.feature_matrix_long(labelled, job.run.features)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.


_SLOT_NAMES = "(VALUES " + ", ".join(f"({i}, '{n}')" for i, n in enumerate(LISTING_FEATURES)) + ") AS names(slot, feature)"

PREPARE_LISTING_FEATURES_SQL = "WITH " + SQL_FEATURES + """
SELECT f.id, f.price, f.license, f.host_since_days, f.features,
  (SELECT list(v ORDER BY slot) FROM long_scaled s WHERE s.id = f.id) AS scaled_features
FROM feats f
"""

SCALER_STATS_SQL = "WITH " + SQL_FEATURES + """
SELECT CAST(s.slot AS INTEGER) AS slot, names.feature, s.mean, s.std
FROM slot_stats s JOIN """ + _SLOT_NAMES + """ USING (slot)
"""

FEATURE_MATRIX_LONG_SQL = "WITH " + SQL_MAIN_LABELS + """
SELECT l.id, k.cluster, CAST(l.slot AS INTEGER) AS slot, names.feature, l.v AS value
FROM long_raw l JOIN km_labels k USING (id) JOIN """ + _SLOT_NAMES + """ USING (slot)
"""
