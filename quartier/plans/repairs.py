"""The market with its gaps filled from earlier scrapes, and its segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartier.operators.features import fit_scaler, scale_expression
from quartier.operators.kmeans import reproducible_kmeans
from quartier.operators.repairs import repaired_features
from quartier.operators.snapshots import snapshot_listings
from quartier.plans.context import (
    LISTING_FEATURES, REPRODUCIBLE_UPDATES, SQL_CLEANED_ROWS, SQL_SCALED, MarketJob, sql_feature, sql_reproducible_kmeans,
)
from quartier.plans.market import SNAPSHOT_LISTINGS_SQL
from quartier.session import materialize, output_root
from quartier.sources.folders import published
from quartier.sources.tables import latest_scrape_id


def segment_repaired_market(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The market's segments with gaps filled from each listing's earlier scrapes: (id, features, repaired, missing, cluster).

    Filling with 0 would gather listings that merely lack a price or a place in one segment. The
    table is published under ``out_dir``, by default below the session's output root.
    """
    job = MarketJob(spark, tables_dir)
    newest = latest_scrape_id(job.listings)
    rows = materialize(repaired_features(snapshot_listings(job.listings), job.run.features, newest, job.run.as_of))
    means, stds, _ = fit_scaler(rows, "features", len(job.run.features))
    scaled = materialize(rows.select("id", scale_expression("features", means, stds).alias("scaled_features")))
    labels = reproducible_kmeans(scaled, "scaled_features", job.run.k, REPRODUCIBLE_UPDATES).labels
    found = rows.join(labels.select("id", "cluster"), "id")
    return published(found, f"{out_dir or output_root(spark)}/repaired_market")


# Each feature's latest usable value per listing, for listings of the newest scrape.
SEGMENT_REPAIRED_MARKET_SQL = "WITH snaps AS (" + SNAPSHOT_LISTINGS_SQL + ")," + SQL_CLEANED_ROWS.format(source="snaps") + """,
placed AS (
  SELECT * REPLACE (CASE WHEN located THEN latitude END AS latitude, CASE WHEN located THEN longitude END AS longitude)
  FROM (SELECT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AS located FROM cleaned)
),
names AS (SELECT unnest(""" + str(list(LISTING_FEATURES)) + """) AS feature, unnest(range(""" + str(len(LISTING_FEATURES)) + """)) AS slot),
held AS (
  SELECT id, scrape_id, slot, vs[slot + 1] AS v
  FROM (SELECT id, scrape_id, [""" + ", ".join(f"CAST({sql_feature(f)} AS DOUBLE)" for f in LISTING_FEATURES) + """] AS vs FROM placed), names
),
best AS MATERIALIZED (
  SELECT id, slot, max(scrape_id) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS seen, arg_max(v, scrape_id) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS v
  FROM held GROUP BY id, slot HAVING max(scrape_id) = (SELECT max(scrape_id) FROM listings)
),
long_raw AS (SELECT id, slot, coalesce(v, 0.0) AS v FROM best),""" + SQL_SCALED + "," + sql_reproducible_kmeans(4, "long_scaled") + """
SELECT id, list(coalesce(v, 0.0) ORDER BY slot) AS features,
  coalesce(list(feature ORDER BY feature) FILTER (WHERE seen < (SELECT max(scrape_id) FROM listings)), []) AS repaired,
  coalesce(list(feature ORDER BY feature) FILTER (WHERE seen IS NULL), []) AS missing, any_value(cluster) AS cluster
FROM best JOIN names USING (slot) JOIN km_labels USING (id) GROUP BY id
"""
