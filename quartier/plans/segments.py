"""Jobs built on the reproducible k-means labels of the market."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartier.operators import reports
from quartier.operators.kmeans import assign_to_centres, grouped_kmeans, initial_centres, multi_kmeans
from quartier.operators.features import assemble, feature_stats, scale_expression
from quartier.operators.incremental import VersionedTable, fingerprints, upserted
from quartier.operators.snapshots import snapshot_listings
from quartier.plans.context import (
    LISTING_FEATURES, REPRODUCIBLE_UPDATES, SQL_FEATURES, SQL_MAIN_LABELS, MarketJob,
    market_model, sql_reproducible_kmeans,
)
from quartier.session import output_root, table_root
from quartier.sources.folders import publish
from quartier.sources.tables import run_for


def reproducible_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic k-means labels (k 4, scaled space, 5 updates): id, cluster, distance.

    The final centres are published, for jobs that label later rows.
    """
    result = MarketJob(spark, tables_dir).main_labels
    publish(result.centres_frame(spark).coalesce(1), f"{output_root(spark)}/segment_centres")
    return result.labels


def reproducible_kmeans_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centres of the reproducible k-means as (cluster, slot, value)."""
    return MarketJob(spark, tables_dir).main_labels.centres_frame(spark)


def _labelled_market(job: MarketJob) -> DataFrame:
    return job.prepared.df.join(job.main_labels.labels.select("id", "cluster"), "id")


def segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, cleaned price, room type and segment of every market listing."""
    return reports.segment_report(_labelled_market(MarketJob(spark, tables_dir)))


def preview_listings(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first twenty rows of the segment report by id."""
    return reports.preview(segment_report(spark, tables_dir), n)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per segment."""
    return reports.cluster_sizes(MarketJob(spark, tables_dir).main_labels.labels)


def cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct segments in use."""
    return reports.cluster_count(MarketJob(spark, tables_dir).main_labels.labels)


def segment_sizes_and_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean price (missing counted as 0) of each segment."""
    return reports.sizes_and_prices(_labelled_market(MarketJob(spark, tables_dir)))


def cluster_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map layer: listing positions coloured by segment."""
    return reports.cluster_layer(_labelled_market(MarketJob(spark, tables_dir)))


def price_tenure_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price against host tenure, one point per listing, with its segment."""
    return reports.price_tenure_points(_labelled_market(MarketJob(spark, tables_dir)))


def price_tenure_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price against tenure binned by years and 50-unit price bands per segment."""
    return reports.price_tenure_bins(price_tenure_points(spark, tables_dir))


def cluster_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment map aggregated to 0.01-degree cells."""
    return reports.map_tiles(_labelled_market(MarketJob(spark, tables_dir)))


def segment_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features set the segments apart: the share of each feature's variation that lies between segments."""
    job = MarketJob(spark, tables_dir)
    return reports.feature_importance(_labelled_market(job), job.run.features, "scaled_features")


def cluster_room_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments against room types, with each combination's share of its segment."""
    return reports.cluster_mix(_labelled_market(MarketJob(spark, tables_dir)), "room_type")


def cluster_license_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments against the licence flag, with each combination's share of its segment."""
    return reports.cluster_mix(_labelled_market(MarketJob(spark, tables_dir)), "license")


def host_portfolio_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: market listings, segments used and the dominant segment's share."""
    return reports.host_portfolio(_labelled_market(MarketJob(spark, tables_dir)))


def centroid_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coordinate of every main centre next to the mean of the centre's members."""
    job = MarketJob(spark, tables_dir)
    result = job.main_labels
    return reports.centroid_table(
        job.prepared.df, result.labels, result.centres, job.run.features, "scaled_features"
    )


def centroid_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-space centres (k 5) by the selected features, for a radar chart."""
    job = MarketJob(spark, tables_dir, purpose="geo")
    result = job.kmeans()
    return reports.centroid_profile(spark, result.centres, job.run.features, job.run.selected)


def centroid_original_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main centres converted back to prices, scores and days."""
    job = MarketJob(spark, tables_dir)
    return reports.centres_in_original_units(
        spark, job.main_labels.centres, job.run.features, job.prepared.means, job.prepared.stds
    )


def assign_nearest_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels from a fixed set of centres: the scaled vectors of the four lowest ids."""
    job = MarketJob(spark, tables_dir)
    df = job.prepared.df
    centres = initial_centres(df, "scaled_features", job.run.k)
    return assign_to_centres(df, "scaled_features", centres)


def elbow_curve_reproducible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the reproducible k-means for every elbow run.

    All elbow fits run together: one job per update serves every k.
    """
    job = MarketJob(spark, tables_dir)
    runs = [r for r in job.runs if r.purpose == "elbow"]
    if not runs:
        return spark.createDataFrame([], "run_id bigint, k int, wcss double")
    labels, _ = multi_kmeans(job.prepared.df, "scaled_features", {r.run_id: r.k for r in runs},
                             REPRODUCIBLE_UPDATES)
    ks = spark.createDataFrame([(r.run_id, r.k) for r in runs], "run bigint, k int")
    return labels.groupBy("run").agg(
        F.sum(F.col("distance") * F.col("distance")).alias("wcss")
    ).join(F.broadcast(ks), "run").select(F.col("run").alias("run_id"), "k", "wcss")


def fit_each_scrape(job: MarketJob) -> tuple[DataFrame, DataFrame, dict]:
    """Reproducible k-means fitted on every scrape: labels, the scaler's figures and centres per scrape_id."""
    run = job.run
    dims = len(run.features)
    from quartier.session import broadcast_if_small, materialize

    rows = materialize(assemble(snapshot_listings(job.listings), run.features, run.as_of,
                                keep=("scrape_id",)).select("scrape_id", "id", "features"))
    stats = broadcast_if_small(feature_stats(rows, "features", dims, ["scrape_id"]))
    scaled = rows.join(stats, "scrape_id").select(
        "scrape_id", "id",
        scale_expression("features", [F.col(f"mean_{s}") for s in range(dims)],
                         [F.col(f"std_{s}") for s in range(dims)]).alias("scaled_features"),
    )
    scaled = materialize(scaled)
    labels, centres = grouped_kmeans(scaled, "scrape_id", "scaled_features", run.k, dims,
                                     REPRODUCIBLE_UPDATES)
    return labels.select("scrape_id", "id", "cluster", "distance"), stats, centres


def segment_each_scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible k-means (k 4, scaled within the scrape) fitted on every scrape separately."""
    return fit_each_scrape(MarketJob(spark, tables_dir))[0]


def label_with_model(rows: DataFrame, model, keep=("scrape_id",)) -> DataFrame:
    """Label rows with a fixed model: zero-filled features, fixed scaling, nearest fixed centre."""
    from quartier.functions.vectors import with_nearest

    assembled = assemble(rows, model.features, model.as_of, keep=keep)
    scaled = assembled.select(
        "id", *keep, scale_expression("features", model.means, model.stds).alias("scaled")
    )
    return with_nearest(scaled, "scaled", model.centres, len(model.centres), len(model.features),
                        keep=["id", *keep])


def following_scrapes(rows: DataFrame) -> DataFrame:
    """(from_scrape, to_scrape): each scrape_id and the next one present, a table of one row per scrape."""
    scrapes = rows.select("scrape_id").distinct()
    return scrapes.select(
        F.col("scrape_id").alias("from_scrape"), F.lead("scrape_id").over(Window.orderBy("scrape_id")).alias("to_scrape")
    ).filter(F.col("to_scrape").isNotNull())


def segment_transitions(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Listings moving between segments from each scrape to the next, under one fixed model.

    The model is the newest saved under ``model_dir``, or without a folder one fitted on the market.

    Each scrape is paired with the next scrape present (a table of one row
    per scrape, joined by broadcast after its size is checked); the labels of
    each scrape are joined to those of the next scrape on the listing id.
    """
    from quartier.session import broadcast_if_small

    job = MarketJob(spark, tables_dir)
    model = market_model(spark, tables_dir, model_dir)
    labels = label_with_model(snapshot_listings(job.listings), model).select("scrape_id", "id", "cluster")
    start = labels.withColumnRenamed("scrape_id", "from_scrape").join(
        broadcast_if_small(following_scrapes(labels)), "from_scrape"
    ).select("from_scrape", "to_scrape", "id", F.col("cluster").alias("from_cluster"))
    end = labels.select(
        F.col("scrape_id").alias("to_scrape"), "id", F.col("cluster").alias("to_cluster")
    )
    return start.join(end, ["to_scrape", "id"]).groupBy(
        "from_scrape", "to_scrape", "from_cluster", "to_cluster"
    ).agg(F.count(F.lit(1)).alias("listings"))


def incremental_segment_refresh(spark: SparkSession, tables_dir: str,
                                table_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Apply every scrape to a segments table keyed by listing and return the table.

    The table lies under ``table_dir`` in a folder of its own for each source
    and model, so that neither ever reads the other's labels. Scrapes that are
    unchanged since they were applied are skipped; late ones, and late rows of earlier ones, are merged.
    """
    job = MarketJob(spark, tables_dir)
    model = market_model(spark, tables_dir, model_dir)
    state = repr((tables_dir, model.features, model.as_of, model.means, model.stds, model.centres))
    name = hashlib.sha256(state.encode()).hexdigest()[:16]
    table = VersionedTable(spark, f"{table_dir or table_root(spark) + '/segments'}/{name}")
    snaps = snapshot_listings(job.listings)

    def with_scrapes(now: DataFrame | None, scrape_ids: list[int]) -> DataFrame:
        rows = label_with_model(snaps.filter(F.col("scrape_id").isin(scrape_ids)), model, keep=("scrape_id", "scraped_at"))
        return upserted(now, rows.select("id", "scrape_id", "scraped_at", "cluster", "distance"), "id", ("scrape_id", "scraped_at"))

    table.apply_changed(fingerprints(snaps, "scrape_id"), with_scrapes)
    now = table.current()
    if now is None:
        return spark.createDataFrame([], "id long, scrape_id long, cluster int, distance double")
    return now.drop("scraped_at")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_LABELLED = "WITH " + SQL_MAIN_LABELS + """,
labelled AS (SELECT f.*, k.cluster FROM feats f JOIN km_labels k USING (id))
"""

REPRODUCIBLE_KMEANS_SQL = "WITH " + SQL_MAIN_LABELS + "\nSELECT id, cluster, distance FROM km_labels"

CLUSTER_SIZES_SQL = "WITH " + SQL_MAIN_LABELS + "\nSELECT cluster, count(*) AS n FROM km_labels GROUP BY cluster"

CLUSTER_COUNT_SQL = "WITH " + SQL_MAIN_LABELS + "\nSELECT count(DISTINCT cluster) AS clusters FROM km_labels"

SEGMENT_SIZES_AND_PRICES_SQL = _LABELLED + """
SELECT cluster, count(*) AS listings, avg(price) AS avg_price FROM labelled GROUP BY cluster
"""

SEGMENT_REPORT_SQL = _LABELLED + """
SELECT id, latitude, longitude, price, room_type, cluster FROM labelled
"""

PREVIEW_LISTINGS_SQL = _LABELLED + """
SELECT id, latitude, longitude, price, room_type, cluster FROM labelled ORDER BY id LIMIT 20
"""

CLUSTER_LAYER_SQL = _LABELLED + """
SELECT id, latitude, longitude, cluster,
  (['red', 'blue', 'green', 'purple', 'orange'])[(cluster % 5) + 1] AS color
FROM labelled
"""

PRICE_TENURE_POINTS_SQL = _LABELLED + """
SELECT id, host_since_days, price, cluster FROM labelled
"""

PRICE_TENURE_BINS_SQL = _LABELLED + """
SELECT cluster, CAST(floor(host_since_days / 365.0) AS INTEGER) AS tenure_years,
  50.0 * floor(price / 50.0) AS price_band, count(*) AS listings, avg(price) AS avg_price
FROM labelled GROUP BY ALL
"""

CLUSTER_MAP_TILES_SQL = _LABELLED + """
SELECT CAST(floor(latitude * 100.0) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100.0) AS BIGINT) AS cell_lon,
  cluster, count(*) AS listings, avg(price) AS avg_price
FROM labelled GROUP BY ALL
"""

SEGMENT_FEATURE_IMPORTANCE_SQL = "WITH " + SQL_MAIN_LABELS + """,
names AS (SELECT * FROM """ + "(VALUES " + ", ".join(
    f"({i}, '{n}')" for i, n in enumerate(LISTING_FEATURES)) + """) AS t(slot, feature)),
per AS (SELECT s.slot, k.cluster, count(*) AS n, avg(s.v) AS m FROM long_scaled s JOIN km_labels k USING (id) GROUP BY ALL),
overall AS (SELECT slot, avg(v) AS m, var_pop(v) * count(*) AS t FROM long_scaled GROUP BY slot)
SELECT CAST(o.slot AS INTEGER) AS slot, any_value(names.feature) AS feature,
  CASE WHEN any_value(o.t) = 0 THEN 0.0 ELSE sum(p.n * (p.m - o.m) * (p.m - o.m)) / any_value(o.t) END AS importance
FROM per p JOIN overall o USING (slot) JOIN names USING (slot) GROUP BY o.slot
"""

CLUSTER_ROOM_TYPE_MIX_SQL = _LABELLED + """
SELECT cluster, room_type, count(*) AS listings,
  count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share
FROM labelled GROUP BY cluster, room_type
"""

CLUSTER_LICENSE_MIX_SQL = _LABELLED + """
SELECT cluster, license, count(*) AS listings,
  count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share
FROM labelled GROUP BY cluster, license
"""

HOST_PORTFOLIO_SEGMENTS_SQL = _LABELLED + """,
per AS (SELECT host_id, cluster, count(*) AS n FROM labelled GROUP BY host_id, cluster)
SELECT host_id, sum(n) AS listings, count(*) AS clusters,
  first(cluster ORDER BY n DESC, cluster) AS main_cluster, max(n) / sum(n) AS main_share
FROM per GROUP BY host_id
"""

CENTROID_TABLE_SQL = "WITH " + SQL_MAIN_LABELS + """,
names AS (SELECT * FROM """ + "(VALUES " + ", ".join(
    f"({i}, '{n}')" for i, n in enumerate(LISTING_FEATURES)) + """) AS t(slot, feature)),
member_means AS (
  SELECT k.cluster, s.slot, avg(s.v) AS member_mean FROM long_scaled s JOIN km_labels k USING (id)
  GROUP BY k.cluster, s.slot
)
SELECT CAST(c.cluster AS INTEGER) AS cluster, CAST(c.slot AS INTEGER) AS slot, names.feature,
  c.cv AS centre, m.member_mean
FROM km_c5 c JOIN names USING (slot) LEFT JOIN member_means m USING (cluster, slot)
"""

CENTROID_ORIGINAL_UNITS_SQL = "WITH " + SQL_MAIN_LABELS + """,
names AS (SELECT * FROM """ + "(VALUES " + ", ".join(
    f"({i}, '{n}')" for i, n in enumerate(LISTING_FEATURES)) + """) AS t(slot, feature))
SELECT CAST(c.cluster AS INTEGER) AS cluster, CAST(c.slot AS INTEGER) AS slot, names.feature,
  c.cv AS centre_scaled, CASE WHEN s.std = 0 THEN s.mean ELSE c.cv * s.std + s.mean END AS centre_original
FROM km_c5 c JOIN names USING (slot) JOIN slot_stats s USING (slot)
"""

ASSIGN_NEAREST_CENTRE_SQL = "WITH " + SQL_FEATURES + "," + sql_reproducible_kmeans(
    4, "long_scaled", updates=0, prefix="fixed") + """
SELECT id, cluster, distance FROM fixed_labels
"""

CENTROID_PROFILE_SQL = "WITH " + SQL_FEATURES + "," + sql_reproducible_kmeans(5, "long_raw", prefix="geo") + """
SELECT CAST(cluster AS INTEGER) AS cluster,
  max(CASE WHEN slot = 22 THEN cv END) AS price, max(CASE WHEN slot = 7 THEN cv END) AS latitude,
  max(CASE WHEN slot = 8 THEN cv END) AS longitude, max(CASE WHEN slot = 23 THEN cv END) AS license
FROM geo_c5 GROUP BY cluster
"""

ELBOW_CURVE_REPRODUCIBLE_SQL = "WITH " + SQL_FEATURES + "," + ",".join(
    sql_reproducible_kmeans(k, "long_scaled", prefix=f"e{k}") for k in range(2, 11)
) + "\n" + "\nUNION ALL\n".join(
    f"SELECT r.run_id, r.k, (SELECT sum(distance * distance) FROM e{k}_labels) AS wcss "
    f"FROM segment_runs r WHERE r.purpose = 'elbow' AND r.k = {k}"
    for k in range(2, 11)
)


def segment_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centres of the main reproducible segmentation: (cluster, slot, feature, value).

    This is the model table that labelling jobs load; with the scaler
    statistics it is all that is needed to assign new rows.
    """
    job = MarketJob(spark, tables_dir)
    return job.main_labels.centres_frame(spark, job.run.features)


SEGMENT_CENTRES_SQL = "WITH " + SQL_MAIN_LABELS + """,
names AS (SELECT * FROM """ + "(VALUES " + ", ".join(
    f"({i}, '{n}')" for i, n in enumerate(LISTING_FEATURES)) + """) AS t(slot, feature))
SELECT CAST(c.cluster AS INTEGER) AS cluster, CAST(c.slot AS INTEGER) AS slot, names.feature, c.cv AS value
FROM km_c5 c JOIN names USING (slot)
"""


NEIGHBOURHOOD_SEGMENT_MIX_SQL = _LABELLED + """
SELECT neighbourhood, cluster, count(*) AS listings,
  count(*) / sum(count(*)) OVER (PARTITION BY neighbourhood) AS share
FROM labelled GROUP BY neighbourhood, cluster
"""
