"""Shared set-up of the jobs: run settings, the market and its prepared features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quartier.operators.features import PreparedFeatures, prepare_features
from quartier.operators.kmeans import KMeansResult, reproducible_kmeans
from quartier.operators.snapshots import market_listings
from quartier.sources.models import FixedModel, load_model
from quartier.sources.tables import SegmentRun, load_segment_runs, read_listings, run_for

# Lloyd updates of the reproducible k-means used by the reports.
REPRODUCIBLE_UPDATES = 5


@dataclass
class MarketJob:
    """The market of the newest scrape, prepared with the settings of one run."""

    spark: SparkSession
    tables_dir: str
    purpose: str = "main"
    settings: SegmentRun | None = None

    @cached_property
    def runs(self) -> list[SegmentRun]:
        return load_segment_runs(self.spark, self.tables_dir)

    @cached_property
    def run(self) -> SegmentRun:
        return self.settings or run_for(self.runs, self.purpose)

    @cached_property
    def listings(self) -> DataFrame:
        return read_listings(self.spark, self.tables_dir)

    @cached_property
    def market(self) -> DataFrame:
        return market_listings(self.listings)

    @cached_property
    def prepared(self) -> PreparedFeatures:
        return prepare_features(self.market, self.run.features, self.run.as_of)

    def kmeans(self, k: int | None = None, space: str | None = None,
               updates: int = REPRODUCIBLE_UPDATES) -> KMeansResult:
        """Reproducible k-means on the prepared market (defaults: this run's k and space)."""
        k = self.run.k if k is None else k
        space = self.run.space if space is None else space
        return reproducible_kmeans(self.prepared.df, self.prepared.vectors(space), k, updates)

    @cached_property
    def main_labels(self) -> KMeansResult:
        """Labels of the main segmentation (reproducible, k 4, scaled space)."""
        main = run_for(self.runs, "main")
        return self.kmeans(main.k, main.space)


def fit_market_model(spark: SparkSession, tables_dir: str) -> FixedModel:
    """Fit the main segmentation on the market (scaler plus reproducible k-means centres)."""
    job = MarketJob(spark, tables_dir)
    return FixedModel(
        job.run.features, job.run.as_of, job.prepared.means, job.prepared.stds,
        job.main_labels.centres,
    )


def market_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> FixedModel:
    """The newest model saved under ``model_dir``, or without a folder one fitted on the market."""
    return load_model(spark, model_dir) if model_dir else fit_market_model(spark, tables_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered as views under their
# names. These restate the jobs declaratively, one CTE chain per result, and
# serve as independent checks of the Spark jobs.

# The 24 features in vector order, as configured for the listings market.
LISTING_FEATURES = (
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value", "latitude", "longitude", "reviews_per_month",
    "calculated_host_listings_count", "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms", "calculated_host_listings_count_shared_rooms",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d",
    "host_since_days", "price", "license",
)


def _sql_fill(expr: str) -> str:
    return f"coalesce(CASE WHEN isnan(CAST({expr} AS DOUBLE)) THEN NULL ELSE CAST({expr} AS DOUBLE) END, 0.0)"


def sql_feature(name: str) -> str:
    return {"price": "price_clean", "license": "CAST(license_flag AS DOUBLE)",
            "host_since_days": "CAST(hsd AS DOUBLE)"}.get(name, name)


SQL_CLEANED_ROWS = r"""
cfg AS (SELECT as_of FROM segment_runs WHERE purpose = 'main' ORDER BY run_id LIMIT 1),
stripped AS (
  SELECT l.*,
    regexp_replace(regexp_replace(l.price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS _pt,
    regexp_replace(l.host_since, '^\s+|\s+$', '', 'g') AS _hs
  FROM {source} l
),
cleaned AS (
  SELECT s.* EXCLUDE (_pt, _hs),
    CASE WHEN regexp_full_match(_pt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CAST(_pt AS DOUBLE)
         WHEN _pt = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS price_clean,
    CASE WHEN license = 'Exempt' THEN 0 ELSE 1 END AS license_flag,
    CASE WHEN regexp_full_match(_hs, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?')
      THEN CAST((SELECT as_of FROM cfg) - TRY_CAST(
        regexp_extract(_hs, '^([0-9]{{4}})', 1) || '-'
        || lpad(coalesce(nullif(regexp_extract(_hs, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1'), 2, '0') || '-'
        || lpad(coalesce(nullif(regexp_extract(_hs, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})$', 1), ''), '1'), 2, '0')
        AS DATE) AS INTEGER)
    END AS hsd
  FROM stripped s
)"""

# The zero-filled feature vector of a cleaned row.
SQL_FEATURE_VALUES = ", ".join(_sql_fill(sql_feature(f)) for f in LISTING_FEATURES)

SQL_MARKET = """
market AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS _rn
    FROM listings WHERE scrape_id = (SELECT max(scrape_id) FROM listings)
  ) WHERE _rn = 1
)"""

# Standardises ``long_raw`` (id, slot, v) to ``long_scaled``.
SQL_SCALED = """
slot_stats AS (
  SELECT slot, avg(v) AS mean, coalesce(stddev_samp(v), 0.0) AS std FROM long_raw GROUP BY slot
),
long_scaled AS (
  SELECT l.id, l.slot, CASE WHEN s.std = 0 THEN 0.0 ELSE (l.v - s.mean) / s.std END AS v
  FROM long_raw l JOIN slot_stats s USING (slot)
)"""

SQL_FEATURES = SQL_MARKET + "," + SQL_CLEANED_ROWS.format(source="market") + """,
feats AS (
  SELECT id, room_type, host_id, neighbourhood,
    """ + _sql_fill("latitude") + """ AS latitude,
    """ + _sql_fill("longitude") + """ AS longitude,
    """ + _sql_fill("reviews_per_month") + """ AS reviews_per_month,
    """ + _sql_fill("price_clean") + """ AS price,
    license_flag AS license,
    CAST(coalesce(hsd, 0) AS INTEGER) AS host_since_days,
    [""" + SQL_FEATURE_VALUES + """] AS features
  FROM cleaned
),
long_raw AS (
  SELECT id, r.i - 1 AS slot, features[r.i] AS v FROM feats, range(1, """ + str(len(LISTING_FEATURES) + 1) + """) r(i)
),""" + SQL_SCALED


def sql_reproducible_kmeans(k: int, long_table: str, updates: int = REPRODUCIBLE_UPDATES,
                            prefix: str = "km") -> str:
    """CTEs of the reproducible k-means over a long (id, slot, v) table.

    Member sums are exact decimals; means are rounded half away from zero.

    Ends with ``{prefix}_labels(id, cluster, distance)`` and
    ``{prefix}_c{updates}(cluster, slot, cv)``, the final centres.
    """
    parts = [f"""
{prefix}_c0 AS (
  SELECT s.cluster, l.slot, l.v AS cv
  FROM (SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS cluster
        FROM (SELECT DISTINCT id FROM {long_table}) ORDER BY id LIMIT {k}) s
  JOIN {long_table} l USING (id)
)"""]
    for u in range(updates + 1):
        parts.append(f"""
{prefix}_d{u} AS (
  SELECT l.id, c.cluster, sum((l.v - c.cv) * (l.v - c.cv)) AS d2
  FROM {long_table} l JOIN {prefix}_c{u} c USING (slot) GROUP BY l.id, c.cluster
),
{prefix}_a{u} AS (
  SELECT id, first(cluster ORDER BY d2, cluster) AS cluster, min(d2) AS d2 FROM {prefix}_d{u} GROUP BY id
)""")
        if u < updates:
            parts.append(f"""
{prefix}_m{u + 1} AS (
  SELECT a.cluster, l.slot,
    CAST(round(CAST(CAST(sum(CAST(l.v AS DECIMAL(38, 12))) / count(*) AS VARCHAR) AS DECIMAL(38, 15)), 6) AS DOUBLE) AS cv
  FROM {prefix}_a{u} a JOIN {long_table} l USING (id) GROUP BY a.cluster, l.slot
),
{prefix}_c{u + 1} AS (
  SELECT * FROM {prefix}_m{u + 1}
  UNION ALL
  SELECT * FROM {prefix}_c{u} WHERE cluster NOT IN (SELECT cluster FROM {prefix}_m{u + 1})
)""")
    parts.append(f"""
{prefix}_labels AS (
  SELECT id, cluster, sqrt(d2) AS distance FROM {prefix}_a{updates}
)""")
    return ",".join(parts)


# Market features, then the main segmentation's reproducible k-means labels
# (k 4, scaled space) as ``km_labels`` and its final centres as ``km_c5``.
SQL_MAIN_LABELS = SQL_FEATURES + "," + sql_reproducible_kmeans(4, "long_scaled")

# Raw and scaled vectors per listing, plus the main labels.
SQL_MAIN_VECTORS = SQL_MAIN_LABELS + """,
raw_vec AS (SELECT id, features AS vec FROM feats),
scaled_vec AS (SELECT id, list(v ORDER BY slot) AS vec FROM long_scaled GROUP BY id)"""


def sql_silhouette(labels: str, vectors: str, prefix: str = "sil") -> str:
    """CTEs of the exact Euclidean silhouette: ``{prefix}_samples(id, cluster, silhouette)``."""
    return f"""
{prefix}_sizes AS (SELECT cluster, count(*) AS n FROM {labels} GROUP BY cluster),
{prefix}_sums AS (
  SELECT a.id, a.cluster AS own, b.cluster AS other, sum(list_distance(va.vec, vb.vec)) AS s
  FROM {labels} a JOIN {vectors} va ON va.id = a.id
  JOIN {labels} b ON a.id <> b.id JOIN {vectors} vb ON vb.id = b.id
  GROUP BY a.id, a.cluster, b.cluster
),
{prefix}_ab AS (
  SELECT l.id, l.cluster, z.n AS own_n,
    coalesce((SELECT s FROM {prefix}_sums x WHERE x.id = l.id AND x.other = l.cluster), 0) / nullif(z.n - 1, 0) AS a,
    (SELECT min(x.s / y.n) FROM {prefix}_sums x JOIN {prefix}_sizes y ON y.cluster = x.other
      WHERE x.id = l.id AND x.other <> l.cluster) AS b
  FROM {labels} l JOIN {prefix}_sizes z USING (cluster)
),
{prefix}_samples AS (
  SELECT id, cluster,
    CASE WHEN own_n = 1 THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS silhouette
  FROM {prefix}_ab
)"""
