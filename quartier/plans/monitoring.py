"""Jobs that follow the market over its scrapes: how long a model stays fit, and how prices move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.cleaning import clean_price
from quartier.operators import reports
from quartier.operators.medians import group_medians
from quartier.operators.snapshots import snapshot_listings
from quartier.plans.context import SQL_CLEANED_ROWS, SQL_FEATURE_VALUES, SQL_MAIN_LABELS, MarketJob, market_model
from quartier.plans.market import SNAPSHOT_LISTINGS_SQL
from quartier.plans.segments import fit_each_scrape, following_scrapes, label_with_model
from quartier.session import broadcast_if_small, materialize, output_root
from quartier.sources.models import FixedModel, load_model, save_model


def usable_price(c: str = "price"):
    """The cleaned nightly price where it is finite and above 0, else NULL."""
    price = clean_price(c)
    return F.when((price > 0) & (price < float("inf")), price)


def monitor_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """How well the model of the first scrape still fits each scrape: (scrape_id, rows, median_distance, agreement).

    The model fitted on the earliest scrape is saved under ``model_dir``, by default below the
    session's output root, and loaded from there to label every scrape. ``agreement`` compares these
    labels with those of a fit on the scrape itself; when it drops, or distances grow, it is time to refit.
    """
    model_dir = model_dir or f"{output_root(spark)}/first_scrape_model"
    job = MarketJob(spark, tables_dir)
    fitted, stats, centres = fit_each_scrape(job)
    if not centres:
        return spark.createDataFrame([], "scrape_id long, rows long, median_distance double, agreement double")
    first = min(centres)
    scaler = stats.where(F.col("scrape_id") == first).first()
    figures = lambda name: [float(scaler[f"{name}_{s}"] or 0.0) for s in range(len(job.run.features))]
    save_model(spark, FixedModel(job.run.features, job.run.as_of, figures("mean"), figures("std"), centres[first]), model_dir)
    saved = materialize(label_with_model(snapshot_listings(job.listings), load_model(spark, model_dir)))
    pairs = saved.select("scrape_id", "id", F.col("cluster").alias("a")).join(
        fitted.select("scrape_id", "id", F.col("cluster").alias("b")), ["scrape_id", "id"])
    return group_medians(saved, ["scrape_id"], "distance").join(
        reports.adjusted_rand_index_by(pairs, "scrape_id").select("scrape_id", "ari"), "scrape_id"
    ).select("scrape_id", "rows", F.col("median").alias("median_distance"), F.col("ari").alias("agreement"))


def seasonal_price_trends(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Like-for-like price change from each scrape to the next, per segment, as a median over listings priced in both.

    Listings that enter or leave between two scrapes don't count. Segments are those of the newest model
    saved under ``model_dir``, or without a folder of one fitted on the market.
    """
    snaps = snapshot_listings(MarketJob(spark, tables_dir).listings)
    labels = label_with_model(snaps, market_model(spark, tables_dir, model_dir)).select("scrape_id", "id", "cluster")
    prices = materialize(snaps.select("scrape_id", "id", usable_price().alias("price")).where("price is not null"))
    start = prices.join(labels, ["scrape_id", "id"]).withColumnRenamed("scrape_id", "from_scrape").join(
        broadcast_if_small(following_scrapes(snaps)), "from_scrape")
    end = prices.select(F.col("scrape_id").alias("to_scrape"), "id", F.col("price").alias("later"))
    change = start.join(end, ["to_scrape", "id"]).withColumn("change", F.col("later") / F.col("price") - 1)
    keys = ["from_scrape", "to_scrape", "cluster"]
    return group_medians(change, keys, "change").select(*keys, F.col("rows").alias("listings"), F.col("median").alias("price_change"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

SEASONAL_PRICE_TRENDS_SQL = "WITH " + SQL_MAIN_LABELS + """,
history AS (WITH """ + SQL_CLEANED_ROWS.format(source="(" + SNAPSHOT_LISTINGS_SQL + ")") + """ SELECT * FROM cleaned),
vectors AS (
  SELECT scrape_id, id, CASE WHEN price_clean > 0 AND isfinite(price_clean) THEN price_clean END AS price,
    [""" + SQL_FEATURE_VALUES + """] AS v
  FROM history
),
scaled AS (
  SELECT v.scrape_id, v.id, s.slot, CASE WHEN s.std = 0 THEN 0.0 ELSE (v.v[s.slot + 1] - s.mean) / s.std END AS x
  FROM vectors v, slot_stats s
),
nearest AS (
  SELECT scrape_id, id, first(cluster ORDER BY d2, cluster) AS cluster FROM (
    SELECT s.scrape_id, s.id, c.cluster, sum((s.x - c.cv) * (s.x - c.cv)) AS d2
    FROM scaled s JOIN km_c5 c USING (slot) GROUP BY ALL) GROUP BY ALL
),
following AS (SELECT scrape_id, lead(scrape_id) OVER (ORDER BY scrape_id) AS next_id FROM (SELECT DISTINCT scrape_id FROM history))
SELECT a.scrape_id AS from_scrape, b.scrape_id AS to_scrape, CAST(n.cluster AS INTEGER) AS cluster, count(*) AS listings,
  median(b.price / a.price - 1) AS price_change
FROM vectors a JOIN following f USING (scrape_id) JOIN vectors b ON b.scrape_id = f.next_id AND b.id = a.id
JOIN nearest n ON n.scrape_id = a.scrape_id AND n.id = a.id
WHERE a.price IS NOT NULL AND b.price IS NOT NULL GROUP BY ALL
"""
