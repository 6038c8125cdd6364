"""Jobs over the market (newest scrape) and the scrape history that need no clustering."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.cleaning import clean_price, is_missing, zero_fill
from quartier.operators import reports, snapshots
from quartier.operators.changes import KEYS, change_feed
from quartier.operators.features import prepare_features
from quartier.operators.incremental import VersionedTable, fingerprints
from quartier.plans.context import SQL_CLEANED_ROWS, SQL_FEATURES, SQL_MARKET, MarketJob
from quartier.session import output_root, table_root
from quartier.sources.folders import published
from quartier.sources.tables import LISTING_COLUMNS, load_segment_runs, read_listings, run_for

# Room types the segmentation recognises, matched exactly.
KNOWN_ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")

# Review-score columns; scores run from 0 to 5.
REVIEW_SCORES = (
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value",
)


def _as_of(spark: SparkSession, tables_dir: str):
    return run_for(load_segment_runs(spark, tables_dir), "main").as_of


def snapshot_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing per scrape: the latest re-scrape, exact repeats dropped.

    The snapshot is published partitioned by scrape and read back from there.
    """
    found = snapshots.snapshot_listings(read_listings(spark, tables_dir))
    return published(found, f"{output_root(spark)}/snapshot", partition_by=("scrape_id",))


def listing_change_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each scrape added, removed or changed: (from_scrape, to_scrape, id, change, changed_columns).

    The feed is published with the new values under ``out_dir``, by default below the session's output
    root, for ``quartier.operators.changes.apply_changes`` to bring other tables up to date.
    """
    feed = change_feed(snapshots.snapshot_listings(read_listings(spark, tables_dir)))
    return published(feed, f"{out_dir or output_root(spark)}/listing_changes", partition_by=("to_scrape",)).drop("values")


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's latest state with its first scrape and number of scrapes seen.

    The table is kept in a folder for each source, which a later run brings up to date.
    """
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return refresh_current_listings(spark, tables_dir, f"{table_root(spark)}/current_listings/{source}")


def clean_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned price, licence flag and tenure of every distinct scraped row, without zero fill."""
    return snapshots.clean_listing_history(read_listings(spark, tables_dir), _as_of(spark, tables_dir))


def price_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null price texts that do not give a usable number, with row and listing counts."""
    listings = read_listings(spark, tables_dir)
    return (
        listings.select("price", "id")
        .filter(F.col("price").isNotNull() & is_missing(clean_price("price")))
        .groupBy(F.col("price").alias("price_text"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("listings"))
    )


def validate_listing_rows(spark: SparkSession, tables_dir: str,
                          quarantine_path: str | None = None) -> DataFrame:
    """Distinct scraped rows with at least one problem, each named by a code; published as the quarantine table."""
    listings = read_listings(spark, tables_dir)
    as_of = _as_of(spark, tables_dir)
    rows = listings.dropDuplicates(["id", "scrape_id", "scraped_at"])
    from quartier.functions.cleaning import host_since_days

    lat, lon = F.col("latitude"), F.col("longitude")
    bad_coordinates = (
        is_missing(lat) | is_missing(lon)
        | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
        | ((lat == 0) & (lon == 0))
    )
    bad_scores = F.lit(False)
    for c in REVIEW_SCORES:
        bad_scores = bad_scores | F.coalesce((F.col(c) < 0) | (F.col(c) > 5), F.lit(False))
    checks = [
        ("coordinates", bad_coordinates),
        ("host_since", host_since_days("host_since", as_of).isNull()),
        ("price", is_missing(clean_price("price"))),
        ("room_type", ~F.coalesce(F.col("room_type").isin(*KNOWN_ROOM_TYPES), F.lit(False))),
        ("scores", bad_scores),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in sorted(checks)]),
        lambda x: x.isNotNull(),
    )
    flagged = rows.select("id", "scrape_id", "scraped_at", problems.alias("problems")).filter(
        F.size("problems") > 0
    )
    return published(flagged, quarantine_path or f"{output_root(spark)}/quarantine", partition_by=("scrape_id",))


def duplicate_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape: rows, distinct rows, listings, exact repeats and listings scraped more than once."""
    listings = read_listings(spark, tables_dir).select("scrape_id", "id", "scraped_at")
    per_listing = listings.groupBy("scrape_id", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("scraped_at").alias("times")
    )
    return per_listing.groupBy("scrape_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("times").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.sum(F.when(F.col("times") > 1, 1).otherwise(0)).cast("long").alias("rescraped_listings"),
    ).select(
        "scrape_id", "rows", "distinct_rows", "listings",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "rescraped_listings",
    )


def host_listing_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's market listings against the listing counts the source publishes."""
    market = MarketJob(spark, tables_dir).market
    return market.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("calculated_host_listings_count").alias("published_min"),
        F.max("calculated_host_listings_count").alias("published_max"),
    ).select(
        "host_id", "listings", "published_min", "published_max",
        F.when(F.col("published_min").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("listings").between(F.col("published_min"), F.col("published_max")))
        .alias("matches"),
    )


def kpis_by_scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of every scrape's snapshot: listings, mean price and reviews (truncated)."""
    snaps = snapshots.snapshot_listings(read_listings(spark, tables_dir))
    values = snaps.select(
        "scrape_id", zero_fill(clean_price("price")).alias("p"), zero_fill("reviews_per_month").alias("r")
    )
    return values.groupBy("scrape_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_listings"),
        reports.truncated_mean("p").alias("avg_price"),
        reports.truncated_mean("r").alias("avg_reviews"),
    )


def neighbourhood_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, mean price and mean monthly reviews per district of the market."""
    market = MarketJob(spark, tables_dir).market
    return reports.market_kpis(market, ["neighbourhood"]).select(
        "neighbourhood", F.col("listings").cast("long"), "avg_price", "avg_reviews"
    )


def license_share_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings exactly marked ``Exempt`` per district of the market."""
    market = MarketJob(spark, tables_dir).market
    return reports.license_share(market, ["neighbourhood"]).select(
        "neighbourhood", F.col("listings").cast("long"), "exempt", "exempt_share"
    )


def room_type_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map layer: market listings coloured by room type."""
    return reports.room_type_layer(MarketJob(spark, tables_dir).market)


def license_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map layer: market listings coloured by licence flag."""
    return reports.license_layer(MarketJob(spark, tables_dir).prepared.df)


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of usable nightly prices per room type, in one pass.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large room
    type is summarised on every task before anything is shuffled; with
    accuracy 10,000 the rank error is at most 1/10,000 of the rows.
    """
    market = MarketJob(spark, tables_dir).market
    priced = market.select("room_type", clean_price("price").alias("p")).filter(~is_missing("p"))
    q = F.percentile_approx("p", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("room_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "room_type", "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def approx_distinct_hosts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows per scrape with HyperLogLog++ estimates of distinct hosts and listings."""
    listings = read_listings(spark, tables_dir)
    return listings.groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("host_id", rsd).alias("hosts"),
        F.approx_count_distinct("id", rsd).alias("listings"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.


SNAPSHOT_LISTINGS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY scrape_id, id ORDER BY scraped_at DESC) AS _rn FROM listings
) WHERE _rn = 1
"""

_COMPARED = sorted(c for c in LISTING_COLUMNS if c not in KEYS)
LISTING_CHANGE_FEED_SQL = "WITH snaps AS MATERIALIZED (" + SNAPSHOT_LISTINGS_SQL + """),
pairs AS (SELECT * FROM (SELECT scrape_id AS f, lead(scrape_id) OVER (ORDER BY scrape_id) AS t FROM (SELECT DISTINCT scrape_id FROM snaps)) WHERE t IS NOT NULL),
old AS (SELECT * FROM snaps JOIN pairs ON scrape_id = f),
new AS (SELECT * FROM snaps JOIN pairs ON scrape_id = t),
compared AS (
  SELECT coalesce(o.f, n.f) AS from_scrape, coalesce(o.t, n.t) AS to_scrape, coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN o.id IS NULL OR n.id IS NULL THEN [] ELSE list_filter([""" + ", ".join(
    f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED) + """], lambda c: c IS NOT NULL) END AS changed_columns
  FROM old o FULL JOIN new n ON o.id = n.id AND o.t = n.t
)
SELECT * FROM compared WHERE change <> 'changed' OR len(changed_columns) > 0
"""

CURRENT_LISTINGS_SQL = """
SELECT * EXCLUDE (_rn, _first, _seen), _first AS first_scrape_id, CAST(_seen AS INTEGER) AS scrapes_seen FROM (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC, scraped_at DESC) AS _rn,
    min(scrape_id) OVER (PARTITION BY id) AS _first,
    count(DISTINCT scrape_id) OVER (PARTITION BY id) AS _seen
  FROM listings
) WHERE _rn = 1
"""

CLEAN_LISTING_HISTORY_SQL = "WITH " + SQL_CLEANED_ROWS.format(
    source="(SELECT DISTINCT ON (id, scrape_id, scraped_at) * FROM listings)"
) + """
SELECT id, scrape_id, scraped_at, price AS price_text, price_clean AS price,
  license AS license_text, license_flag AS license, host_since AS host_since_text,
  hsd AS host_since_days
FROM cleaned
"""

PRICE_PARSE_FAILURES_SQL = "WITH " + SQL_CLEANED_ROWS.format(source="listings") + """
SELECT price AS price_text, count(*) AS rows, count(DISTINCT id) AS listings
FROM cleaned
WHERE price IS NOT NULL AND (price_clean IS NULL OR isnan(price_clean))
GROUP BY price
"""

VALIDATE_LISTING_ROWS_SQL = "WITH " + SQL_CLEANED_ROWS.format(
    source="(SELECT DISTINCT ON (id, scrape_id, scraped_at) * FROM listings)"
) + """
SELECT id, scrape_id, scraped_at, problems FROM (
  SELECT id, scrape_id, scraped_at, list_filter([
    CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
           OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
           OR (latitude = 0 AND longitude = 0) THEN 'coordinates' END,
    CASE WHEN hsd IS NULL THEN 'host_since' END,
    CASE WHEN price_clean IS NULL OR isnan(price_clean) THEN 'price' END,
    CASE WHEN room_type IS NULL OR room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
         THEN 'room_type' END,
    CASE WHEN coalesce(review_scores_rating < 0 OR review_scores_rating > 5, false)
           OR coalesce(review_scores_accuracy < 0 OR review_scores_accuracy > 5, false)
           OR coalesce(review_scores_cleanliness < 0 OR review_scores_cleanliness > 5, false)
           OR coalesce(review_scores_checkin < 0 OR review_scores_checkin > 5, false)
           OR coalesce(review_scores_communication < 0 OR review_scores_communication > 5, false)
           OR coalesce(review_scores_location < 0 OR review_scores_location > 5, false)
           OR coalesce(review_scores_value < 0 OR review_scores_value > 5, false)
         THEN 'scores' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM cleaned
) WHERE len(problems) > 0
"""

DUPLICATE_LISTING_REPORT_SQL = """
SELECT scrape_id, sum(n) AS rows, sum(t) AS distinct_rows, count(*) AS listings,
  sum(n) - sum(t) AS repeated_rows, sum(CASE WHEN t > 1 THEN 1 ELSE 0 END) AS rescraped_listings
FROM (SELECT scrape_id, id, count(*) AS n, count(DISTINCT scraped_at) AS t FROM listings GROUP BY scrape_id, id)
GROUP BY scrape_id
"""

HOST_LISTING_COUNT_CHECK_SQL = "WITH " + SQL_MARKET + """
SELECT host_id, count(*) AS listings,
  min(calculated_host_listings_count) AS published_min,
  max(calculated_host_listings_count) AS published_max,
  CASE WHEN min(calculated_host_listings_count) IS NULL THEN NULL
       ELSE count(*) BETWEEN min(calculated_host_listings_count) AND max(calculated_host_listings_count) END AS matches
FROM market GROUP BY host_id
"""

KPIS_BY_SCRAPE_SQL = "WITH snaps AS (" + SNAPSHOT_LISTINGS_SQL + ")," + SQL_CLEANED_ROWS.format(
    source="snaps"
) + """
SELECT scrape_id, count(*) AS total_listings,
  CAST(trunc(sum(CAST(CASE WHEN price_clean IS NULL OR isnan(price_clean) THEN 0 ELSE price_clean END AS DECIMAL(38, 12))) / count(*)) AS BIGINT) AS avg_price,
  CAST(trunc(sum(CAST(CASE WHEN reviews_per_month IS NULL OR isnan(reviews_per_month) THEN 0 ELSE reviews_per_month END AS DECIMAL(38, 12))) / count(*)) AS BIGINT) AS avg_reviews
FROM cleaned GROUP BY scrape_id
"""

NEIGHBOURHOOD_KPIS_SQL = "WITH " + SQL_FEATURES + """
SELECT neighbourhood, count(*) AS listings, avg(price) AS avg_price, avg(reviews_per_month) AS avg_reviews
FROM feats GROUP BY neighbourhood
"""

LICENSE_SHARE_BY_NEIGHBOURHOOD_SQL = "WITH " + SQL_MARKET + """
SELECT neighbourhood, count(*) AS listings,
  sum(CASE WHEN license = 'Exempt' THEN 1 ELSE 0 END) AS exempt,
  sum(CASE WHEN license = 'Exempt' THEN 1 ELSE 0 END) / count(*) AS exempt_share
FROM market GROUP BY neighbourhood
"""

ROOM_TYPE_LAYER_SQL = "WITH " + SQL_FEATURES + """
SELECT id, latitude, longitude, room_type,
  CASE room_type WHEN 'Entire home/apt' THEN 'blue' WHEN 'Private room' THEN 'green'
    WHEN 'Shared room' THEN 'red' WHEN 'Hotel room' THEN 'orange' ELSE 'gray' END AS color
FROM feats
"""

LICENSE_LAYER_SQL = "WITH " + SQL_FEATURES + """
SELECT id, latitude, longitude, license, CASE license WHEN 0 THEN 'red' WHEN 1 THEN 'blue' END AS color
FROM feats
"""

PUBLISH_LISTING_DASHBOARD_SQL = "WITH " + SQL_FEATURES + """
SELECT count(*) AS total_listings,
  CAST(trunc(sum(CAST(price AS DECIMAL(38, 12))) / count(*)) AS BIGINT) AS avg_price,
  CAST(trunc(sum(CAST(reviews_per_month AS DECIMAL(38, 12))) / count(*)) AS BIGINT) AS avg_reviews
FROM feats
"""


def host_since_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null host-start texts that give no tenure, with row and listing counts.

    The companion of :func:`price_parse_failures` for data-quality follow-up:
    every listings row counts, exact repeats included.
    """
    from quartier.functions.cleaning import parse_host_since

    listings = read_listings(spark, tables_dir)
    return (
        listings.select("host_since", "id")
        .filter(F.col("host_since").isNotNull() & parse_host_since("host_since").isNull())
        .groupBy(F.col("host_since").alias("host_since_text"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("listings"))
    )


HOST_SINCE_PARSE_FAILURES_SQL = "WITH " + SQL_CLEANED_ROWS.format(source="listings") + """
SELECT host_since AS host_since_text, count(*) AS rows, count(DISTINCT id) AS listings
FROM cleaned WHERE host_since IS NOT NULL AND hsd IS NULL GROUP BY host_since
"""


def refresh_current_listings(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Upsert every new or changed scrape into a current-listings table kept at ``table_dir``.

    Scrapes are merged onto the newest version of the table, also when they
    arrive late or have new rows; unchanged ones are skipped, so a rerun or
    a restart after a stop leaves the same table. Returns the current
    table with the output columns of :func:`current_listings`.
    """
    listings = read_listings(spark, tables_dir)
    snaps = snapshots.snapshot_listings(listings)
    table = VersionedTable(spark, table_dir)
    table.apply_changed(
        fingerprints(snaps, "scrape_id"),
        lambda now, scrape_ids: snapshots.merge_scrape(now, snaps.filter(F.col("scrape_id").isin(scrape_ids))))
    now = table.current()
    return snapshots.current_listings(listings) if now is None else now.drop("seen_scrapes")


def neighbourhood_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per (district, segment) with the segment's share of the district.

    Segments are the main reproducible labels; counts are aggregated per
    (district, segment) first, so a district holding most listings only
    meets partial aggregation.
    """
    job = MarketJob(spark, tables_dir)
    labelled = job.prepared.df.select("id", "neighbourhood").join(
        job.main_labels.labels.select("id", "cluster"), "id"
    )
    counts = labelled.groupBy("neighbourhood", "cluster").agg(F.count(F.lit(1)).alias("listings"))
    totals = counts.groupBy("neighbourhood").agg(F.sum("listings").alias("_total"))
    return counts.join(totals, "neighbourhood").select(
        "neighbourhood", "cluster", "listings", (F.col("listings") / F.col("_total")).alias("share")
    )
