"""What each scrape changed against the one before, and how to bring a table up to date from that."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.session import broadcast_if_small

KEYS = ("id", "scrape_id", "scraped_at")


def change_feed(snapshots: DataFrame) -> DataFrame:
    """(from_scrape, to_scrape, id, change, changed_columns, values) of listings that differ between consecutive scrapes.

    ``snapshots`` has one row per ``scrape_id`` and ``id``. ``change`` is 'added', 'removed' or 'changed';
    ``values`` holds the new row, and is null where a listing was removed. Values count as stored; null equals null,
    and NaN equals NaN. A listing's own rows are compared in order, so the snapshots are shuffled once, by id.
    """
    values = sorted(c for c in snapshots.columns if c not in KEYS)
    in_order = Window.orderBy("scrape_id")  # one row per scrape
    scrapes = snapshots.select("scrape_id").distinct().select(
        "scrape_id", F.lag("scrape_id").over(in_order).alias("before"), F.lead("scrape_id").over(in_order).alias("after"))
    own = Window.partitionBy("id").orderBy("scrape_id")
    row = F.struct(*snapshots.columns)
    seen = snapshots.select("id", "scrape_id", row.alias("now")).select(
        "*", F.lag("now").over(own).alias("last"), F.lead("scrape_id").over(own).alias("next_seen")).join(broadcast_if_small(scrapes), "scrape_id")

    stayed = F.coalesce(F.col("last")["scrape_id"] == F.col("before"), F.lit(False))
    came = F.when(F.col("before").isNotNull(), F.when(stayed, F.lit("changed")).otherwise(F.lit("added")))
    left = F.when(F.col("after").isNotNull() & ~F.col("next_seen").eqNullSafe(F.col("after")), F.lit("removed"))
    found = seen.select("id", "scrape_id", "before", "after", "now", "last", F.explode(F.array_compact(F.array(came, left))).alias("change"))
    removed = F.col("change") == "removed"
    differ = F.array_compact(F.array(*[F.when(~F.col("now")[c].eqNullSafe(F.col("last")[c]), F.lit(c)) for c in values]))
    return found.select(
        F.when(removed, F.col("scrape_id")).otherwise(F.col("before")).alias("from_scrape"),
        F.when(removed, F.col("after")).otherwise(F.col("scrape_id")).alias("to_scrape"), "id", "change",
        F.when(F.col("change") == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.when(~removed, F.col("now")).alias("values")).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def apply_changes(table: DataFrame, feed: DataFrame) -> DataFrame:
    """``table``, one row per id, after one scrape's part of a :func:`change_feed`; unchanged rows stay as they are."""
    return table.join(feed.select("id"), "id", "left_anti").unionByName(feed.where("change <> 'removed'").select("values.*"))
