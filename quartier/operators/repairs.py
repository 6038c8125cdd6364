"""Gaps in the newest scrape, filled from each listing's own earlier scrapes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.cleaning import is_missing
from quartier.operators.features import feature_value
from quartier.operators.nearby import bad_coordinates

PLACE = ("latitude", "longitude")


def repaired_features(snapshots: DataFrame, features: Sequence[str], scrape_id: int, as_of: dt.date | None) -> DataFrame:
    """(id, features, repaired, missing) of every listing in the scrape ``scrape_id``.

    A null or NaN becomes the listing's value from its latest earlier scrape that has one, or else 0.
    Latitude and longitude are replaced together, where they are no possible position. ``repaired`` and ``missing``
    name, in order, the features taken from earlier scrapes and those set to 0. ``snapshots`` has one row per scrape and listing.
    """
    latest = []
    for i, name in enumerate(features):
        value = feature_value(name, as_of)
        unusable = bad_coordinates() if name in PLACE else is_missing(value)
        latest.append(F.max(F.when(~unusable, F.struct("scrape_id", value.alias("value")))).alias(f"latest_{i}"))
    upto = snapshots.where(F.col("scrape_id") <= scrape_id)
    found = upto.groupBy("id").agg(F.max("scrape_id").alias("last_seen"), *latest).where(F.col("last_seen") == scrape_id)
    held = [F.col(f"latest_{i}") for i in range(len(features))]
    names = lambda conditions: F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in zip(conditions, features)])))
    return found.select(
        "id", F.array(*[F.coalesce(h["value"], F.lit(0.0)) for h in held]).alias("features"),
        names(h["scrape_id"] < scrape_id for h in held).alias("repaired"), names(h.isNull() for h in held).alias("missing"))
