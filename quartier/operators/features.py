"""Feature preparation: cleaning, zero fill, vector assembly and standardisation.

The vector holds the configured features in order (24 for listings). Price,
licence and host tenure are derived from text; every other feature is a
numeric listing column. NULL and NaN become 0 *before* scaling, so a
missing price counts as a price of 0 (the listings convention).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.cleaning import (
    clean_price, host_since_days, is_missing, not_exempt_flag, zero_fill,
)
from quartier.session import materialize

# Features computed from text rather than read from a numeric column.
DERIVED_SOURCES = {"price": "price", "license": "license", "host_since_days": "host_since"}

# Columns kept next to the vectors for reports and layers.
PASSTHROUGH = ("room_type", "host_id", "neighbourhood")


def source_column(feature: str) -> str:
    return DERIVED_SOURCES.get(feature, feature)


def check_required(df: DataFrame, features: Sequence[str], extra: Sequence[str] = ("id",)) -> None:
    """Raise one error naming every column the preparation needs but ``df`` lacks."""
    needed = list(dict.fromkeys([*extra, *(source_column(f) for f in features)]))
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))


def feature_value(feature: str, as_of: dt.date | None) -> Column:
    """The cleaned value of one feature before zero fill (NULL or NaN when unusable)."""
    if feature == "price":
        return clean_price("price")
    if feature == "license":
        return not_exempt_flag("license").cast("double")
    if feature == "host_since_days":
        return host_since_days("host_since", as_of).cast("double")
    return F.col(feature).cast("double")


def filled_value(feature: str, as_of: dt.date | None) -> Column:
    return zero_fill(feature_value(feature, as_of))


@dataclass
class PreparedFeatures:
    """Prepared rows plus the fitted scaler.

    ``df`` has ``id``, the filled ``price`` / ``license`` / ``host_since_days``,
    ``latitude``, ``longitude``, ``reviews_per_month`` (filled), the
    pass-through columns, ``features`` and ``scaled_features``.
    """

    df: DataFrame
    feature_names: tuple[str, ...]
    means: list[float]
    stds: list[float]
    rows: int

    @property
    def dims(self) -> int:
        return len(self.feature_names)

    def stats_frame(self, spark: SparkSession) -> DataFrame:
        """The scaler as a table: (slot, feature, mean, std)."""
        data = [
            (s, name, self.means[s], self.stds[s]) for s, name in enumerate(self.feature_names)
        ]
        return spark.createDataFrame(data, "slot int, feature string, mean double, std double")

    def vectors(self, space: str) -> str:
        return {"scaled": "scaled_features", "raw": "features"}[space]


def feature_stats(df: DataFrame, vec: str, dims: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean and sample standard deviation (NULL for one row) of each slot, per group."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for s in range(dims):
        aggs += [F.avg(F.col(vec)[s]).alias(f"mean_{s}"), F.stddev_samp(F.col(vec)[s]).alias(f"std_{s}")]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def fit_scaler(df: DataFrame, vec: str, dims: int) -> tuple[list[float], list[float], int]:
    """Mean and standard deviation of each slot (0 where undefined), and the number of rows."""
    row = feature_stats(df, vec, dims).first()
    means = [row[f"mean_{s}"] for s in range(dims)]
    stds = [row[f"std_{s}"] for s in range(dims)]
    means = [0.0 if m is None else float(m) for m in means]
    stds = [0.0 if (v is None or v != v) else float(v) for v in stds]
    return means, stds, int(row["rows"])


def scale_expression(vec: str, means: Sequence, stds: Sequence) -> Column:
    """``(x - mean) / std`` per slot; 0 where std is 0 or undefined.

    ``means``/``stds`` are numbers (inlined) or columns (per-group stats).
    """
    parts = []
    for s in range(len(means)):
        m = means[s] if isinstance(means[s], Column) else F.lit(float(means[s]))
        sd_raw = stds[s]
        if isinstance(sd_raw, Column):
            parts.append(
                F.when(sd_raw.isNull() | (sd_raw == 0), F.lit(0.0))
                .otherwise((F.col(vec)[s] - m) / sd_raw)
            )
        elif sd_raw is None or sd_raw == 0 or sd_raw != sd_raw:
            parts.append(F.lit(0.0))
        else:
            parts.append((F.col(vec)[s] - m) / F.lit(float(sd_raw)))
    return F.array(*parts)


def assemble(market: DataFrame, features: Sequence[str], as_of: dt.date | None = None,
             keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned, zero-filled rows with the raw ``features`` vector."""
    check_required(market, features)
    derived = {
        "price": filled_value("price", as_of),
        "license": not_exempt_flag("license") if "license" in market.columns else None,
        "host_since_days": (
            F.coalesce(host_since_days("host_since", as_of), F.lit(0))
            if "host_since" in market.columns else None
        ),
    }
    cols = [F.col("id")]
    for name in ("price", "license", "host_since_days"):
        if derived[name] is not None:
            cols.append(derived[name].alias(name))
    for name in ("latitude", "longitude", "reviews_per_month"):
        if name in market.columns:
            cols.append(zero_fill(name).alias(name))
    cols += [F.col(c) for c in (*PASSTHROUGH, *keep) if c in market.columns]
    cols.append(F.array(*[filled_value(f, as_of) for f in features]).alias("features"))
    return market.select(*cols)


def prepare_features(market: DataFrame, features: Sequence[str], as_of: dt.date | None = None,
                     keep: Sequence[str] = (), persist: bool = True) -> PreparedFeatures:
    """Clean, fill, assemble and standardise; drops no rows.

    Host tenure is counted to ``as_of``, by default to the day of the run.

    The assembled rows are materialised once (checkpoint folder or cache) when
    ``persist`` is set, because fitting the scaler and every k-means update
    read them again.
    """
    features = tuple(features)
    assembled = assemble(market, features, as_of, keep)
    if persist:
        assembled = materialize(assembled)
    means, stds, rows = fit_scaler(assembled, "features", len(features))
    prepared = assembled.withColumn("scaled_features", scale_expression("features", means, stds))
    return PreparedFeatures(prepared, features, means, stds, rows)


def scaler_stats_frame(prepared: PreparedFeatures) -> DataFrame:
    return prepared.stats_frame(prepared.df.sparkSession)


def scale_with(df: DataFrame, vec: str, means: Sequence[float], stds: Sequence[float],
               out: str = "scaled_features") -> DataFrame:
    """Apply a fixed (already fitted) scaler; it is never refitted."""
    return df.withColumn(out, scale_expression(vec, means, stds))


def feature_matrix_long(labelled: DataFrame, features: Sequence[str], vec: str = "features") -> DataFrame:
    """One row per (id, slot): the row's label, the slot's name and its value."""
    names = F.array(*[F.lit(f) for f in features])
    return labelled.select(
        "id", "cluster", F.posexplode(vec).alias("slot", "value")
    ).select(
        "id", "cluster", F.col("slot").cast("int").alias("slot"),
        names[F.col("slot")].alias("feature"), "value",
    )


def feature_null_profile(market: DataFrame, features: Sequence[str], as_of: dt.date | None) -> DataFrame:
    """Per feature: rows, NULLs, NaNs and min / max / mean of usable values, before zero fill.

    One aggregation pass with partial aggregation on every task.
    """
    check_required(market, features)
    values = market.select(*[feature_value(f, as_of).alias(f"v{s}") for s, f in enumerate(features)])
    aggs = [F.count(F.lit(1)).alias("rows")]
    for s in range(len(features)):
        v = F.col(f"v{s}")
        usable = F.when(~is_missing(v), v)
        aggs += [
            F.sum(F.when(v.isNull(), 1).otherwise(0)).alias(f"nulls_{s}"),
            F.sum(F.when(v.isNotNull() & F.isnan(v), 1).otherwise(0)).alias(f"nans_{s}"),
            F.min(usable).alias(f"min_{s}"),
            F.max(usable).alias(f"max_{s}"),
            F.avg(usable).alias(f"mean_{s}"),
        ]
    wide = values.agg(*aggs)
    per_slot = F.array(*[
        F.struct(
            F.lit(s).alias("slot"), F.lit(f).alias("feature"),
            F.coalesce(F.col(f"nulls_{s}"), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.col(f"nans_{s}"), F.lit(0)).cast("long").alias("nans"),
            F.col(f"min_{s}").alias("min_value"), F.col(f"max_{s}").alias("max_value"),
            F.col(f"mean_{s}").alias("mean_value"),
        )
        for s, f in enumerate(features)
    ])
    return wide.select("rows", F.inline(per_slot)).select(
        F.col("slot").cast("int"), "feature", F.col("rows").cast("long"), "nulls", "nans",
        "min_value", "max_value", "mean_value",
    )


def feature_drift(snapshots: DataFrame, features: Sequence[str], as_of: dt.date | None) -> DataFrame:
    """Per (scrape, slot): rows, mean and sample std (0 for a single row) of the filled features."""
    assembled = assemble(snapshots, features, as_of, keep=("scrape_id",))
    stats = feature_stats(assembled, "features", len(features), ["scrape_id"])
    per_slot = F.array(*[
        F.struct(
            F.lit(s).alias("slot"), F.lit(f).alias("feature"),
            F.col(f"mean_{s}").alias("mean"),
            F.coalesce(F.col(f"std_{s}"), F.lit(0.0)).alias("std"),
        )
        for s, f in enumerate(features)
    ])
    return stats.select("scrape_id", "rows", F.inline(per_slot)).select(
        "scrape_id", F.col("slot").cast("int"), "feature", F.col("rows").cast("long"), "mean", "std"
    )
