"""Reporting tables: segment reports, map layers, charts and headline figures.

Maps and plots are drawn from these tables; each is a DataFrame whose size
is either one row per listing (layers, points) or bounded by the number of
groups it reports, so nothing is collected to one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.cleaning import EXEMPT_TEXT, clean_price, zero_fill

# Segment colours of the cluster map, used in turn by cluster number modulo 5.
CLUSTER_PALETTE = ("red", "blue", "green", "purple", "orange")

# Room-type colours of the room-type map; any other value, NULL included, is gray.
ROOM_TYPE_COLOURS = {
    "Entire home/apt": "blue",
    "Private room": "green",
    "Shared room": "red",
    "Hotel room": "orange",
}
ROOM_TYPE_DEFAULT = "gray"

# Licence-flag colours of the licence map: 0 (exempt) red, 1 blue; no default.
LICENSE_COLOURS = {0: "red", 1: "blue"}

# From here on, values are summed as doubles instead of decimals.
LARGE_VALUE = 1e15

# Gap between stacked clusters in the silhouette plot.
SILHOUETTE_GAP = 10


def segment_report(labelled: DataFrame) -> DataFrame:
    """Report columns: id, zero-filled position and price, room type as stored, segment."""
    return labelled.select("id", "latitude", "longitude", "price", "room_type", "cluster")


def preview(df: DataFrame, n: int = 20, order: str = "id") -> DataFrame:
    """The ``n`` rows with the lowest ``order``: a bounded top-k, repeatable."""
    return df.orderBy(order).limit(n)


def cluster_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))


def cluster_count(labels: DataFrame) -> DataFrame:
    return labels.agg(F.count_distinct("cluster").alias("clusters"))


def sizes_and_prices(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price")
    )


def _palette_colour(index, palette: Sequence[str]):
    return F.array(*[F.lit(c) for c in palette])[F.pmod(index, F.lit(len(palette)))]


def cluster_layer(labelled: DataFrame, palette: Sequence[str] = CLUSTER_PALETTE) -> DataFrame:
    return labelled.select(
        "id", "latitude", "longitude", "cluster",
        _palette_colour(F.col("cluster"), palette).alias("color"),
    )


def room_type_layer(market: DataFrame, colours: dict = ROOM_TYPE_COLOURS,
                    default: str = ROOM_TYPE_DEFAULT) -> DataFrame:
    """Exact-match colour per room type; case and padding matter."""
    lookup = F.create_map(*[F.lit(x) for kv in colours.items() for x in kv])
    colour = F.coalesce(F.try_element_at(lookup, F.col("room_type")), F.lit(default))
    return market.select(
        "id", zero_fill("latitude").alias("latitude"), zero_fill("longitude").alias("longitude"),
        "room_type", F.when(F.col("room_type").isNull(), F.lit(default)).otherwise(colour).alias("color"),
    )


def license_layer(prepared: DataFrame, colours: dict = LICENSE_COLOURS) -> DataFrame:
    """Colour per licence flag; a flag without a colour fails the job."""
    lookup = F.create_map(*[F.lit(x) for kv in colours.items() for x in kv])
    found = F.try_element_at(lookup, F.col("license"))
    colour = F.when(found.isNotNull(), found).otherwise(
        F.raise_error(F.concat(F.lit("no colour for licence flag "), F.col("license").cast("string")))
    )
    return prepared.select("id", "latitude", "longitude", "license", colour.alias("color"))


def price_tenure_points(labelled: DataFrame) -> DataFrame:
    return labelled.select("id", "host_since_days", "price", "cluster")


def price_tenure_bins(points: DataFrame) -> DataFrame:
    return points.select(
        "cluster",
        F.floor(F.col("host_since_days").cast("double") / F.lit(365.0)).cast("int").alias("tenure_years"),
        (F.lit(50.0) * F.floor(F.col("price") / F.lit(50.0))).cast("double").alias("price_band"),
        "price",
    ).groupBy("cluster", "tenure_years", "price_band").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price")
    )


def map_tiles(labelled: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    return labelled.select(
        F.floor(F.col("latitude") * F.lit(float(cells_per_degree))).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") * F.lit(float(cells_per_degree))).cast("long").alias("cell_lon"),
        "cluster", "price",
    ).groupBy("cell_lat", "cell_lon", "cluster").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price")
    )


def cluster_mix(labelled: DataFrame, by: str) -> DataFrame:
    """Count per (cluster, value) and its share of the cluster.

    The cluster totals come from a second small aggregation joined back on the
    cluster key (k rows), not from a window over whole clusters.
    """
    counts = labelled.groupBy("cluster", by).agg(F.count(F.lit(1)).alias("listings"))
    totals = counts.groupBy("cluster").agg(F.sum("listings").alias("_total"))
    return counts.join(F.broadcast(totals), "cluster").select(
        "cluster", by, "listings", (F.col("listings") / F.col("_total")).alias("share")
    )


def feature_importance(labelled: DataFrame, features: Sequence[str], vec: str) -> DataFrame:
    """(slot, feature, importance): the share of each feature's squared deviations that lies between clusters.

    Each cluster is summarised by its size, mean and variance per feature, which merge
    from task to task; the rest is arithmetic on one row per cluster. The share is that
    between clusters of both parts together, so it never leaves 0..1. A constant feature gets 0.
    """
    dims = range(len(features))
    slots = F.array(*[
        F.struct(F.lit(s).alias("slot"), F.lit(features[s]).alias("feature"), F.avg(F.col(vec)[s]).alias("mean"), F.var_pop(F.col(vec)[s]).alias("variance"))
        for s in dims])
    per = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), slots.alias("slots")).select("n", F.inline("slots"))
    overall = per.groupBy("slot").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("centre"))
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("centre"), F.lit(2)))
    within = F.sum(F.col("n") * F.col("variance"))
    return per.join(F.broadcast(overall), "slot").groupBy("slot", "feature").agg(between.alias("b"), within.alias("w")).select(
        "slot", "feature", F.when(F.col("b") + F.col("w") > 0, F.col("b") / (F.col("b") + F.col("w"))).otherwise(0.0).alias("importance"))


def host_portfolio(labelled: DataFrame) -> DataFrame:
    """Per host: listings, segments used, the most frequent segment and its share.

    Rows are first counted per (host, cluster), at most k rows per host, so a
    host owning a large share of the market never lands whole in one task.
    """
    per_cluster = labelled.groupBy("host_id", "cluster").agg(F.count(F.lit(1)).alias("n"))
    return per_cluster.groupBy("host_id").agg(
        F.sum("n").alias("listings"),
        F.count(F.lit(1)).alias("clusters"),
        F.min_by("cluster", F.struct(-F.col("n"), F.col("cluster"))).alias("main_cluster"),
        F.max("n").alias("_main_n"),
    ).select(
        "host_id", F.col("listings").cast("long"), F.col("clusters").cast("long"),
        F.col("main_cluster").cast("int"), (F.col("_main_n") / F.col("listings")).alias("main_share"),
    )


def centroid_table(prepared: DataFrame, labels: DataFrame, centres: list[list[float]],
                   features: Sequence[str], vec: str) -> DataFrame:
    """Per (cluster, slot): the centre coordinate and the mean of the members' values."""
    spark = prepared.sparkSession
    dims = len(features)
    means = (
        prepared.select("id", vec).join(labels.select("id", "cluster"), "id")
        .groupBy("cluster").agg(F.array(*[F.avg(F.col(vec)[s]) for s in range(dims)]).alias("m"))
        .select("cluster", F.posexplode("m").alias("slot", "member_mean"))
    )
    table = spark.createDataFrame(
        [(j, s, features[s], float(c[s])) for j, c in enumerate(centres) for s in range(dims)],
        "cluster int, slot int, feature string, centre double",
    )
    return table.join(means, ["cluster", "slot"], "left").select(
        "cluster", "slot", "feature", "centre", "member_mean"
    )


def centroid_profile(spark: SparkSession, centres: list[list[float]], features: Sequence[str],
                     selected: Sequence[str], members: dict | None = None) -> DataFrame:
    """Centre coordinates picked by name in the caller's order; an unknown name fails."""
    unknown = [s for s in selected if s not in features]
    if unknown:
        raise ValueError("selected features not among the features: " + ", ".join(unknown))
    index = [list(features).index(s) for s in selected]
    data = [tuple([j] + [float(c[i]) for i in index]) for j, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"`{s}` double" for s in selected)
    return spark.createDataFrame(data, schema)


def centres_in_original_units(spark: SparkSession, centres: list[list[float]],
                              features: Sequence[str], means: Sequence[float],
                              stds: Sequence[float]) -> DataFrame:
    data = []
    for j, c in enumerate(centres):
        for s, name in enumerate(features):
            original = c[s] * stds[s] + means[s] if stds[s] else means[s]
            data.append((j, s, name, float(c[s]), float(original)))
    return spark.createDataFrame(
        data, "cluster int, slot int, feature string, centre_scaled double, centre_original double"
    )


def truncated(total: Column, large: Column, n: Column) -> Column:
    """``(total + large) / n`` truncated toward zero; NULL where that is no 64-bit number.

    ``total`` is an exact decimal. ``large`` adds up values too large for one as doubles, and is 0 without any.
    """
    return F.when(F.coalesce(large, F.lit(0.0)) == 0, (total / n).try_cast("long")).otherwise(
        ((total.cast("double") + large) / n).try_cast("long"))


def exact_sum(c: Column) -> Column:
    """Sum of the values below 1e15 as decimals, so that whole means stay whole; 0 without any."""
    return F.sum(F.when(F.abs(c) < LARGE_VALUE, c).otherwise(0.0).cast("decimal(38,12)"))


def large_sum(c: Column) -> Column:
    """Sum of the values from 1e15 on, which as decimals would overflow; 0 without any."""
    return F.sum(F.when(F.abs(c) < LARGE_VALUE, 0.0).otherwise(c))


def truncated_mean(c: str) -> Column:
    """Mean truncated toward zero, for values of any size."""
    return truncated(exact_sum(F.col(c)), large_sum(F.col(c)), F.count(F.lit(1)))


def headline_figures(prepared: DataFrame) -> DataFrame:
    """Row count and the zero-filled mean price and reviews per month, truncated to whole numbers."""
    return prepared.agg(
        F.count(F.lit(1)).cast("long").alias("total_listings"),
        truncated_mean("price").alias("avg_price"),
        truncated_mean("reviews_per_month").alias("avg_reviews"),
    )


def market_kpis(market: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: listings and zero-filled mean price and reviews per month."""
    return market.select(
        *group_cols, zero_fill(clean_price("price")).alias("p"), zero_fill("reviews_per_month").alias("r"),
    ).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("p").alias("avg_price"), F.avg("r").alias("avg_reviews"),
    )


def license_share(market: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    exempt = F.when(F.col("license") == F.lit(EXEMPT_TEXT), 1).otherwise(0)
    return market.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("listings"), F.sum(exempt).cast("long").alias("exempt"),
    ).withColumn("exempt_share", F.col("exempt") / F.col("listings"))


def adjusted_rand_index_by(pairs: DataFrame, key: str) -> DataFrame:
    """(key, rows, ari): the adjusted Rand index of the labels ``a`` and ``b`` within each group of rows.

    NULL for a single row, and where the labels leave nothing to agree on. Works on one row per pair of labels.
    """
    cells = pairs.groupBy(key, "a", "b").agg(F.count(F.lit(1)).alias("n"))
    pairs_in = lambda n: n * (n - F.lit(1)) / F.lit(2.0)
    total = lambda by, name: cells.groupBy(key, *by).agg(F.sum("n").alias("n")).groupBy(key).agg(F.sum(pairs_in(F.col("n"))).alias(name))
    sums = total(["a", "b"], "S").join(total(["a"], "A"), key).join(total(["b"], "B"), key).join(
        cells.groupBy(key).agg(F.sum("n").alias("rows")), key)
    expected = F.try_divide(F.col("A") * F.col("B"), pairs_in(F.col("rows").cast("double")))
    most = (F.col("A") + F.col("B")) / F.lit(2.0)
    return sums.select(key, "rows", F.when(most != expected, (F.col("S") - expected) / (most - expected)).alias("ari"))


def adjusted_rand_index(pairs: DataFrame) -> DataFrame:
    """ARI of two labellings given as (a, b) columns, from the contingency table.

    The cells are counted first, so that the ``cube`` that adds both margins and
    the total expands one row a cell; no pairs of rows are formed.
    """
    cells = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    counts = cells.cube("a", "b").agg(F.sum("n").alias("n"), F.grouping_id().alias("g"))
    pairs_in = F.col("n") * (F.col("n") - F.lit(1)) / F.lit(2.0)

    def total(gid: int):
        return F.sum(F.when(F.col("g") == gid, pairs_in))

    sums = counts.agg(
        total(0).alias("S"), total(1).alias("A"), total(2).alias("B"),
        F.sum(F.when(F.col("g") == 3, F.col("n"))).alias("rows"),
    )
    rows = F.col("rows").cast("double")
    expected = F.col("A") * F.col("B") / (rows * (rows - F.lit(1)) / F.lit(2.0))
    max_index = (F.col("A") + F.col("B")) / F.lit(2.0)
    return sums.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.when(max_index == expected, F.lit(None).cast("double"))
        .otherwise((F.col("S") - expected) / (max_index - expected)).alias("ari"),
    )
