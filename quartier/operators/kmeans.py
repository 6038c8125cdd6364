"""k-means: MLlib fits and a reproducible Lloyd variant.

MLlib's k-means|| initialisation samples per partition, so its labels change
with partitioning even for a fixed seed. The reproducible variant is fully
defined: initial centres are the vectors of the k lowest ids; each update
assigns rows to the nearest centre (ties to the lowest index) and moves each
centre to the mean of its members rounded to 6 decimals (half away from
zero); a centre without members keeps its value; a final assignment follows
the last update.

Each update is one pass over the rows: every Arrow batch is assigned with
NumPy, and each task hands on only the sums of its members' coordinates, one row
per (model, centre). Sums are whole numbers of 1e-12, so they are exact and don't
depend on partitioning, whatever the size of the values. Only the centres
(models x k x d numbers) travel to and from the Spark driver. Several
models (one per scrape, or one per configured k) are fitted in the same
passes by keying rows with their model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartier.functions.vectors import with_nearest

# Rows whose model key is the same constant when a single model is fitted.
SINGLE = 0


@dataclass
class KMeansResult:
    """Final labels (id, cluster, distance) and centres (k lists of d numbers)."""

    labels: DataFrame
    centres: list[list[float]]

    def centres_frame(self, spark: SparkSession, names: Sequence[str] | None = None) -> DataFrame:
        """Centres in long form: (cluster, slot, [feature,] value)."""
        if names is None:
            data = [(j, s, float(v)) for j, c in enumerate(self.centres) for s, v in enumerate(c)]
            return spark.createDataFrame(data, "cluster int, slot int, value double")
        data = [(j, s, names[s], float(v)) for j, c in enumerate(self.centres) for s, v in enumerate(c)]
        return spark.createDataFrame(data, "cluster int, slot int, feature string, value double")


# Coordinates are summed in units of 1 / UNITS.
UNITS = 10**12

_SIX_PLACES = Decimal("0.000001")


def round6(x: float) -> float:
    """Round half away from zero to 6 decimals, on the shortest decimal form of ``x``."""
    return float(Decimal(repr(float(x))).quantize(_SIX_PLACES, rounding=ROUND_HALF_UP))


def mean6(total: int, n: int) -> float:
    """The mean of ``n`` values whose sum is ``total / UNITS``, rounded half away from zero to 6 decimals."""
    step = n * UNITS // 10**6
    millionths = (2 * abs(total) + step) // (2 * step)
    return (millionths if total >= 0 else -millionths) / 10**6


def initial_centres(df: DataFrame, vec: str, k: int, id_col: str = "id") -> list[list[float]]:
    """Vectors of the k lowest ids (a bounded top-k, never a full sort)."""
    rows = df.orderBy(F.col(id_col)).select(vec).limit(k).collect()
    if len(rows) < k:
        raise ValueError(f"k-means needs at least k={k} rows, found {len(rows)}")
    return [list(map(float, r[0])) for r in rows]


def assign_to_centres(df: DataFrame, vec: str, centres: Sequence[Sequence[float]],
                      id_col: str = "id", keep: Sequence[str] = ()) -> DataFrame:
    """Label each row with its nearest fixed centre; adds ``cluster`` and ``distance``.

    Built-in expressions only, for centres that are applied rather than fitted.
    """
    k, dims = len(centres), len(centres[0])
    return with_nearest(df, vec, centres, k, dims, keep=[id_col, *keep])


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (ties to the lowest) and the squared distance to it."""
    d2 = np.zeros((x.shape[0], centres.shape[0]))
    for s in range(x.shape[1]):
        diff = x[:, s, None] - centres[None, :, s]
        d2 += diff * diff
    label = np.argmin(d2, axis=1)
    return label, d2[np.arange(x.shape[0]), label]


def _matrices(model: dict) -> dict:
    return {g: np.asarray(c, dtype=float) for g, c in model.items()}


def _exact_sums(x: np.ndarray) -> list[int]:
    """Column sums in units of 1 / UNITS, each value rounded to such a unit."""
    whole = np.floor(x)
    parts = np.rint((x - whole) * UNITS)
    large = np.abs(x) >= 1e14  # sums of smaller values fit 64 bits, for any number of rows in a batch
    plain = lambda v: np.where(large, 0, v).astype(np.int64).sum(axis=0).tolist()
    sums = [w * UNITS + p for w, p in zip(plain(whole), plain(parts))]
    for row, column in np.argwhere(large):
        sums[column] += int(whole[row, column]) * UNITS + int(parts[row, column])
    return sums


SUMS = "_g long, cluster int, n long, sums array<string>"


def _sums_frame(found: dict) -> pd.DataFrame:
    rows = [(g, j, n, [str(v) for v in sums]) for (g, j), (n, sums) in found.items()]
    return pd.DataFrame(rows, columns=["_g", "cluster", "n", "sums"])


def _member_sums(model: dict, dims: int, fits: dict):
    """Task function: how many rows each centre gets, and the exact sums of their coordinates."""
    mats = _matrices(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = {}
        for pdf in batches:
            x = np.array(pdf["_v"].tolist(), dtype=float).reshape(len(pdf), dims)
            groups = pdf["_g"].to_numpy()
            for g in np.unique(groups):
                mine = x[groups == g]
                for fit in fits.get(g, [g]):
                    label, _ = _nearest(mine, mats[fit])
                    for j in np.unique(label):
                        members = mine[label == j]
                        n, sums = found.get((int(fit), int(j)), (0, [0] * dims))
                        found[int(fit), int(j)] = n + len(members), [a + b for a, b in zip(sums, _exact_sums(members))]
        yield _sums_frame(found)

    return run


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums of all tasks for one centre."""
    key = int(rows["_g"].iat[0]), int(rows["cluster"].iat[0])
    return _sums_frame({key: (int(rows["n"].sum()), [sum(map(int, column)) for column in zip(*rows["sums"])])})


def _labeller(model: dict, dims: int, fits: dict):
    """Task function: final label and distance of every row, in each fit of its group."""
    mats = _matrices(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.array(pdf["_v"].tolist(), dtype=float).reshape(len(pdf), dims)
            groups, ids = pdf["_g"].to_numpy(), pdf["_id"].to_numpy()
            for g in np.unique(groups):
                mask = groups == g
                for fit in fits.get(g, [g]):
                    label, d2 = _nearest(x[mask], mats[fit])
                    yield pd.DataFrame({"_g": fit, "_id": ids[mask], "cluster": label.astype(np.int32), "distance": np.sqrt(d2)})

    return run


def lloyd_updates(rows: DataFrame, model: dict, dims: int, updates: int, fits: dict | None = None) -> dict:
    """Run ``updates`` Lloyd steps on rows keyed ``_g`` with vectors ``_v``; one job per step.

    Member sums are exact and independent of summation order; the mean is
    then rounded half away from zero on the Spark driver. ``fits`` names, for a
    key of the rows, the models that are fitted to them; by default the one of that key.
    """
    model = {g: [list(c) for c in cs] for g, cs in model.items()}
    for _ in range(updates):
        sums = rows.select("_g", "_v").mapInPandas(_member_sums(model, dims, fits or {}), SUMS)
        for r in sums.groupBy("_g", "cluster").applyInPandas(_added, SUMS).collect():
            model[r["_g"]][r["cluster"]] = [mean6(int(total), r["n"]) for total in r["sums"]]
    return model


def final_labels(rows: DataFrame, model: dict, dims: int, fits: dict | None = None) -> DataFrame:
    """(_g, _id, cluster, distance) of every row under the final centres, ``_g`` naming the model."""
    return rows.select("_g", "_id", "_v").mapInPandas(
        _labeller(model, dims, fits or {}), "_g long, _id long, cluster int, distance double"
    )


def _keyed(df: DataFrame, vec: str, id_col: str, key) -> DataFrame:
    return df.select(key.cast("long").alias("_g"), F.col(id_col).cast("long").alias("_id"),
                     F.col(vec).alias("_v"))


def reproducible_kmeans(df: DataFrame, vec: str, k: int, updates: int = 5,
                        id_col: str = "id", keep: Sequence[str] = ()) -> KMeansResult:
    """Deterministic Lloyd k-means; labels do not depend on row order or partitioning.

    ``df`` should be materialised by the caller: every update reads it once.
    """
    centres = initial_centres(df, vec, k, id_col)
    dims = len(centres[0])
    rows = _keyed(df, vec, id_col, F.lit(SINGLE))
    model = lloyd_updates(rows, {SINGLE: centres}, dims, updates)
    labels = final_labels(rows, model, dims).select(
        F.col("_id").alias(id_col), "cluster", "distance"
    )
    if keep:
        labels = labels.join(df.select(id_col, *keep), id_col)
    return KMeansResult(labels, model[SINGLE])


def grouped_initial_centres(df: DataFrame, group_col: str, vec: str, k: int,
                            id_col: str = "id") -> dict:
    """Per group, the vectors of its k lowest ids (fewer when the group is smaller).

    ``row_number() <= k`` lets Spark limit each group inside every task before
    the shuffle, so a large group never moves more than k rows per task.
    """
    w = Window.partitionBy(group_col).orderBy(F.col(id_col))
    rows = (
        df.select(group_col, id_col, vec)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= k)
        .collect()
    )
    model: dict = {}
    for r in sorted(rows, key=lambda r: (r[group_col], r["_rank"])):
        model.setdefault(r[group_col], []).append(list(map(float, r[vec])))
    return model


def grouped_kmeans(df: DataFrame, group_col: str, vec: str, k: int, dims: int,
                   updates: int = 5, id_col: str = "id") -> tuple[DataFrame, dict]:
    """Reproducible k-means fitted separately in every group (for example every scrape).

    A group with fewer than k rows keeps its rows as centres, so each row is
    labelled by its own position among them. Returns labels
    (group, id, cluster, distance) and the final centres per group.
    """
    model = grouped_initial_centres(df, group_col, vec, k, id_col)
    rows = _keyed(df, vec, id_col, F.col(group_col))
    model = lloyd_updates(rows, model, dims, updates)
    labels = final_labels(rows, model, dims).select(
        F.col("_g").alias(group_col), F.col("_id").alias(id_col), "cluster", "distance"
    )
    few = [g for g, centres in model.items() if len(centres) < k]
    if few:
        # Equal vectors in a small group would share the first one's label.
        place = F.row_number().over(Window.partitionBy(group_col).orderBy(id_col)) - 1
        small = F.col(group_col).isin(few)
        labels = labels.filter(~small).unionByName(labels.filter(small).withColumn("cluster", place.cast("int")))
    return labels, model


def multi_kmeans(df: DataFrame, vec: str, ks: dict[int, int], updates: int = 5,
                 id_col: str = "id") -> tuple[DataFrame, dict]:
    """Several reproducible k-means fits of the same rows (one per key, each with its k).

    Every row is read once per update and serves all fits. Returns labels (run, id, cluster, distance) and the final centres
    per key; each fit equals :func:`reproducible_kmeans` with its k.
    """
    kmax = max(ks.values())
    seeds = initial_centres(df, vec, kmax, id_col)
    dims = len(seeds[0])
    model = {int(key): [list(c) for c in seeds[:k]] for key, k in ks.items()}
    rows, fits = _keyed(df, vec, id_col, F.lit(SINGLE)), {SINGLE: list(model)}
    model = lloyd_updates(rows, model, dims, updates, fits)
    labels = final_labels(rows, model, dims, fits).select(
        F.col("_g").alias("run"), F.col("_id").alias(id_col), "cluster", "distance"
    )
    return labels, model


# ----------------------------------------------------------------------------
# MLlib


def mllib_kmeans(df: DataFrame, vec: str, k: int, seed: int, max_iter: int) -> list[list[float]]:
    """Fit MLlib k-means (k-means|| initialisation) and return its centres.

    MLlib may return fewer than k centres when the data has fewer distinct
    points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = df.select(array_to_vector(F.col(vec)).alias("_v"))
    model = KMeans(featuresCol="_v", k=k, seed=seed, maxIter=max_iter).fit(data)
    return [list(map(float, c)) for c in model.clusterCenters()]


def mllib_fits(df: DataFrame, vec: str, settings: Sequence[tuple[int, int, int]]) -> list[list[list[float]]]:
    """Several MLlib fits (k, seed, max_iter) over one cached copy of the vectors."""
    from pyspark import StorageLevel
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = df.select(array_to_vector(F.col(vec)).alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = []
        for k, seed, max_iter in settings:
            model = KMeans(featuresCol="_v", k=k, seed=seed, maxIter=max_iter).fit(data)
            out.append([list(map(float, c)) for c in model.clusterCenters()])
        return out
    finally:
        data.unpersist()


def centre_members(df: DataFrame, vec: str, centres: list[list[float]]) -> DataFrame:
    """(cluster, members, centre) with members counted by nearest centre, ties to the lower label."""
    spark = df.sparkSession
    counts = (
        assign_to_centres(df, vec, centres)
        .groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    )
    table = spark.createDataFrame(
        [(j, c) for j, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    return (
        F.broadcast(table).join(counts, "cluster", "left")
        .select("cluster", F.coalesce("members", F.lit(0)).cast("long").alias("members"), "centre")
    )


def wcss(labels: DataFrame) -> DataFrame:
    """Within-cluster sum of squares from (distance) labels."""
    return labels.agg(F.sum(F.col("distance") * F.col("distance")).alias("wcss"))
