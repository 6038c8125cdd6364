"""Centroid clustering that looks again only at vectors whose bounds have run out.

For each vector, the gap between its distances to the nearest and the second
nearest centroid says how far centroids may move before its cluster can change.
Each cluster keeps its vectors in the order of that gap, plus what centroids
had moved in total when it was measured. As that total only grows, the vectors to
look at again are the top of the heap: those whose number lies between the totals of
the last round and this one.

A heap is a set of immutable tables, one a round, sorted by cluster and number.
Taking from the top is a range filter that reaches the Parquet scan, and putting back writes a
new table; a vector's older entries lie below the total for good, so nothing is deleted.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.tables import shared_folder, stored

#: Gaps count as a little smaller and moves as a little larger than measured, by this share, so that rounding never hides a change.
SLACK = 1e-9
#: Squared distances between smaller components fit 64 bits, for vectors of up to 127 components.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, scale: int, size: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, numbers): vectors of ``size`` finite components, each turned into floor(scale * x)."""
    x = F.transform(vector_column, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < math.inf, F.lit(False)) & ~F.isnan(v))
    return vectors.where((F.size(vector_column) == size) & finite).select(
        F.col(id_column).alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("numbers"))


def _nearest(centroids: list[list[int]], moved: list[float]):
    """Each vector with its nearest centroid and its place in that cluster's heap; equal distances go to the smaller number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c, total = np.array(centroids, np.int64), np.array(moved)
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column("numbers").flatten().to_numpy().reshape(len(batch), -1)
            if np.abs(x).max() >= LARGEST:
                raise ValueError(f"vector components must stay below {LARGEST} once scaled")
            squares = np.stack([((x - one) ** 2).sum(axis=1) for one in c], axis=1)
            cluster = squares.argmin(axis=1)
            least = np.sqrt(np.sort(squares, axis=1)[:, :2].astype(float))
            gap = least[:, 1] * (1 - SLACK) - least[:, 0] * (1 + SLACK) if len(c) > 1 else np.full(len(x), math.inf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("numbers"), batch.column("cluster"), pa.array(cluster, pa.int32()),
                 pa.array(np.maximum(gap, 0) + total[cluster])], ["vec_id", "numbers", "was", "cluster", "expires"])
    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each batch adds to the sums of the clusters that its vectors join, and takes from those that they leave."""
    for batch in batches:
        x = batch.column("numbers").flatten().to_numpy().reshape(len(batch), -1)
        into, out = batch.column("cluster").to_numpy(), batch.column("was").to_numpy()
        clusters = np.union1d(into, out[out >= 0])
        change = [(x[into == c].sum(axis=0) - x[out == c].sum(axis=0), (into == c).sum() - (out == c).sum()) for c in clusters]
        yield pa.RecordBatch.from_arrays(
            [pa.array(clusters, pa.int32()), pa.array([np.append(s, n) for s, n in change], pa.list_(pa.int64()))], ["cluster", "sums"])


def centroid_clusters(
    vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, size: int = 64, seed: int = 3,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """(vec_id, cluster, distance, centroid): every vector with its cluster after ``rounds`` moves of the centroids.

    Components count as floor(scale * x). The first centroids are the ``k`` vectors whose
    ``seed:vec_id`` has the smallest SHA-256; fewer vectors make fewer clusters.
    A round assigns each vector to the nearest centroid, ties to the smaller number, and
    moves each centroid to the floor of its members' mean; one without members stays.
    ``distance`` is the squared distance to ``centroid``.

    Vectors of another size, and those that are null or hold null or non-finite
    components, take no part. Rows that repeat an id, or lack one, count
    each. Other columns are ignored. Only centroids, their sums and moves reach the Spark driver.
    """
    whole = stored(whole_vectors(vectors, scale, size, id_column, vector_column), "vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(F.asc_nulls_last(hashed), "numbers").limit(k).collect()
    centroids = [list(r["numbers"]) for r in first]
    kind = whole.schema["vec_id"].dataType.simpleString()
    if not centroids:
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, cluster int, distance long, centroid array<long>")
    moved, sums = [0.0] * len(centroids), np.zeros((len(centroids), size + 1), dtype=object)
    folder = f"{shared_folder(vectors.sparkSession)}/heap-{uuid.uuid4().hex}"
    entry = f"vec_id {kind}, numbers array<long>, was int, cluster int, expires double"

    read = vectors.sparkSession.read.schema(entry).parquet
    heap = []

    def put(rows: DataFrame) -> None:
        path = f"{folder}/{len(heap)}"
        rows.mapInArrow(_nearest(centroids, moved), entry).sortWithinPartitions("cluster", "expires").write.parquet(path)
        heap.append(path)

    put(whole.withColumn("cluster", F.lit(-1)))
    for _ in range(rounds):
        changes = read(heap[-1]).where("cluster <> was").mapInArrow(_sums, "cluster int, sums array<long>")
        for c, at, total in changes.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col")).collect():
            sums[c, at] += total
        before = centroids
        centroids = [[int(s // row[-1]) for s in row[:-1]] if row[-1] else old for row, old in zip(sums, before)]
        moves = [math.dist(old, new) * (1 + SLACK) for old, new in zip(before, centroids)]
        if not any(moves):
            break
        last = moved
        moved = [total + own + max([0.0, *moves[:c], *moves[c + 1 :]]) for c, (total, own) in enumerate(zip(last, moves))]
        expired = reduce(lambda a, b: a | b, [
            (F.col("cluster") == c) & (F.col("expires") >= low) & (F.col("expires") < high) for c, (low, high) in enumerate(zip(last, moved))])
        put(read(*heap).where(expired).select("vec_id", "numbers", "cluster"))
    valid = reduce(lambda a, b: a | b, [(F.col("cluster") == c) & (F.col("expires") >= total) for c, total in enumerate(moved)])
    current = read(*heap).where(valid).select("vec_id", "numbers", "cluster")
    table = vectors.sparkSession.createDataFrame(list(enumerate(centroids)), "cluster int, centroid array<long>")
    squares = F.zip_with("numbers", "centroid", lambda x, c: (x - c) * (x - c))
    return current.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x).alias("distance"), "centroid")
