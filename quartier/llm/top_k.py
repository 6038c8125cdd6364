"""Exact search for the largest inner products by columnar branch and bound.

Vectors become whole numbers and lie dimension by dimension. A query adds up its
scores one block of dimensions at a time; what the rest can still add is bounded by
the lengths of the remaining parts. Vectors whose best possible score is
below the k-th surest one so far are dropped from the block, and the survivors close up.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.tables import stored

QUERY_BLOCK, VECTOR_BLOCK = 512, 8192
DIMENSIONS = 16


def _best_in_block(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["asks"].to_numpy()
        ids = rows["vec_id"].to_numpy()
        q_ids, x_ids = ids[asked], ids[~asked]
        values = np.array(rows["numbers"].tolist(), np.int64).reshape(len(rows), -1)
        q, x = values[asked], np.ascontiguousarray(values[~asked].T)
        width = len(x)
        cuts = range(0, width, DIMENSIONS)
        # A little more than the true lengths, so that rounding never drops a vector.
        rest = lambda v: np.array([np.sqrt((v[c:].astype(float) ** 2).sum(axis=0)) * (1 + 1e-9) for c in [*cuts, width]])
        q_rest, x_rest = rest(q.T), rest(x)
        out = []
        for i in range(len(q)):
            alive = np.flatnonzero(x_ids != q_ids[i])
            score = np.zeros(len(alive), np.int64)
            for n, c in enumerate(cuts):
                score += q[i, c : c + DIMENSIONS] @ x[c : c + DIMENSIONS, alive]
                slack = q_rest[n + 1, i] * x_rest[n + 1, alive]
                if len(alive) > k:
                    sure = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                    stay = score + slack >= sure - 1
                    alive, score = alive[stay], score[stay]
            best = np.lexsort((x_ids[alive], -score))[:k]
            out.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": x_ids[alive][best], "score": score[best]}))
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(out or [empty]).astype("int64")
    return run


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors of largest inner product, never itself.

    Both tables have (vec_id, embedding); a component x counts as floor(scale * x).
    Ties go to the smaller vec_id. Vectors that are null, lack an id, or hold null or non-finite
    components take no part; vectors of different length never meet. Rows that
    repeat a vec_id with equal vectors count once. Products must fit 64 bits. Other columns are ignored.

    Every query meets every vector, in blocks of fixed size: a task holds one
    block of each and returns k rows a query.
    """
    def whole(df: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda v: v.cast("double"))
        good = F.forall(x, lambda v: F.coalesce(F.abs(v) < math.inf, F.lit(False)) & ~F.isnan(v))
        return df.where("vec_id is not null and size(embedding) > 0").where(good).select(
            "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("numbers")).distinct()

    x, q = stored(whole(vectors), "vectors"), stored(whole(queries), "queries")
    parts = lambda df, size: max(1, math.ceil(df.count() / size))
    n, m = parts(x, VECTOR_BLOCK), parts(q, QUERY_BLOCK)
    place = lambda blocks, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = x.select("vec_id", "numbers", F.lit(False).alias("asks"), place(n, 1).alias("x_block"), every(m).alias("q_block")).union(
        q.select("vec_id", "numbers", F.lit(True).alias("asks"), every(n).alias("x_block"), place(m, 2).alias("q_block")))
    found = rows.withColumn("width", F.size("numbers")).groupBy("x_block", "q_block", "width").applyInPandas(
        _best_in_block(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
