"""Exact medians per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.session import materialize


def group_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, rows, median): the exact median of each group, the mean of the middle two for an even number.

    Rows without a value don't count, and groups need non-null keys. Equal
    values are counted first, and the distinct ones dealt out by range, so that neither a
    large group nor a frequent value lands in one task. A running total over the
    ranges tells which one or two of them hold the middle; only these are ranked.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    # Ranges are drawn from a sample, so they must not be drawn again while they are in use.
    ranged = materialize(counted.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_held")).select(
        *keys, "_range", "_held", F.sum("_held").over(group).alias("rows"),
        (F.sum("_held").over(group.orderBy("_range")) - F.col("_held")).alias("_before"))
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    middle = ranges.where((F.col("_before") < high) & (F.col("_before") + F.col("_held") >= low)).drop("_held")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy("_value"))
    ranked = ranged.join(middle, [*keys, "_range"]).withColumn("_upto", upto)
    at = lambda rank: F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank), F.col("_value")))
    return ranked.groupBy(*keys, "rows").agg(((at(low) + at(high)) / 2).alias("median"))
