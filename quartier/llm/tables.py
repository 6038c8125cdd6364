"""Intermediate tables in the cluster's shared folder, and joins by checked size."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartier.session import checkpoint_dir

BROADCAST_IDS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the driver and all executors reach."""
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quartier-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table to the shared folder and read again.

    Lineage ends there, so a lost executor costs a re-read. The folder is new
    on each call; whoever owns the checkpoint folder clears it.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(ids: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """A stored table of a few fixed-width columns, marked for broadcast up to ``most`` rows."""
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids


def row_key(id_column: str, text_column: str) -> Column:
    """A 64-bit key that tells rows apart even where an id is null or used twice.

    Rows that agree in both columns share a key; any result holds for all of them.
    """
    return F.xxhash64(F.col(id_column), F.col(text_column))


def with_running_total(df: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the earlier rows of its group.

    Rows are dealt out by range of group and order, so that a group of any size
    spreads over many tasks: each range sums its own rows and starts from the
    total of the ranges before it. ``group`` must hold no nulls.
    """
    ranged = stored(df.repartitionByRange(group, *order).withColumn("range_id", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy(group, "range_id").agg(F.sum(value).alias("in_range"))
    earlier = Window.partitionBy(group).orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, "range_id", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("from_ranges"))
    within = Window.partitionBy(group, "range_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(starts, [group, "range_id"])
        .withColumn("before", F.col("from_ranges") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("range_id", "from_ranges")
    )
