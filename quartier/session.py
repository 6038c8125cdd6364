"""Session-level helpers: reliable materialisation and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "quartier.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before an iterative algorithm reads ``df`` many times.

    With a checkpoint folder configured the rows are written there, so a
    lost executor costs a re-read rather than a recomputation of the whole
    plan. Without one the rows are persisted in memory and on disk, and
    Spark recomputes lost partitions from lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession) is None:
        kept.count()
        return kept
    # Persisting first lets the checkpoint write reuse the computed rows
    # instead of running the plan a second time.
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs that publish tables write when no path is given.

    ``quartier.output.dir`` wins; otherwise a fresh folder below the
    checkpoint folder is used, which on a cluster is shared storage. A local
    session without either writes to a temporary folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    if base is None and spark.sparkContext.master.startswith("local["):
        base = tempfile.mkdtemp(prefix="quartier-")
    if base is None:
        raise ValueError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return f"{base.rstrip('/')}/quartier-out-{uuid.uuid4().hex[:12]}"


def table_root(spark: SparkSession) -> str:
    """Folder of the tables that jobs keep from run to run, so that a restart finds what was done.

    ``quartier.output.dir`` wins, then a fixed folder below the ``spark.checkpoint.dir`` that the
    cluster names. A session without either has nowhere lasting, and starts anew in :func:`output_root`.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if spark.conf.get(OUTPUT_DIR_CONF, None) or not shared:
        return output_root(spark)
    return f"{shared.rstrip('/')}/quartier-tables"


# Largest lookup table joined by broadcast when its size is only known at run time.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The rows are counted first (the table is materialised), so a broadcast
    never depends on a guess about how large a derived table is.
    """
    from pyspark.sql import functions as F

    kept = materialize(df)
    if kept.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(kept)
    return kept
