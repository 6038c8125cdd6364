"""Write-once output folders.

Published tables are never overwritten or deleted in place. Every write
goes to a new sub-folder, and a folder counts only once Spark has written
its ``_SUCCESS`` marker, so readers never see a half-written result:

- :func:`publish` writes a new version of a table; :func:`latest` finds the
  newest complete version, which replaces the earlier ones for readers.
- :func:`write_step` writes the result of one numbered step (a micro-batch,
  a scrape) once; when a complete result for that step exists it is reused,
  so a replayed or restarted step neither repeats nor loses rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _complete_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        path = status.getPath()
        if path.getName().startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                found.append(path.getName())
    return sorted(found)


def publish(df: DataFrame, folder: str, partition_by: tuple[str, ...] = (),
            fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``folder`` (Parquet or JSON lines) and return its path."""
    name = f"version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{folder.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def published(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written as a new version under ``folder`` and read back from there."""
    path = publish(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def latest(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version under ``folder``."""
    versions = _complete_children(spark, folder, "version=")
    return f"{folder.rstrip('/')}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    path = latest(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no complete version under {folder}")
    return spark.read.format(fmt).load(path)


def step_paths(spark: SparkSession, folder: str) -> dict[int, str]:
    """Complete step results under ``folder``: step number to path (first complete attempt)."""
    out: dict[int, str] = {}
    for name in _complete_children(spark, folder, "step="):
        step = int(name.split("=", 1)[1].split(".", 1)[0])
        out.setdefault(step, f"{folder.rstrip('/')}/{name}")
    return out


def write_step(df: DataFrame, folder: str, step: int) -> str:
    """Write the result of ``step`` once; reuse a complete earlier attempt if there is one."""
    done = step_paths(df.sparkSession, folder)
    if step in done:
        return done[step]
    path = f"{folder.rstrip('/')}/step={step:012d}.{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_steps(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Union of all complete step results under ``folder``."""
    paths = sorted(step_paths(spark, folder).values())
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no complete step under {folder}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)
