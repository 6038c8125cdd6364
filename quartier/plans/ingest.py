"""Batch ingest of CSV deliveries into typed listing rows, with quarantines.

The writer is restartable: every run writes its outputs under its own
``run_id`` folder and only then appends the ids of the files it finished to a
commit log. Readers take only committed runs, and a new run skips files that
are already committed, so a run that stops half-way neither repeats nor
loses rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quartier.operators import reports
from quartier.operators.features import prepare_features
from quartier.operators.kmeans import reproducible_kmeans
from quartier.operators.snapshots import latest_per_key
from quartier.plans.context import REPRODUCIBLE_UPDATES
from quartier.plans.mllib_runs import write_layers
from quartier.session import materialize, output_root, table_root
from quartier.sources import csv_files
from quartier.sources.folders import published
from quartier.sources.tables import SegmentRun, load_segment_runs, read_listing_files, run_for


def ingest_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, typed listing rows of every first delivery (file_id, record_no, ...).

    New deliveries are ingested into the tables kept for this source, quarantines
    included, and all rows committed there are returned.
    """
    files = read_listing_files(spark, tables_dir)
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    out_dir = f"{table_root(spark)}/ingest/{source}"
    run_ingest(spark, files, out_dir)
    return read_committed(spark, out_dir, "accepted", csv_files.ingest(files).accepted.schema)


def latest_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per listing: its record in the delivery that arrived last, then in the highest file_id and record_no."""
    arrived = records.join(files.select("file_id", "received_at"), "file_id")
    newest = [F.col(c).desc() for c in ("received_at", "file_id", "record_no")]
    return latest_per_key(arrived, ["id"], newest).drop("received_at")


def segment_records(records: DataFrame, run: SegmentRun, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Prepare and cluster listing rows, one per id, and publish the report and the map layers under ``out_dir``.

    Host tenure is counted to ``as_of``, by default to the day of the run. Returns the report as written.
    """
    prepared = prepare_features(records, run.features, as_of)
    labels = reproducible_kmeans(prepared.df, prepared.vectors(run.space), run.k, REPRODUCIBLE_UPDATES).labels
    labelled = materialize(prepared.df.join(labels.select("id", "cluster"), "id"))
    write_layers(labelled, out_dir)
    return published(reports.segment_report(labelled), f"{out_dir}/report")


def segment_listing_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw CSV deliveries to segments in one run: (id, latitude, longitude, price, room_type, cluster).

    Deliveries are ingested with their quarantines, each listing's latest record is prepared, scaled over
    these rows alone and clustered with the main run's settings, and report and layers are published.
    """
    run = run_for(load_segment_runs(spark, tables_dir), "main")
    records = latest_records(ingest_listing_files(spark, tables_dir), read_listing_files(spark, tables_dir))
    return segment_records(records, run, out_dir or f"{output_root(spark)}/segment_listing_files", run.as_of)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered CSV record as named text fields, re-deliveries included."""
    return csv_files.csv_scan(read_listing_files(spark, tables_dir))


def _committed(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out_dir}/_commits")
    except Exception as exc:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_committed(spark: SparkSession, out_dir: str, name: str, schema: StructType | None = None) -> DataFrame | None:
    """Rows of one output (``accepted``, ``rejected_files``, ``rejected_records``) from committed runs.

    ``schema``, without the run, is needed only for an output that may have no rows yet.
    """
    commits = _committed(spark, out_dir)
    if commits is None:
        return None
    runs = commits.select("run_id").distinct()
    reader = spark.read if schema is None else spark.read.schema(StructType([*schema, StructField("run_id", StringType())]))
    return reader.parquet(f"{out_dir}/{name}").join(runs, "run_id", "left_semi").drop("run_id")


def run_ingest(spark: SparkSession, files: DataFrame, out_dir: str) -> str:
    """Ingest the deliveries not yet committed in ``out_dir`` and commit them.

    Re-deliveries are judged against every delivery in ``files`` and every
    delivery already committed, so one arriving after its original is skipped.
    """
    run_id = uuid.uuid4().hex
    commits = _committed(spark, out_dir)
    seen_digests = None
    if commits is not None:
        files = files.join(commits.select("file_id"), "file_id", "left_anti")
        seen_digests = commits.select("path", "digest")
    files = files.withColumn("digest", F.sha2(F.col("body"), 256))
    if seen_digests is not None:
        files = files.join(seen_digests, ["path", "digest"], "left_anti")
    files = materialize(files)
    result = csv_files.ingest(files.drop("digest"), persist=True)
    tag = F.lit(run_id).alias("run_id")
    result.accepted.select("*", tag).write.mode("append").partitionBy("run_id").parquet(
        f"{out_dir}/accepted"
    )
    result.rejected_files.select("*", tag).write.mode("append").partitionBy("run_id").parquet(
        f"{out_dir}/rejected_files"
    )
    result.rejected_records.select("*", tag).write.mode("append").partitionBy("run_id").parquet(
        f"{out_dir}/rejected_records"
    )
    # Every file of this run is finished, including skipped re-deliveries.
    files.select("file_id", "path", "digest", tag).write.mode("append").parquet(f"{out_dir}/_commits")
    return run_id
