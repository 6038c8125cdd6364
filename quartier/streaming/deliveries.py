"""Continuous ingest of CSV deliveries with the batch ingest's validation and quarantine.

Deliveries are read in arrival order, many per micro-batch. Each batch is
validated like the batch ingest and written once into step folders of the
three outputs; a replayed batch reuses a complete earlier write, so restarts
never repeat or lose rows. A log beside them keeps path and body digest of what
each batch took in, and a re-delivery that arrives after its original is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quartier.sources import csv_files
from quartier.session import materialize
from quartier.sources.folders import read_steps, step_paths, write_step

OUTPUTS = ("accepted", "rejected_files", "rejected_records")


def start_ingest(deliveries: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    spark, log = deliveries.sparkSession, f"{out_dir}/deliveries"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        digest = F.coalesce(F.sha2(F.col("body"), 256), F.lit(""))
        fresh = csv_files.first_deliveries(batch).withColumn("digest", digest)
        earlier = [path for step, path in step_paths(spark, log).items() if step < batch_id]
        if earlier:
            fresh = fresh.join(spark.read.parquet(*earlier), ["path", "digest"], "left_anti")
        fresh = materialize(fresh)
        result = csv_files.ingest(fresh.drop("digest"), skip_redeliveries=False, persist=True)
        frames = {
            "accepted": result.accepted,
            "rejected_files": result.rejected_files,
            "rejected_records": result.rejected_records,
        }
        for name, frame in frames.items():
            write_step(frame, f"{out_dir}/{name}", batch_id)
        write_step(fresh.select("path", "digest"), log, batch_id)

    return (
        deliveries.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One output of the streaming ingest over all processed batches."""
    return read_steps(spark, f"{out_dir}/{name}")
