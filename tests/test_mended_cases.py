"""Cases that are easy to get wrong: last line breaks, summer time, small groups, settings of each run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quartier.functions.cleaning import NUMBER_PATTERN
from quartier.operators.kmeans import grouped_kmeans
from quartier.plans.features import scaler_stats
from quartier.plans.market import snapshot_listings
from quartier.sources.folders import read_latest


def test_a_number_does_not_end_before_a_line_break(spark):
    texts = spark.createDataFrame([("12.5",), ("12.5\n",), ("1e3",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(NUMBER_PATTERN)).collect()] == [True, False, True]


def test_equal_vectors_of_a_small_group_keep_their_own_labels(spark):
    df = spark.createDataFrame([(1, 7, [1.0, 2.0]), (1, 9, [1.0, 2.0])], "scrape_id long, id long, v array<double>")
    labels, _ = grouped_kmeans(df, "scrape_id", "v", k=4, dims=2)
    assert sorted((r["id"], r["cluster"]) for r in labels.collect()) == [(7, 0), (9, 1)]


def test_jobs_write_what_they_return(spark, small_tables, tmp_path):
    spark.conf.set("quartier.output.dir", str(tmp_path))
    try:
        stats, snapshot = scaler_stats(spark, small_tables), snapshot_listings(spark, small_tables)
        assert read_latest(spark, f"{tmp_path}/scaler_stats").count() == stats.count() == 24
        assert read_latest(spark, f"{tmp_path}/snapshot").count() == snapshot.count() > 0
    finally:
        spark.conf.unset("quartier.output.dir")
