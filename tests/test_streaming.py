"""Streaming jobs end equal to their batch counterparts across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from quartier.operators.snapshots import current_listings, snapshot_listings
from quartier.plans import market
from quartier.plans.context import fit_market_model
from quartier.plans.segments import label_with_model
from quartier.sources.tables import read_listings
from quartier.streaming import deliveries, listings as streams
from quartier.streaming.sources import DELIVERIES_SCHEMA, delivery_stream, drain, listing_stream


def arrivals(spark, df, chunks=4):
    """Split ``df`` into files in stored order; return the folder of staged files."""
    root = tempfile.mkdtemp(prefix="arrivals-")
    staged = f"{root}/staged"
    df.withColumn("_seq", F.monotonically_increasing_id()).repartitionByRange(chunks, "_seq") \
        .sortWithinPartitions("_seq").drop("_seq").write.parquet(staged)
    return root, sorted(glob.glob(f"{staged}/part-*.parquet"))


def deliver(files, landing, start):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        target = f"{landing}/{start + i:05d}.parquet"
        shutil.copy(f, target)
        os.utime(target, (1_000_000 + start + i, 1_000_000 + start + i))


def run_twice(files, root, start_query):
    half = len(files) // 2
    deliver(files[:half], f"{root}/landing", 0)
    drain(start_query())
    deliver(files[half:], f"{root}/landing", half)
    drain(start_query())


@pytest.fixture(scope="module")
def staged(spark, small_tables):
    return arrivals(spark, read_listings(spark, small_tables))


def test_dedupe_stream_keeps_each_row_once(spark, small_tables, staged):
    root, files = staged
    out = tempfile.mkdtemp(prefix="dedupe-")
    run_twice(files, out, lambda: streams.start_dedupe(
        listing_stream(spark, f"{out}/landing", 1), f"{out}/sink", f"{out}/ckpt"))
    got = spark.read.parquet(f"{out}/sink")
    want = read_listings(spark, small_tables).dropDuplicates(["id", "scrape_id", "scraped_at"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert got.groupBy("id", "scrape_id", "scraped_at").count().filter("count > 1").count() == 0


def test_kpi_stream_equals_batch_figures(spark, small_tables, staged):
    root, files = staged
    out = tempfile.mkdtemp(prefix="kpis-")
    run_twice(files, out, lambda: streams.start_kpis(
        listing_stream(spark, f"{out}/landing", 1), f"{out}/sink", f"{out}/ckpt"))
    got = sorted(tuple(r) for r in streams.kpis_from_deltas(spark.read.parquet(f"{out}/sink")).collect())
    want = sorted(tuple(r) for r in market.kpis_by_scrape(spark, small_tables).collect())
    assert got == want


def test_assign_stream_equals_batch_labels(spark, small_tables, staged):
    root, files = staged
    model = fit_market_model(spark, small_tables)
    out = tempfile.mkdtemp(prefix="assign-")
    run_twice(files, out, lambda: streams.start_assign(
        listing_stream(spark, f"{out}/landing", 1), f"{out}/sink", f"{out}/ckpt",
        model.features, model.as_of, model.means, model.stds, model.centres))
    got = {(r["id"], r["scrape_id"], r["scraped_at"]): r["cluster"] for r in spark.read.parquet(f"{out}/sink").collect()}
    rows = read_listings(spark, small_tables).dropDuplicates(["id", "scrape_id", "scraped_at"])
    want = {
        (r["id"], r["scrape_id"], r["scraped_at"]): r["cluster"]
        for r in label_with_model(rows, model, keep=("scrape_id", "scraped_at")).collect()
    }
    assert got == want


def test_ingest_stream_equals_batch_ingest(spark, small_tables):
    from quartier.plans.ingest import ingest_listing_files
    from quartier.sources.tables import read_listing_files

    files = read_listing_files(spark, small_tables)
    root = tempfile.mkdtemp(prefix="ingest-")
    staged = []
    for i, row in enumerate(files.select("file_id").orderBy("received_at", "file_id").collect()):
        target = f"{root}/staged/{i:04d}"
        files.filter(F.col("file_id") == row["file_id"]).coalesce(1).write.parquet(target)
        staged += sorted(glob.glob(f"{target}/part-*.parquet"))
    run_twice(staged, root, lambda: deliveries.start_ingest(
        delivery_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt"))
    got = deliveries.read_output(spark, f"{root}/out", "accepted")
    want = ingest_listing_files(spark, small_tables)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_centre_updates_move_towards_new_rows(spark, small_tables, staged):
    root, files = staged
    model = fit_market_model(spark, small_tables)
    out = tempfile.mkdtemp(prefix="centres-")
    run_twice(files, out, lambda: streams.start_centre_updates(
        listing_stream(spark, f"{out}/landing", 1), f"{out}/centres", f"{out}/ckpt",
        model.features, model.as_of, model.means, model.stds, model.centres))
    final = streams.latest_centres(spark, f"{out}/centres").collect()
    assert len(final) == len(model.centres)
    assert final[0]["batch"] == len(files) - 1
    assert all(r["weight"] > 0 for r in final)
    assert dt is not None


def test_current_table_stream_equals_the_batch_merge_in_any_order(spark, small_tables, staged):
    _, files = staged
    want = sorted(map(repr, current_listings(read_listings(spark, small_tables)).collect()))
    for order in (files, files[::-1] + files[:1]):
        out = tempfile.mkdtemp(prefix="current-")
        run_twice(order, out, lambda: streams.start_current_listings(
            listing_stream(spark, f"{out}/landing", 2), f"{out}/table", f"{out}/ckpt"))
        assert sorted(map(repr, streams.current_table(spark, f"{out}/table").collect())) == want


def test_a_checkpoint_keeps_its_number_of_buckets(spark, small_tables, staged):
    """A restart that asks for another number still finds each listing's state, so none counts twice."""
    _, files = staged
    out, buckets = tempfile.mkdtemp(prefix="buckets-"), iter([4, 7])
    run_twice(files, out, lambda: streams.start_kpis(
        listing_stream(spark, f"{out}/landing", 1), f"{out}/sink", f"{out}/ckpt", next(buckets)))
    got = streams.kpis_from_deltas(spark.read.parquet(f"{out}/sink")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, market.kpis_by_scrape(spark, small_tables).collect()))


def test_fitted_centres_keep_their_weight_when_rows_arrive(spark, small_tables, staged):
    """Centres that stand for many rows hardly move with a few new ones."""
    _, files = staged
    out, model = tempfile.mkdtemp(prefix="weights-"), fit_market_model(spark, small_tables)
    deliver(files[:1], f"{out}/landing", 0)
    moved = {}
    for weight in (0, 10**9):
        drain(streams.start_centre_updates(
            listing_stream(spark, f"{out}/landing", 1), f"{out}/centres-{weight}", f"{out}/ckpt-{weight}",
            model.features, model.as_of, model.means, model.stds, model.centres, [weight] * len(model.centres)))
        rows = streams.latest_centres(spark, f"{out}/centres-{weight}").collect()
        moved[weight] = max(abs(a - b) for r in rows for a, b in zip(r.centre, model.centres[r.cluster]))
    assert moved[10**9] < 1e-3 < moved[0]


def test_deliveries_arriving_together_keep_the_first_of_equal_ones(spark):
    # The bodies are made up for the test: unreadable files, told apart by their reason.
    at = dt.datetime(2026, 6, 1)
    rows = [(2, "a.csv", at, "x\n1\n"), (1, "a.csv", at, "x\n1\n"), (3, "a.csv", at, "y\n"), (4, "a.csv", at, "x\n1\n"), (5, "b.csv", at, "x\n")]
    root = tempfile.mkdtemp(prefix="arrivals-")
    for i, some in enumerate((rows[:3], rows[3:])):
        spark.createDataFrame(some, DELIVERIES_SCHEMA).repartition(3).write.mode("append").parquet(f"{root}/landing")
        drain(deliveries.start_ingest(delivery_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt"))
        assert len(glob.glob(f"{root}/out/accepted/step=*")) == i + 1
    assert sorted(r["file_id"] for r in deliveries.read_output(spark, f"{root}/out", "rejected_files").collect()) == [1, 3, 5]
