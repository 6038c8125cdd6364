"""Streaming jobs over scraped listing rows.

Every job keeps its progress and state in a checkpoint folder and writes to a
Parquet file sink (exactly-once through the sink's commit log), so it can
be stopped and restarted at any point without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quartier.functions.cleaning import clean_price, zero_fill
from quartier.operators.features import assemble, scale_expression
from quartier.functions.vectors import with_nearest
from quartier.operators.reports import exact_sum, large_sum, truncated
from quartier.operators.snapshots import merge_scrape
from quartier.sources.folders import latest, publish, read_latest, step_paths, write_step

ROW_KEY = ["id", "scrape_id", "scraped_at"]


def _start(frame: DataFrame, sink: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (
        frame.writeStream.format("parquet").outputMode(mode)
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def dedupe_rows(stream: DataFrame) -> DataFrame:
    """Each distinct scraped row once, however late its repeat arrives.

    Rows are keyed by (id, scrape_id, scraped_at). No watermark: a repeat
    may come weeks later and must still be dropped, so every key stays in
    the state store (use the RocksDB provider for large histories).
    """
    return stream.dropDuplicates(ROW_KEY)


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return _start(dedupe_rows(stream), sink, checkpoint)


# ---------------------------------------------------------------------------
# Headline figures per scrape

KPI_DELTA_SCHEMA = (
    "scrape_id long, d_rows long, new_price double, old_price double, new_reviews double, old_reviews double"
)
KPI_STATE_SCHEMA = "ids array<bigint>, seen array<bigint>, prices array<double>, reviews array<double>"

# Listings of one scrape are spread over this many state keys by a hash of the id.
KPI_BUCKETS = 256


def _latest_changes(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per (scrape_id, bucket): apply arriving rows to each listing's latest row.

    Emits one change per listing whose latest row moved: the new values and,
    for a listing seen before, the values they replace. Older re-scrapes and
    exact repeats change nothing.
    """
    scrape_id = key[0]
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    rows = rows.sort_values(["id", "t"]).drop_duplicates("id", keep="last")
    if state.exists:
        ids, seen, prices, reviews = state.get
        old = pd.DataFrame({"id": list(ids), "t_old": list(seen), "p_old": list(prices), "r_old": list(reviews)})
    else:
        old = pd.DataFrame({"id": pd.Series(dtype="int64"), "t_old": pd.Series(dtype="int64"),
                            "p_old": pd.Series(dtype="float64"), "r_old": pd.Series(dtype="float64")})
    merged = rows.merge(old, on="id", how="left")
    changed = merged[merged["t_old"].isna() | (merged["t"] > merged["t_old"])]
    if changed.empty:
        return
    kept = old[~old["id"].isin(changed["id"])]
    state.update((
        kept["id"].tolist() + changed["id"].tolist(),
        kept["t_old"].astype("int64").tolist() + changed["t"].astype("int64").tolist(),
        kept["p_old"].tolist() + changed["p"].tolist(),
        kept["r_old"].tolist() + changed["r"].tolist(),
    ))
    first = changed["t_old"].isna()
    yield pd.DataFrame({
        "scrape_id": scrape_id,
        "d_rows": first.astype("int64").to_numpy(),
        "new_price": changed["p"].to_numpy(),
        "old_price": changed["p_old"].fillna(0.0).to_numpy(),
        "new_reviews": changed["r"].to_numpy(),
        "old_reviews": changed["r_old"].fillna(0.0).to_numpy(),
    })


def kpi_deltas(stream: DataFrame, buckets: int = KPI_BUCKETS) -> DataFrame:
    """Changes to (rows, price sum, reviews sum) per scrape as rows arrive.

    State is kept per (scrape_id, hash bucket of id): a scrape of any size is
    spread over ``buckets`` keys, so no key holds a whole scrape, and each
    call handles many listings at once. Size ``buckets`` so that a bucket
    holds a few hundred listings.
    """
    prepared = stream.select(
        "scrape_id",
        F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket"),
        "id",
        # The wall clock counts as UTC: in the session's zone, some hours would come twice.
        F.unix_micros(F.concat(F.col("scraped_at").cast("string"), F.lit("Z")).cast("timestamp")).alias("t"),
        zero_fill(clean_price("price")).alias("p"),
        zero_fill("reviews_per_month").alias("r"),
    )
    return prepared.groupBy("scrape_id", "bucket").applyInPandasWithState(
        _latest_changes, KPI_DELTA_SCHEMA, KPI_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout,
    )


def start_kpis(stream: DataFrame, sink: str, checkpoint: str, buckets: int = KPI_BUCKETS) -> StreamingQuery:
    """Start or resume the figures; a checkpoint keeps the number of buckets that it was begun with.

    Listings are found again only in the bucket that holds their state.
    """
    spark, kept = stream.sparkSession, f"{checkpoint.rstrip('/')}/buckets"
    if latest(spark, kept) is None:
        publish(spark.createDataFrame([(buckets,)], "buckets int").coalesce(1), kept)
    buckets = read_latest(spark, kept).first()["buckets"]
    return _start(kpi_deltas(stream, buckets), sink, checkpoint)


def kpis_from_deltas(deltas: DataFrame) -> DataFrame:
    """Current figures per scrape: listings and truncated mean price and reviews.

    Added and replaced values are summed as exact decimals, so retractions
    cancel exactly.
    """
    change = lambda total, c: total(F.col(f"new_{c}")) - total(F.col(f"old_{c}"))
    mean = lambda c: truncated(change(exact_sum, c), change(large_sum, c), F.sum("d_rows")).alias(f"avg_{c}")
    return deltas.groupBy("scrape_id").agg(
        F.sum("d_rows").cast("long").alias("total_listings"), mean("price"), mean("reviews"))


# ---------------------------------------------------------------------------
# Labelling with a fixed model


def assign_rows(stream: DataFrame, features, as_of, means, stds, centres) -> DataFrame:
    """Label rows with the nearest fixed centre after scaling with fixed statistics."""
    rows = dedupe_rows(stream)
    assembled = assemble(rows, features, as_of, keep=("scrape_id", "scraped_at"))
    scaled = assembled.select(
        "id", "scrape_id", "scraped_at", scale_expression("features", means, stds).alias("scaled")
    )
    return with_nearest(scaled, "scaled", centres, len(centres), len(features),
                        keep=["id", "scrape_id", "scraped_at"])


def start_assign(stream: DataFrame, sink: str, checkpoint: str, features, as_of, means, stds,
                 centres) -> StreamingQuery:
    return _start(assign_rows(stream, features, as_of, means, stds, centres), sink, checkpoint)


# ---------------------------------------------------------------------------
# Centres that follow the stream


def start_centre_updates(stream: DataFrame, centres_dir: str, checkpoint: str, features, as_of,
                         means, stds, initial_centres, initial_weights=None, decay: float = 0.9) -> StreamingQuery:
    """Move centres with every micro-batch, forgetting old rows by ``decay`` per batch.

    For centre j with weight w and a batch adding m rows with sum S:
    ``c <- (decay * w * c + S) / (decay * w + m)`` and ``w <- decay * w + m``
    (the mini-batch rule of streaming k-means). ``initial_weights`` says how many
    rows each fitted centre stands for; without them the first rows replace the
    centres at once. Each batch writes the new
    centres once per batch into a step folder of ``centres_dir``; a replayed
    batch reuses its complete earlier write, so restarts give the same
    result.
    """
    spark = stream.sparkSession
    k, dims = len(initial_centres), len(features)

    def previous(batch_id: int):
        earlier = {b: p for b, p in step_paths(spark, centres_dir).items() if b < batch_id}
        if not earlier:
            return [list(c) for c in initial_centres], [float(w) for w in initial_weights or [0.0] * k]
        rows = sorted(spark.read.parquet(earlier[max(earlier)]).collect(), key=lambda r: r["cluster"])
        return [list(r["centre"]) for r in rows], [float(r["weight"]) for r in rows]

    def update(batch: DataFrame, batch_id: int) -> None:
        centres, weights = previous(batch_id)
        assembled = assemble(batch, features, as_of)
        scaled = assembled.select(scale_expression("features", means, stds).alias("v"))
        labelled = with_nearest(scaled, "v", centres, k, dims, keep=["v"])
        sums = {
            int(r["cluster"]): r
            for r in labelled.groupBy("cluster").agg(
                F.count(F.lit(1)).alias("m"),
                *[F.sum(F.col("v")[s]).alias(f"s{s}") for s in range(dims)],
            ).collect()
        }
        out = []
        for j in range(k):
            w = decay * weights[j]
            if j in sums:
                m = sums[j]["m"]
                c = [(w * centres[j][s] + sums[j][f"s{s}"]) / (w + m) for s in range(dims)]
                out.append((j, c, w + m))
            else:
                out.append((j, centres[j], w))
        write_step(spark.createDataFrame(out, "cluster int, centre array<double>, weight double").coalesce(1),
                   centres_dir, batch_id)

    return (
        stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def latest_centres(spark: SparkSession, centres_dir: str) -> DataFrame:
    """Centres after the last processed batch: (batch, cluster, centre, weight)."""
    steps = step_paths(spark, centres_dir)
    last = max(steps)
    return spark.read.parquet(steps[last]).select(
        F.lit(last).cast("long").alias("batch"), "cluster", "centre", "weight"
    )


# ---------------------------------------------------------------------------
# The current table


def start_current_listings(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Upsert arriving rows by id into a current-listings table kept at ``table_dir``.

    The merge depends neither on the order of arrival nor on how rows are
    grouped into batches, and repeats change nothing. Each batch writes a
    complete new version once, merged onto that of the batch before it, so
    prefer few large batches; a replayed batch reuses its earlier write.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        earlier = {b: p for b, p in step_paths(spark, table_dir).items() if b < batch_id}
        now = spark.read.parquet(earlier[max(earlier)]) if earlier else None
        write_step(merge_scrape(now, batch), table_dir, batch_id)

    return (
        stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-listings table after the last processed batch."""
    steps = step_paths(spark, table_dir)
    return spark.read.parquet(steps[max(steps)]).drop("seen_scrapes")
