"""Jobs that fit MLlib k-means as configured (k-means|| initialisation, seeded).

The configured runs: the main model (k 4) on standardised features, the second model (k 5) on raw features and one fit per elbow run.
MLlib labels can change with partitioning even for a fixed seed, so results
are checked by laws (nearest-centre assignment, member counts) rather than
by label numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.operators import reports, silhouette as sil
from quartier.operators.kmeans import assign_to_centres, centre_members, mllib_fits, mllib_kmeans
from quartier.operators.projection import along, main_directions
from quartier.plans.context import MarketJob
from quartier.session import output_root
from quartier.sources.folders import publish
from quartier.sources.models import FixedModel, save_model
from quartier.sources.tables import run_for


def _fit(job: MarketJob, purpose: str) -> tuple[list[list[float]], str]:
    run = run_for(job.runs, purpose)
    vec = job.prepared.vectors(run.space)
    return mllib_kmeans(job.prepared.df, vec, run.k, run.seed, run.max_iter), vec


def kmeans_scaled(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Main MLlib model (k 4, seed 1) on standardised features: centres with member counts."""
    model_path = model_path or f"{output_root(spark)}/kmeans_scaled_model"
    job = MarketJob(spark, tables_dir, purpose="main")
    centres, vec = _fit(job, "main")
    save_model(spark, FixedModel(job.run.features, job.run.as_of, job.prepared.means, job.prepared.stds, centres), model_path)
    return centre_members(job.prepared.df, vec, centres)


def kmeans_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second MLlib model (k 5, seed 1) on raw features: centres with member counts."""
    job = MarketJob(spark, tables_dir, purpose="geo")
    centres, vec = _fit(job, "geo")
    return centre_members(job.prepared.df, vec, centres)


def profile_raw_segments(spark: SparkSession, tables_dir: str,
                         centres_path: str | None = None) -> DataFrame:
    """Raw-space MLlib centres (k 5) with member counts and the selected coordinates."""
    centres_path = centres_path or f"{output_root(spark)}/raw_segment_centres"
    job = MarketJob(spark, tables_dir, purpose="geo")
    run = job.run
    centres, vec = _fit(job, "geo")
    long = spark.createDataFrame(
        [(j, s, run.features[s], float(c[s])) for j, c in enumerate(centres) for s in range(len(c))],
        "cluster int, slot int, feature string, value double",
    )
    publish(long, centres_path)
    profile = reports.centroid_profile(spark, centres, run.features, run.selected)
    members = centre_members(job.prepared.df, vec, centres).select("cluster", "members")
    return members.join(profile, "cluster").select("cluster", "members", *[f"`{s}`" for s in run.selected])


def elbow_curve(spark: SparkSession, tables_dir: str, job: MarketJob | None = None) -> DataFrame:
    """Within-cluster sum of squares of an MLlib fit for every elbow run."""
    job = job or MarketJob(spark, tables_dir)
    rows = []
    runs = [run for run in job.runs if run.purpose == "elbow"]
    for space in sorted({run.space for run in runs}):
        group = [run for run in runs if run.space == space]
        vec = job.prepared.vectors(space)
        fits = mllib_fits(job.prepared.df, vec, [(r.k, r.seed, r.max_iter) for r in group])
        for run, centres in zip(group, fits):
            labels = assign_to_centres(job.prepared.df, vec, centres)
            total = labels.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0]
            rows.append((run.run_id, run.k, float(total or 0.0)))
    return spark.createDataFrame(sorted(rows), "run_id bigint, k int, wcss double")


def _segment(job: MarketJob) -> tuple[DataFrame, list[list[float]]]:
    centres, vec = _fit(job, "main")
    labels = assign_to_centres(job.prepared.df, vec, centres)
    labelled = job.prepared.df.join(labels.select("id", "cluster"), "id")
    return labelled, centres


def segment_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Main run: MLlib k-means (k 4, scaled), one report row per listing.

    Under ``out_dir``, by default below the session's output root, the job publishes the fitted centres, the report
    table and the cluster, room-type and licence layers, replacing earlier
    versions.
    """
    out_dir = out_dir or f"{output_root(spark)}/segment_listings"
    job = MarketJob(spark, tables_dir, purpose="main")
    labelled, centres = _segment(job)
    report = reports.segment_report(labelled)
    names = job.run.features
    centres_long = spark.createDataFrame(
        [(j, s, names[s], float(c[s])) for j, c in enumerate(centres) for s in range(len(c))],
        "cluster int, slot int, feature string, value double",
    )
    publish(centres_long, f"{out_dir}/centres")
    publish(report, f"{out_dir}/report")
    write_layers(labelled, out_dir)
    return report


def write_layers(labelled: DataFrame, out_dir: str, fmt: str = "parquet") -> dict[str, int]:
    """Publish the three point layers, each as a new version in its own folder.

    The new version replaces the earlier ones for readers (see
    :func:`quartier.sources.folders.latest`); returns the rows read back.
    """
    layers = {
        "cluster": reports.cluster_layer(labelled),
        "room_type": reports.room_type_layer(labelled),
        "license": reports.license_layer(labelled),
    }
    written = {}
    for name, layer in layers.items():
        path = f"{out_dir}/layers/{name}"
        written[name] = layer.sparkSession.read.format(fmt).load(publish(layer, path, fmt=fmt)).count()
    return written


def evaluate_segment_silhouettes(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Main MLlib segmentation scored with exact raw-space silhouettes, ranks and plot positions."""
    out_dir = out_dir or f"{output_root(spark)}/silhouettes"
    job = MarketJob(spark, tables_dir, purpose="main")
    labelled, _ = _segment(job)
    report = reports.segment_report(labelled)
    samples = sil.silhouette_samples(labelled.select("id", "features", "cluster"), "features")
    placed = sil.profile(samples, reports.SILHOUETTE_GAP)
    scored = report.join(placed.select("id", "silhouette", "rank", "position"), "id")
    publish(scored, f"{out_dir}/scored")
    publish(sil.silhouette_score(samples), f"{out_dir}/mean_silhouette")
    publish(placed, f"{out_dir}/silhouette_plot")
    return scored


def cluster_stability_across_seeds(spark: SparkSession, tables_dir: str,
                                   seeds: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """How stable the main MLlib segmentation is when only the seed or partitioning changes.

    The main run's fit (its own seed) is the baseline. Each variant refits
    with another seed, or with the same seed on rows repartitioned into a
    different number of partitions, and reports its within-cluster sum of
    squares and the adjusted Rand index of its labels against the baseline.
    """
    job = MarketJob(spark, tables_dir, purpose="main")
    run = job.run
    vec = job.prepared.vectors(run.space)
    df = job.prepared.df
    base = mllib_kmeans(df, vec, run.k, run.seed, run.max_iter)
    ref = assign_to_centres(df, vec, base).select("id", F.col("cluster").alias("a"))
    variants = [("seed", s, None) for s in seeds if s != run.seed]
    parts = df.rdd.getNumPartitions()
    variants += [("partitions", run.seed, p) for p in sorted({max(1, parts // 2), parts * 2})]
    rows = []
    for kind, seed, partitions in variants:
        data = df if partitions is None else df.repartition(partitions, "id")
        centres = mllib_kmeans(data, vec, run.k, seed, run.max_iter)
        labels = assign_to_centres(df, vec, centres)
        wcss = labels.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0]
        ari = reports.adjusted_rand_index(
            ref.join(labels.select("id", F.col("cluster").alias("b")), "id")
        ).first()["ari"]
        rows.append((kind, seed, partitions, len(centres), float(wcss or 0.0), ari))
    return spark.createDataFrame(
        rows,
        "variant string, seed bigint, partitions int, centres int, wcss double, ari_vs_baseline double",
    )


def publish_listing_dashboard(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Headline figures of the market: listings, mean price and mean monthly reviews (truncated).

    The page's layers and chart data are published under ``out_dir``, by
    default below the session's output root.
    """
    out_dir = out_dir or f"{output_root(spark)}/dashboard"
    job = MarketJob(spark, tables_dir, purpose="main")
    figures = reports.headline_figures(job.prepared.df)
    publish_dashboard(spark, tables_dir, out_dir, job)
    return figures


def publish_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      job: MarketJob | None = None) -> str:
    """Write everything the dashboard page shows and return the folder.

    Layers of the main segmentation, the elbow curve of the elbow runs, the
    mean silhouettes of the k 4 and k 5 runs and the price-tenure points. All of
    them read the market that ``job`` has prepared.
    """
    from quartier.plans import evaluation

    job = job or MarketJob(spark, tables_dir, purpose="main")
    out_dir = out_dir or output_root(spark)
    publish(reports.headline_figures(job.prepared.df), f"{out_dir}/headline")
    labelled = job.prepared.df.join(job.main_labels.labels.select("id", "cluster"), "id")
    write_layers(labelled, out_dir)
    publish(elbow_curve(spark, tables_dir, job), f"{out_dir}/elbow")
    publish(evaluation.compare_k_silhouette(spark, tables_dir, job), f"{out_dir}/silhouette_by_k")
    publish(reports.price_tenure_points(labelled), f"{out_dir}/price_tenure")
    return out_dir


def write_point_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the cluster, room-type and licence layers and report the rows written per layer."""
    job = MarketJob(spark, tables_dir, purpose="main")
    out_dir = out_dir or output_root(spark)
    labelled = job.prepared.df.join(job.main_labels.labels.select("id", "cluster"), "id")
    written = write_layers(labelled, out_dir)
    return spark.createDataFrame(sorted(written.items()), "layer string, rows bigint")


def segment_projection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every market listing as a point (id, cluster, x, y) on the plane that keeps most of the scaled features' variance.

    Both directions are published by feature name, with the share of the variance that each keeps, under
    ``out_dir``, by default below the session's output root.
    """
    job = MarketJob(spark, tables_dir)
    (x, y), shares = main_directions(job.prepared.df, "scaled_features")
    weights = [(name, s, feature, float(direction[s]), float(share))
               for name, direction, share in zip("xy", (x, y), shares) for s, feature in enumerate(job.run.features)]
    publish(spark.createDataFrame(weights, "direction string, slot int, feature string, weight double, variance_share double"),
            f"{out_dir or output_root(spark)}/projection_directions")
    points = job.prepared.df.select("id", along("scaled_features", x).alias("x"), along("scaled_features", y).alias("y"))
    return points.join(job.main_labels.labels.select("id", "cluster"), "id").select("id", "cluster", "x", "y")
