"""The corpus operators applied to the tables of a folder, one function a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.llm.centroid_clusters import centroid_clusters
from quartier.llm.decontamination import contaminated_documents
from quartier.llm.mixing import mix_sources
from quartier.llm.near_duplicates import near_duplicate_groups
from quartier.llm.secret_scan import secrets_by_document
from quartier.llm.simhash import simhash_groups
from quartier.llm.suffix_dedup import repeated_bytes
from quartier.llm.tables import stored
from quartier.llm.token_alignment import align_tokens, link_agreement
from quartier.llm.top_k import nearest_by_product
from quartier.llm.toxicity import fit_toxicity, toxicity_scores
from quartier.llm.url_filter import judge_urls, page_links
from quartier.llm.warc_bundles import read_bundles, with_revisits, write_bundles
from quartier.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, on pairs of words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2, count_links=False).drop("key", "keeper")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 13-word passages of the benchmark."""
    found = contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    found = secrets_by_document(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strong = F.filter("spans", lambda s: s["strong"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes of each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "epochs")


#: Host, path and action of the production filter.
URL_RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the filter allows each page, its aliases considered."""
    pages = read_table(spark, tables_dir, "pages")
    judged = judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, action string"), page_links(pages))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    without = pages.where("url is null").select("page_id", F.lit("").alias("host"), F.lit("").alias("path"), F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    return pages.select("page_id", "url").join(judged, "url").select(columns).union(without)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC bundles and read back."""
    bundles = stored(write_bundles(with_revisits(read_table(spark, tables_dir, "pages"))), "warc")
    return read_bundles(bundles).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of largest inner product for every 50th vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)


TOXIC = 0.7


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document; a third of the labels is held out of the fit, to judge it by."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier in the corpus."""
    return repeated_bytes(read_table(spark, tables_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight clusters of the embeddings, with how tightly each of them and all together hold."""
    found = stored(centroid_clusters(read_table(spark, tables_dir, "embeddings")), "clusters")
    each = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"), F.first("centroid").alias("centroid"))
    about = each.crossJoin(F.broadcast(each.agg(F.sum("cluster_inertia").alias("inertia")))).select(
        "cluster", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how far that agrees with the whole corpus."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents")).withColumn(
        "groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
    kept = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    total = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return kept.join(link_agreement(kept, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best"), total("count_sum"), "groups_sha256")


def simhash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
