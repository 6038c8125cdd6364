"""A training corpus from raw documents: toxic texts, near copies and benchmark passages out, secrets masked, sources mixed.

Each stage takes the documents that the stage before it wrote and returns those
that go on, with the columns of ``documents``; the last adds what the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartier.llm.decontamination import contaminated_documents
from quartier.llm.jobs import TOXIC
from quartier.llm.mixing import mix_sources
from quartier.llm.near_duplicates import near_duplicate_groups
from quartier.llm.secret_scan import masked, secrets_by_document
from quartier.llm.tables import broadcast_if_few, row_key, stored
from quartier.llm.toxicity import fit_toxicity, toxicity_scores
from quartier.sources.tables import read_table

#: Names the row while a stage joins; not a name that documents use.
ROW = "row key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, row_key("doc_id", "text"))


def _keys(rows: DataFrame) -> DataFrame:
    """Distinct row keys as a stored table, broadcast if there are few."""
    return broadcast_if_few(stored(rows.select(F.col("key").alias(ROW)).distinct(), "keys"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted to the labelled ones, finds toxic go."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    toxic = toxicity_scores(docs, model).where(F.col("score") >= TOXIC)
    return _keyed(docs).join(_keys(toxic), ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays; of rows that repeat, one."""
    groups = stored(near_duplicate_groups(docs, count_links=False), "groups")
    rest = _keyed(docs).join(_keys(groups.where("key <> keeper")), ROW, "left_anti")
    again = _keys(groups.where("key = keeper and n_shingles > 0").groupBy("key").count().where("count > 1"))
    return rest.join(again, ROW, "left_anti").union(rest.join(again, ROW, "left_semi").dropDuplicates([ROW])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat benchmark passages in a twentieth of their words or more go."""
    found = contaminated_documents(docs, read_table(spark, tables_dir, "benchmark"))
    return _keyed(docs).join(_keys(found.where("contaminated")), ROW, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Credentials in the texts give way to a mark, and ``n_chars`` follows."""
    found = stored(secrets_by_document(docs).where("size(spans) > 0").select(F.col("key").alias(ROW), "spans").dropDuplicates([ROW]), "secrets")
    keys = broadcast_if_few(found.select(ROW))
    with_secrets = _keyed(docs).join(keys, ROW, "left_semi").join(found, ROW).withColumn("text", masked(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        with_secrets = with_secrets.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _keyed(docs).join(keys, ROW, "left_anti").select(docs.columns).union(with_secrets.select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``taken``: how many of their words, repeats included."""
    taken = mix_sources(docs).where("taken > 0").groupBy(F.col("key").alias(ROW)).agg(F.sort_array(F.collect_list("taken"), asc=False).alias("each"))
    nth = F.row_number().over(Window.partitionBy(ROW).orderBy(ROW))
    return (
        _keyed(docs).join(taken, ROW).withColumn("taken", F.get("each", nth - 1)).where("taken is not null")
        .select(*docs.columns, "taken")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each writes its result, which the next one reads."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
