"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words. Budgets of more than the source's size take
complete epochs first; the fraction that remains goes to documents in the order of
exponential keys, scaled by a quality weight, up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.tables import row_key, stored, with_running_total

WORD = r"[^\x20\x09-\x0D]+"
MARKS = r"[0-9!-/:-@\[-`{-~]+"


def letter_share(text: Column) -> Column:
    """A simple quality weight: the share of the text that is no ASCII digit or punctuation, 0.05 at least."""
    return F.greatest(F.lit(0.05), F.coalesce(F.length(F.regexp_replace(text, MARKS, "")) / F.greatest(F.length(text), F.lit(1)), F.lit(0.05)))


def targets_by_source(sizes: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """(source, source_size, source_rank, target) for (source, source_size).

    Sources in the order of their names, null last, take the weights in turn and
    share the sum of all sizes. A target stops at ``most_epochs`` times its
    source's size; what is over goes to the others by weight.
    """
    named = sizes.select("source", "source_size", F.lit(0).alias("all"), F.lit(1).alias("one"), F.col("source").isNull().alias("nameless"))
    ranked = stored(
        with_running_total(named, "all", ["nameless", "source"], "one")
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int")).cast("double"))
        .select("source", "source_size", F.col("before").alias("source_rank"), "weight", (F.col("source_size") * most_epochs).alias("most")),
        "sources")
    words = ranked.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        capped = F.col("weight") * rate >= F.col("most")
        row = ranked.agg(F.count_if(capped), F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, rate = row[0], (words - (row[1] or 0)) / row[2]
    return ranked.select("source", "source_size", "source_rank", F.least("most", F.col("weight") * rate).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_epochs: float = 3, seed: int = 0,
    quality: Column | None = None, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """One row a document: doc_id, source, key, size, source_size, target, epochs, taken.

    ``taken`` counts the words that the mix takes of the document, repeats
    included: ``epochs`` times all of it, and then, if its turn comes within the
    rest of the source's budget, once more, up to the budget. A null or empty text has size 0 and
    nothing to take. A null source is a source. Rows that repeat each take part.
    The same input and seed give the same mix. Other columns are ignored.
    """
    text = F.col(text_column)
    sized = stored(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), row_key(id_column, text_column).alias("key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (letter_share(text) if quality is None else quality).cast("double").alias("quality")), "sizes")
    sources = stored(targets_by_source(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs), "targets")
    uniform = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"]).withColumn("draw", -F.log(uniform) / F.greatest("quality", F.lit(1e-9)))
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) + 1e-9)
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size"))
    return (
        with_running_total(drawn, "source_rank", ["draw", "key"], "size").withColumn("epochs", epochs)
        .withColumn("taken", (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))).cast("long"))
        .select("doc_id", "source", "key", "size", "source_size", "target", "epochs", "taken")
    )
