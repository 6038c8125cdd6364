"""Benchmark passages in training documents, found through a positional inverted index.

For each window of a benchmark item the rarest terms are chosen by how often they
occur in the corpus. Only the postings (document, position) of those terms are
stored. Lists are shifted by the term's place in the item, so that a passage that
occurs has the same shift in each of them; where the lists of a window's rarest
terms intersect, the item is laid beside the document and compared word by word.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.tables import row_key, stored

#: Lists what a word holds; Java matches the negated class more slowly.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RAREST = 3


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; none for a null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row a document: what of it repeats benchmark passages.

    A passage is ``window`` consecutive words of an item (item_id, text), or a
    whole shorter item. Columns: doc_id, key (see ``row_key``), n_words, n_hit (words inside any
    passage), n_items and item_ids (items with passages here, ids as sorted
    strings), n_near (items whose rarest terms lie close together here, in any
    order), contaminated (hit words are at least ``share`` of all).

    A null or wordless text has no words and no hits. Documents without an id
    and repeated rows are judged like any other. Items without an id count in
    n_hit only; rows that repeat an item's id add to the same item. Other
    columns are ignored.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).withColumn("key", row_key("doc_id", "text"))
    items = stored(
        benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0").distinct()
        .withColumn("item", F.xxhash64("item_id", "words")), "items")
    terms = stored(_rarest_terms(own, items, window), "rare-terms")
    postings = stored(
        own.select("key", F.posexplode(words_of(F.col("text"))).alias("pos", "word"))
        .join(_small(terms.select("word").distinct()), "word").distinct(), "postings")
    hits = stored(
        postings.join(terms.select("item", "at", "word").distinct(), "word")
        .select("key", "item", "at", "pos", (F.col("pos") - F.col("at")).alias("shift")), "hits")

    # A window's terms must all be met at one shift.
    met = hits.groupBy("key", "item", "shift").agg(F.collect_set("at").alias("met"))
    wanted = terms.groupBy("item", "start").agg(F.collect_set("at").alias("ats")).select("item", "ats").distinct()
    aligned = met.join(wanted, "item").where(F.size(F.array_except("ats", "met")) == 0).select("key", "item", "shift").distinct()
    passages = stored(_passages(own, items, aligned, window), "passages")

    hit = passages.select("key", F.explode(F.sequence("first", "last")).alias("pos")).distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    named = passages.join(items.select("item", "item_id"), "item").groupBy("key").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    near = _near(hits, terms, window).groupBy("key").agg(F.count("*").alias("n_near"))
    return (
        own.select("doc_id", "key", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(hit, "key", "left").join(named, "key", "left").join(near, "key", "left")
        .select(
            "doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"))
        .withColumn("n_items", F.size("item_ids").cast("long"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(10,6)")))
    )


def _small(words: DataFrame, most: int = 200_000) -> DataFrame:
    """Distinct words, broadcast if there are few; a benchmark of any size falls back to a shuffle."""
    kept = stored(words, "terms")
    return F.broadcast(kept) if kept.limit(most + 1).count() <= most else kept


def _rarest_terms(own: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(item, start, at, word): for each window of an item, its rarest terms in the corpus."""
    placed = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    seen = (
        own.select(F.explode(words_of(F.col("text"))).alias("word"))
        .join(_small(placed.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("seen"))
    )
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    return (
        placed.join(seen, "word", "left")
        .withColumn("rarest", F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "at", "word")).over(ahead)), 1, RAREST))
        .where(f"at <= greatest(0, n - {window}) and rarest[0].seen > 0")
        .select("item", F.col("at").alias("start"), F.inline("rarest")).select("item", "start", "at", "word")
    )


def _passages(own: DataFrame, items: DataFrame, aligned: DataFrame, window: int) -> DataFrame:
    """(key, item, first, last): runs of equal words, long enough for a window, by position in the document."""
    beside = aligned.join(items.select("item", F.size("words").alias("n")), "item").groupBy("key").agg(
        F.collect_list(F.struct("item", "shift", "n")).alias("beside"))
    # Only the words beside an item leave the document's row.
    cut = F.transform("beside", lambda b: F.struct(
        b["item"].alias("item"), F.greatest(b["shift"], F.lit(0)).alias("from"), b["shift"].alias("shift"),
        F.slice("doc_words", F.greatest(b["shift"], F.lit(0)) + 1, b["n"] + F.least(b["shift"], F.lit(0))).alias("here")))
    laid = (
        own.select("key", "text").join(beside, "key").dropDuplicates(["key"])
        .select("key", "beside", words_of(F.col("text")).alias("doc_words")).select("key", F.inline(cut))
    )
    equal = (
        laid.select("key", "item", "shift", "from", F.posexplode("here").alias("i", "word"))
        .withColumn("pos", F.col("from") + F.col("i"))
        .join(items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("at", "item_word")), "item")
        .where("at = pos - shift and word = item_word")
    )
    order = Window.partitionBy("key", "item", "shift").orderBy("pos")
    return (
        equal.withColumn("run", F.col("pos") - F.row_number().over(order))
        .groupBy("key", "item", "shift", "run").agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.first("n").alias("n"))
        .where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(window), F.col("n"))).select("key", "item", "first", "last")
    )


def _near(hits: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """(key, item) where all rarest terms of a window lie within two windows' length, in any order."""
    ahead = Window.partitionBy("key", "item").orderBy("pos").rangeBetween(0, 2 * window - 1)
    met = hits.select("key", "item", F.sort_array(F.collect_set("at").over(ahead)).alias("met")).distinct()
    wanted = terms.groupBy("item", "start").agg(F.collect_set("at").alias("ats")).select("item", "ats").distinct()
    return met.join(wanted, "item").where(F.size(F.array_except("ats", "met")) == 0).select("key", "item").distinct()
