"""Credentials in documents, with their parts linked by place.

Assignments such as ``token = "..."``, access identifiers and long hexadecimal runs
are reported wherever they stand. Weaker parts, which alone mean little, are
reported only with their complement in the same scope: a key-like string near
an access identifier, and an endpoint near an identifier and a secret.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.tables import row_key, stored

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group whose length counts, least length. Earlier kinds come first at equal starts.
STRONG = (("assign", ASSIGN, 1, 8), ("access", r"AKIA[A-Z0-9]{12,}", 0, 16), ("hex", r"[0-9a-f]{32,}", 0, 32))
#: A whole run in plain or URL-safe base64 with its padding; a name that ``=`` sets to a value is none.
KEY = (
    r"""(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{32,}+"""
    r"""(?!=++["']?[A-Za-z0-9+/_-])=*+""")
WEAK = (
    ("key", KEY, 0, 32),
    ("endpoint", r"""https?://[^\x00-\x20"'<>]{4,}""", 0, 12),
)
SCOPE = 400
MASK = "[secret]"


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one kind: their length, that of the text before each, and whether they are long enough."""
    matches, before = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    zipped = F.transform(matches, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(before[i]).alias("gap"), F.length(m).alias("long"), (F.length(counted[i]) >= least).alias("holds")))
    return F.when(text.rlike(pattern), zipped).otherwise(F.array().cast("array<struct<kind:string,i:int,gap:int,long:int,holds:boolean>>"))


def secret_spans(docs: DataFrame, scope: int = SCOPE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, kind, start, end, strong): each credential or part of one, in code points, end exclusive.

    ``key`` names the row (see ``row_key``); rows that repeat share their spans.
    Nulls and empty texts have none.
    """
    text = F.col(text_column)
    kinds = (*STRONG, *WEAK)
    any_strong = "|".join(f"(?:{pattern})" for _, pattern, _, _ in STRONG)
    # Weak parts count only beside a strong one, so texts without one are left at the first look.
    held = docs.where(text.rlike(any_strong)).select(row_key(id_column, text_column).alias("key"), F.concat(*(_found(text, *k) for k in kinds)).alias("found"))
    found = stored(held.dropDuplicates(["key"]).select("key", F.inline("found")), "matches")
    order = Window.partitionBy("key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(
        found.withColumn("end", F.sum(F.col("gap") + F.col("long")).over(order)).where("holds")
        .select("key", "kind", (F.col("end") - F.col("long")).alias("start"), "end", F.col("kind").isin([k[0] for k in STRONG]).alias("strong")), "spans")
    strong, weak = placed.where("strong"), placed.where("not strong")
    keys = _close(_outside(weak.where("kind = 'key'"), strong), strong.where("kind = 'access'"), scope)
    secrets = strong.where("kind <> 'access'").union(keys)
    # An endpoint may hold its own secret, as in a query string.
    endpoints = _close(_close(weak.where("kind = 'endpoint'"), strong.where("kind = 'access'"), scope), secrets, scope)
    return strong.union(keys).union(endpoints)


def _outside(weak: DataFrame, strong: DataFrame) -> DataFrame:
    """Weak spans that no strong span overlaps."""
    order = Window.partitionBy("key").orderBy("start", "end")
    both = weak.union(strong)
    ahead, behind = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    return (
        both.withColumn("reached", F.max(F.when(F.col("strong"), F.col("end"))).over(ahead))
        .withColumn("next", F.min(F.when(F.col("strong"), F.col("start"))).over(behind))
        .where("not strong and coalesce(reached, 0) <= start and coalesce(next, end) >= end").drop("reached", "next")
    )


def _close(spans: DataFrame, parts: DataFrame, scope: int) -> DataFrame:
    """Spans that start within ``scope`` of a part in the same text.

    An interval join over bins as wide as the scope: of each bin only the first
    and last part count, so no pairs are formed.
    """
    bins = parts.groupBy("key", F.floor(F.col("start") / scope).alias("bin")).agg(F.min("start").alias("low"), F.max("start").alias("high"))
    reach = bins.select("key", F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)).alias("bin"), "low", "high")
    s = spans.withColumn("bin", F.floor(F.col("start") / scope))
    near = (F.abs(s["start"] - reach["low"]) <= scope) | (F.abs(s["start"] - reach["high"]) <= scope) | s["start"].between(reach["low"], reach["high"])
    return s.join(reach, (s["key"] == reach["key"]) & (s["bin"] == reach["bin"]) & near, "left_semi").drop("bin")


def secrets_by_document(docs: DataFrame, scope: int = SCOPE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: doc_id, key and its spans by start, array of (start, rank of kind, kind, end, strong).

    Documents without secrets, with a null text or without words have an empty
    array. Rows that repeat, or lack an id, are each returned. Other columns are ignored.
    """
    rank = F.array_position(F.array(*(F.lit(k[0]) for k in (*STRONG, *WEAK))), F.col("kind"))
    by_key = secret_spans(docs, scope, id_column, text_column).groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "kind", "end", "strong"))).alias("spans"))
    own = docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"))
    none = F.array().cast(by_key.schema["spans"].dataType)
    return own.join(by_key, "key", "left").withColumn("spans", F.coalesce("spans", none))


def masked(text: Column, spans: Column) -> Column:
    """The text with each secret replaced by a mark; spans that overlap share one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done, s):
        apart = s["start"] >= done["at"]
        between = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.struct(
            F.when(apart, F.concat(done["out"], between, F.lit(MASK))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda d: F.concat(d["out"], F.substring(text, (d["at"] + 1).cast("int"), F.length(text))))
