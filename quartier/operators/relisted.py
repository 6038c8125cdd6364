"""Properties that are advertised under several ids: adverts close together that say nearly the same.

Two descriptions can only share most of their words if they share one of the first few in
any fixed order, so candidates meet on such a word and a grid cell, never on a cell alone.
Of the shorter one, about half as many are enough. Rare words come first in that order. Each advert carries a sketch of its words along, which
rules out nearly all pairs where they meet: only the others are stored and compared in full.
The adverts of a small cell are first compared with one of them. What that joins is
known to belong together, and the full comparison leaves it out: many units of one building
under nearly one text don't turn into all their pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.operators.components import connected_components
from quartier.operators.nearby import EARTH_RADIUS, bad_coordinates
from quartier.session import materialize

#: So many of the most frequent words are put last, in order of their frequency.
COMMON_WORDS = 200
#: The 64-bit numbers that make up the sketch of an advert's words.
SKETCH = ["s0", "s1", "s2"]


def distinct_words(text: str) -> Column:
    """The distinct runs of letters and digits in lower case, long words first, as these are rarer."""
    runs = F.regexp_extract_all(F.col(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    words = F.array_distinct(F.transform(runs, F.lower))
    return F.transform(F.array_sort(F.transform(words, lambda w: F.struct(-F.length(w), w.alias("word")))), lambda s: s["word"])


def _rare_first(adverts: DataFrame) -> Column:
    """The words of an advert in one order for all adverts, in which the common ones come last."""
    counts = adverts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    common = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()]
    listed = F.array(*[F.lit(word) for word in reversed(common)]).cast("array<string>")
    return F.concat(F.array_except("words", listed), F.array_intersect(listed, "words"))


def _telling(words: Column, n: Column, common: float) -> Column:
    """The first of an advert's ``n`` words, so many that an advert with ``common`` of all ``n`` has one of them."""
    return F.slice(words, 1, n - F.ceil(n * F.lit(common) - 1e-9).cast("int") + 1)


def _sketch() -> list[Column]:
    """Every word turns a bit over, some the same one: sketches differ in no more bits than their adverts do in words."""
    bits = "aggregate(words, 0L, (s, w) -> s ^ if(pmod(xxhash64(w), {}) = {}, shiftleft(1L, pmod(hash(w), 64)), 0L))"
    return [F.expr(bits.format(len(SKETCH), i)).alias(name) for i, name in enumerate(SKETCH)]


def _may_match(a: Column, b: Column, share: float) -> Column:
    """Whether two adverts (``n`` words and their sketch) can have the ``share`` of their distinct words in common."""
    differ = sum(F.bit_count(a[name].bitwiseXOR(b[name])) for name in SKETCH)
    return differ <= (a["n"] + b["n"]) * F.lit((1 - share) / (1 + share)) + 1e-9


def metres_between(a: str, b: str) -> Column:
    """Great-circle distance of two columns that hold ``latitude`` and ``longitude`` in degrees."""
    lat, lats = F.radians(F.col(a)["latitude"]), F.radians(F.col(b)["latitude"])
    turn = F.radians(F.col(a)["longitude"] - F.col(b)["longitude"])
    h = F.pow(F.sin((lat - lats) / 2), 2) + F.cos(lat) * F.cos(lats) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(side: float, shift: float = 0.0) -> list[Column]:
    """The cell of a grid through the unit sphere that a position falls into."""
    phi, theta = F.radians(F.col("place")["latitude"]), F.radians(F.col("place")["longitude"])
    return [F.floor((x + shift) / side) for x in (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))]


def relisted_properties(rows: DataFrame, radius: float = 150.0, share: float = 0.8) -> DataFrame:
    """(id, property_id, listings): which listings (id, latitude, longitude, description) are one property.

    Two listings match within ``radius`` metres if the words that both descriptions hold are at least
    ``share`` of the distinct words in the two together. Matches chain. A property is named by its lowest
    id, and ``listings`` counts its ids. A listing with bad coordinates or without words matches none.
    """
    place = F.struct(*[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")])
    text = F.array_join(distinct_words("description"), " ")
    told = materialize(rows.where(~bad_coordinates()).select("id", place.alias("place"), text.alias("text")).where("text <> ''"))
    # Equal adverts at one position are one node, however many there are.
    adverts = materialize(told.groupBy("place", "text").agg(F.min("id").alias("node")))
    split = adverts.withColumn("words", F.split("text", " "))
    n = F.size("words")
    telling = F.transform(_telling(_rare_first(split), n, share), lambda w: F.xxhash64(w))
    marked = materialize(split.select("node", "place", n.alias("n"), *_sketch(), telling.alias("telling")))

    def alike(pairs: DataFrame) -> DataFrame:
        # Stored first, so that Spark knows how many there are: of a few pairs, only their own texts are shuffled.
        pairs = materialize(pairs.distinct())
        texts = adverts.join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
        of = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"{side}_text"))
        a_words, b_words = F.split("a_text", " "), F.split("b_text", " ")
        both = F.size(F.array_intersect(a_words, b_words))
        either = F.size(a_words) + F.size(b_words) - both
        return pairs.join(of("a"), "a").join(of("b"), "b").where(both / either >= share).select("a", "b")

    reach = 2 * math.sin(radius / (2 * EARTH_RADIUS))
    # Adverts that match share at least that part of the shorter one's words, so fewer of its words are enough.
    fewer = _telling(F.col("telling"), F.col("n"), 2 * share / (1 + share))
    x, y = F.col("x"), F.col("y")
    # No two adverts of such a cell are further apart than the radius.
    small = _cube(0.999 * reach / math.sqrt(3))
    close = marked.withColumn("word", F.explode(fewer)).select(F.xxhash64("word", *small).alias("at"), F.struct("node", "n", *SKETCH).alias("x"))
    met = close.join(close.groupBy("at").agg(F.min("x").alias("y")), "at").where((x["node"] != y["node"]) & _may_match(x, y, share))
    links = materialize(alike(met.select(x["node"].alias("a"), y["node"].alias("b"))))
    known = connected_components(links)

    grouped = materialize(marked.join(known, "node", "left").withColumn("component", F.coalesce("component", "node")))
    side = 4 * reach
    advert = F.struct("node", "component", "n", *SKETCH, "place.*")
    own = grouped.withColumn("word", F.explode("telling")).select(F.xxhash64("word", *_cube(side)).alias("at"), advert.alias("x"))
    touched = grouped
    for name, low, high in zip("ijk", _cube(side, -1.01 * reach), _cube(side, 1.01 * reach)):
        touched = touched.withColumn(name, F.explode(F.sequence(low, high)))
    touched = touched.withColumn("word", F.explode(fewer)).select(F.xxhash64("word", "i", "j", "k").alias("at"), advert.alias("y"))
    longer = (x["n"] > y["n"]) | ((x["n"] == y["n"]) & (x["node"] < y["node"]))
    met = own.join(touched, "at").where(
        longer & (x["component"] != y["component"]) & _may_match(x, y, share) & (metres_between("x", "y") <= radius))
    joined = connected_components(links.union(alike(met.select(x["node"].alias("a"), y["node"].alias("b")))))

    # Digests stand for the texts here, which are many times as long.
    digest = F.unhex(F.md5("text")).alias("digest")
    named = adverts.select("node", "place", digest).join(joined, "node", "left").select("place", "digest", F.coalesce("component", "node").alias("property_id"))
    found = rows.select("id").join(told.select("id", "place", digest).join(named, ["place", "digest"]).select("id", "property_id"), "id", "left")
    found = materialize(found.withColumn("property_id", F.coalesce("property_id", "id")))
    return found.join(found.groupBy("property_id").agg(F.count(F.lit(1)).alias("listings")), "property_id").select("id", "property_id", "listings")
