"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Unlike texts have fingerprints about 32 bits from each other and from any vantage
point, so distances over all 64 bits would tell nothing apart. But of a pair that
differs in at most three bits, one half differs in at most one. There is a tree
for each half: a level measures the Hamming distance to its vantage point, a
fingerprint of the corpus, over bits of its own, and has a branch for each distance.
By the triangle inequality, a half within one bit takes the same branch everywhere, or a
neighbouring one at a single level. So a leaf is a shard of fingerprints, and
those whose distance is one less at one level come to visit: comparing
each shard with itself and its visitors finds every pair.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.components import connected_components
from quartier.llm.tables import broadcast_if_few, stored

RADIUS = 3
HALF = 32
#: A tree gets more levels until a fingerprint meets so many others on average, or each bit has a level.
MEETINGS = 2048
#: Larger shards are compared in blocks of this size, in different tasks.
BLOCK = 8192
#: Shards with at most so many comparisons are looked through together, and tasks take shards in bundles of about so many rows.
SMALL_SHARD, BUNDLE = 4096, 1 << 16
CHUNK = 1 << 20
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingle_hashes(text: bytes, words: int, seed: int) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``words`` words, joined by single spaces, a part of the text at a time."""
    start, kept, first = 0, [], True
    while start < len(text) or first:
        end = _SPACE.search(text, start + CHUNK)
        stop = end.start() if end else len(text)
        found = kept + text[start:stop].translate(_LOWER).split()
        start = stop if end else len(text)
        if first and len(found) < words:
            if start < len(text):
                kept = found
                continue
            if found:
                yield np.array([xxhash.xxh64_intdigest(b" ".join(found), seed)], np.uint64)
            return
        first = False
        joined = b" ".join(found)
        ends = np.cumsum([len(w) + 1 for w in found]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        if len(found) >= words:
            digest = xxhash.xxh64_intdigest
            spans = zip(starts[: len(found) - words + 1].tolist(), ends[words - 1 :].tolist())
            yield np.array([digest(joined[a:b], seed) for a, b in spans], np.uint64)
        kept = found[len(found) - words + 1 :] if words > 1 else []


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """64 bits, each 1 if it is set in more than half of the text's shingle hashes; 0 without words."""
    count, ones = 0, np.zeros(64, np.int64)
    for hashes in _shingle_hashes((text or "").encode(), words, seed):
        count += len(hashes)
        for k in range(0, len(hashes), 4096):
            bits = np.unpackbits(hashes[k : k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def _with_fingerprints(words: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words, seed) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])
    return run


def _distances(vantage: list[int], half: int, levels: int) -> Column:
    """The distance to each level's vantage point, over that level's share of the bits of one half."""
    width = HALF // levels
    masks = [((1 << width) - 1) << (half * HALF + n * width) for n in range(levels)]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x).cast("long")
    return F.array(*[F.bit_count(F.col("bits").bitwiseXOR(F.lit(v)).bitwiseAND(signed(m))) for v, m in zip(vantage, masks)])


def _homes(prints: DataFrame, vantage: list[int], levels: int) -> DataFrame:
    """(bits, half, at): the branches that lead to the leaf of each fingerprint, in both trees."""
    places = F.array(*[F.struct(F.lit(h).alias("half"), _distances(vantage, h, levels).alias("at")) for h in (0, 1)])
    return prints.select("bits", F.explode(places).alias("p")).select("bits", "p.*")


def _spanning(bits: np.ndarray, members: int, others: int) -> list[tuple[int, int]]:
    """Links that connect what is connected by close pairs of the first ``members`` and the rest from ``others`` on."""
    root, found = np.arange(len(bits)), []
    for start in range(0, members, 256):
        near = np.bitwise_count(bits[start : min(start + 256, members), None] ^ bits[others:]) <= RADIUS
        for i in start + np.flatnonzero(near.sum(axis=1) > 0):
            linked = others + np.flatnonzero(near[i - start])
            while len(linked := linked[root[linked] != root[i]]):
                found.append((bits[i], bits[linked[0]]))
                root[root == root[linked[0]]] = root[i]
    return found


def _in_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """Connecting links of each shard in ``rows``; the many small ones are first looked through together for close pairs."""
    rank = np.array([1, 0, 2])[rows["role"]]  # members alone, members that are also compared with, visitors
    order = np.lexsort((rank, rows["task"]))
    task, rank, bits = rows["task"].to_numpy()[order], rank[order], rows["bits"].to_numpy().view(np.uint64)[order]
    start = np.flatnonzero(np.diff(task, prepend=task[0] - 1))
    end, shard = np.append(start[1:], len(task)), np.repeat(np.arange(len(start)), np.diff(np.append(start, len(task))))
    members, others = np.add.reduceat(rank < 2, start, dtype=np.int64), np.add.reduceat(rank > 0, start, dtype=np.int64)
    look = members * others > SMALL_SHARD
    one = np.flatnonzero((rank < 2) & ~look[shard])
    times = others[shard[one]]
    each = np.repeat(one, times)
    against = np.arange(len(each)) + np.repeat((end - others)[shard[one]] - np.cumsum(times) + times, times)
    near = (np.bitwise_count(bits[each] ^ bits[against]) <= RADIUS) & (bits[each] != bits[against])
    look[shard[each[near]]] = True
    found = [p for n in np.flatnonzero(look) for p in _spanning(bits[start[n] : end[n]], members[n], end[n] - start[n] - others[n])]
    pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints (``bits``) that chains of steps of at most three bits connect.

    Shards hand on only as many links as it takes to connect their members, never all pairs.
    """
    count = prints.count()
    vantage = [r[0] for r in prints.orderBy(F.xxhash64("bits"), "bits").limit(HALF).collect()]
    vantage = ((vantage or [0]) * HALF)[:HALF]
    for levels in (4, 8, 16, 32):
        homes = _homes(prints, vantage, levels)
        sizes = homes.groupBy("half", "at").agg(F.count("*").alias("held"))
        meetings = sizes.agg(F.sum(F.pow("held", F.lit(2)))).first()[0] or 0
        if meetings * (levels + 1) <= MEETINGS * count:
            break
    next_door = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda n: F.transform("at", lambda d, k: d + (k == n).cast("int")))
    rows = homes.select("bits", "half", F.posexplode(F.concat(F.array("at"), next_door)).alias("step", "at"))
    rows = rows.select("bits", F.xxhash64("half", "at").alias("shard"), (F.col("step") == 0).alias("home"))
    held = stored(rows.groupBy("shard").agg(F.count_if("home").alias("members"), F.count("*").alias("all")).where("members > 0 and all > 1"), "shards")
    crowded = broadcast_if_few(held.where(F.col("all") > BLOCK))
    # A crowded shard is a table of blocks: its members, a block a row, against all that are there, a block a column.
    block = lambda seed, n: F.pmod(F.xxhash64("bits", F.lit(seed)), n)
    down, across = F.ceil(F.col("members") / BLOCK), F.ceil(F.col("all") / BLOCK)
    each = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    place = lambda i, j, role: F.struct(i.alias("i"), j.alias("j"), F.lit(role).alias("role"))
    as_member = F.when(F.col("home"), F.transform(each(across), lambda j: place(block(1, down), j, 1))).otherwise(F.array())
    in_blocks = F.concat(as_member, F.transform(each(down), lambda i: place(i, block(2, across), 2)))
    zero = F.lit(0).cast("long")
    split = rows.join(crowded, "shard").select("shard", "bits", F.explode(in_blocks).alias("p")).select("shard", "bits", "p.*")
    whole = rows.join(crowded, "shard", "left_anti").select("shard", "bits", zero.alias("i"), zero.alias("j"), F.when(F.col("home"), 0).otherwise(2).alias("role"))
    tasks = whole.union(split).select(F.xxhash64("shard", "i", "j").alias("task"), "bits", "role")
    bundles = math.ceil(2 * (levels + 1) * count / BUNDLE) or 1
    return tasks.groupBy(F.pmod("task", F.lit(bundles))).applyInPandas(_in_shards, "a long, b long").where("a <> b")


def simhash_groups(docs: DataFrame, words: int = 3, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's fingerprint and the group that it belongs to.

    A fingerprint is made of the hashes of all runs of ``words`` words, with A-Z in
    lower case, repeats included. Documents are linked if their fingerprints differ in at most
    three of 64 bits; ``component_id`` is the smallest id that links reach, the document's own included.

    A text with fewer words is one run. Null and empty texts have the
    fingerprint zero and are linked like any other. Rows that repeat or lack an id are each returned; a group without any
    id is named null. Other columns are ignored.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()
    described = stored(own.mapInArrow(_with_fingerprints(words, seed), f"doc_id {kind}, bits long"), "fingerprints")
    prints = stored(described.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count("*").alias("held")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(prints.select("bits"))).withColumnRenamed("node", "bits")
    named = prints.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("held").alias("together")).where("together > 1")
    groups = broadcast_if_few(stored(named.join(least, "component").select("bits", "component_id", F.lit(True).alias("shared")), "groups"))
    return described.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("shared"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
