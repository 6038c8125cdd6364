"""Byte-exact removal of strings that occur earlier in the corpus, by sorting suffixes.

Sorting every suffix of a large corpus would move many times its size. Two equal
strings of 100 bytes, however, share their minimizer: the 32 bytes in them with the
smallest hash. So only suffixes at minimizers are compared, and only where the same 32
bytes occur more than once. They are sorted from the minimizer onwards and, reversed,
backwards from it, deep-shallow: a multikey quicksort takes eight bytes
at a time to a shallow depth, and blind tries order what is still tied. The
common prefixes on both sides then tell for each string around a minimizer whether
an earlier one equals it.

A minimizer of a very common passage has too many rows for one task. They are sorted in
slices; what no slice settles is divided by further bytes around the minimizer and
sorted again, until each string has met all its equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.tables import broadcast_if_few, row_key, stored
from quartier.llm.words import mix, slices

LENGTH, GRAM = 100, 32
SHIFTS = LENGTH - GRAM + 1
SHALLOW = 24
GROUP_ROWS = 20_000
#: A gram that holds more than one row in so many is joined by broadcast; there are fewer such grams than this.
COMMON = 10_000


def minimizers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of each minimizer, and the least and greatest distance from a string's start to it."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    n = len(data) - GRAM + 1
    gram = np.zeros(n, np.uint64)
    for k in range(0, GRAM, 8):
        gram = mix(gram ^ eight[k : k + n])
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < SHIFTS:
        step = min(width, SHIFTS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = np.zeros(len(data) + 1, np.int64)
    np.add.at(whole, bounds[:-1], 1)
    np.add.at(whole, bounds[:-1] + np.maximum(0, np.diff(bounds) - LENGTH + 1), -1)
    starts = np.flatnonzero(np.cumsum(whole)[: len(least)] > 0)
    if not len(starts):
        return none, none, none, none
    at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(new[1:], len(at)) - 1
    return gram[at[new]].view(np.int64), at[new], at[new] - starts[last], at[new] - starts[new]


def _find_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for first, data, bounds in slices(batch.column("text")):
            gram, at, low, high = minimizers(data, bounds)
            text = np.searchsorted(bounds, at, "right") - 1
            place = (at - bounds[text]) << 16 | low << 8 | high
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(keys[first + text]), pa.array(place)], ["gram", "key", "place"])


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each minimizer that its strings can reach."""
    reach = np.arange(1 - SHIFTS, LENGTH)
    names = ["doc_id", "key", "gram", "n", "place", "context"]
    for batch in batches:
        for i in range(len(batch)):
            data = np.frombuffer(batch.column("text")[i].as_py().encode(), np.uint8)
            found = batch.column("found")[i].values
            gram, n, place = (found.field(k).to_numpy() for k in ("gram", "n", "place"))
            for k in range(0, len(gram), 20_000):
                part = slice(k, k + 20_000)
                around = data[np.clip((place[part] >> 16)[:, None] + reach, 0, len(data) - 1)]
                size = len(around)
                context = pa.Array.from_buffers(pa.binary(len(reach)), size, [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())
                own = [pa.array([batch.column(c)[i].as_py()] * size, batch.schema.field(c).type) for c in ("doc_id", "key")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(gram[part]), pa.array(n[part]), pa.array(place[part]), context], names)


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings of one length share."""
    return len(a) - (((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8)


def blind_trie_order(strings: list[bytes]) -> list[tuple[int, int]]:
    """(index, common prefix with the string before) of distinct strings of one length, in order.

    Inner nodes hold only a depth and the byte there: a string goes down blindly,
    is compared once with the leaf it reaches, and branches off where they differ.
    """
    root: int | list = 0
    for i in range(1, len(strings)):
        s, node = strings[i], root
        while isinstance(node, list):
            node = node[1].get(s[node[0]]) if s[node[0]] in node[1] else next(iter(node[1].values()))
        leaf = strings[node]
        depth = common_prefix(s, leaf)
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][s[node[0]]]
        if isinstance(node, list) and node[0] == depth:
            node[1][s[depth]] = i
            continue
        branch = [depth, {leaf[depth]: node, s[depth]: i}]
        if above is None:
            root = branch
        else:
            above[1][s[above[0]]] = branch
    out, todo = [], [(root, 0)]
    while todo:
        node, shared = todo.pop()
        if isinstance(node, list):
            children = sorted(node[1].items())
            todo += [(child, node[0] if k else shared) for k, (_, child) in reversed(list(enumerate(children)))]
        else:
            out.append((node, shared))
    return out


def sort_strings(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long strings (a matrix of bytes), and each one's common prefix with the one before."""
    n, width = rows.shape
    padded = np.zeros((n, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = rows
    words = padded.view(">u8").astype(np.uint64)
    order, shared = np.arange(n), np.full(n, width)
    tied = np.ones(n, bool)
    tied[:1] = False
    shared[:1] = 0
    for k in range(min(SHALLOW // 8, words.shape[1])):
        open_ = tied | np.append(tied[1:], False)
        some = order[open_]
        order[open_] = some[np.lexsort((words[some, k], np.cumsum(~tied)[open_]))]
        at = np.flatnonzero(tied)
        differ = words[order[at], k] ^ words[order[at - 1], k]
        at, differ = at[differ > 0], differ[differ > 0]
        shared[at] = 8 * k + sum((differ >> np.uint64(64 - 8 * b) == 0).astype(np.int64) for b in range(1, 8))
        tied[at] = False
    at = np.flatnonzero(tied)
    unequal = at[(words[order[at]] != words[order[at - 1]]).any(axis=1)]
    heads = np.append(np.flatnonzero(~tied), n)
    for g in np.unique(np.searchsorted(heads, unequal, "right") - 1):
        members: dict[bytes, list[int]] = {}
        for i in order[heads[g] : heads[g + 1]]:
            members.setdefault(rows[i].tobytes(), []).append(i)
        strings, place = list(members), heads[g]
        for k, prefix in blind_trie_order(strings):
            same = members[strings[k]]
            order[place : place + len(same)] = same
            if place > heads[g]:
                shared[place] = prefix
            shared[place + 1 : place + len(same)] = width
            place += len(same)
    return order, np.minimum(shared, width)


def repeats_earlier(contexts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each minimizer, in the order of the corpus, which distances to it start a string that an earlier row has too."""
    n = len(contexts)
    after, after_shared = sort_strings(contexts[:, SHIFTS - 1 :])
    before, before_shared = sort_strings(contexts[:, : SHIFTS - 1][:, ::-1])
    out = np.zeros((n, SHIFTS), bool)
    right, left = np.empty(n, np.int64), np.empty(n, np.int64)
    for m in range(SHIFTS):
        rows = np.flatnonzero((low <= m) & (m <= high))
        if len(rows) > 1:
            right[after] = np.cumsum(after_shared < LENGTH - m)
            left[before] = np.cumsum(before_shared < m)
            _, first = np.unique(right[rows] * (n + 1) + left[rows], return_index=True)
            out[rows, m] = True
            out[rows[first], m] = False
    return out


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of each run of true values."""
    edge = np.diff(np.pad(marked.astype(np.int8), ((0, 0), (1, 1))))
    row, first = np.nonzero(edge == 1)
    return row, first, np.nonzero(edge == -1)[1] - 1


def _compare(rows: pa.Table) -> pa.Table:
    """Spans that an earlier row of the group holds too, and rows (with a context) for strings that may have equals in other slices."""
    rows = rows.sort_by([("doc_id", "ascending"), ("key", "ascending"), ("place", "ascending")])
    place = rows["place"].to_numpy()
    at, low, high = place >> 16, place >> 8 & 255, place & 255
    contexts = np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint8).reshape(len(rows), -1)
    again = repeats_earlier(contexts, low, high)
    row, first, last = _runs(again)
    spans = pa.table({"key": rows["key"].to_numpy()[row], "start": at[row] - last, "end": at[row] - first + LENGTH})
    m = np.arange(SHIFTS)
    elsewhere = rows["slices"].to_numpy()[:, None] > 1
    row, first, last = _runs(~again & elsewhere & (low[:, None] <= m) & (m <= high[:, None]))
    left = rows.select(["doc_id", "key", "context"]).take(pa.array(row)).append_column("place", pa.array(at[row] << 16 | first << 8 | last))
    return pa.concat_tables([spans, left], promote_options="default").select(["doc_id", "key", "start", "end", "place", "context"])


def _where_repeated(rows: DataFrame) -> DataFrame:
    """The rows of a stored table whose gram others have too, with ``n``, their number.

    Grams are counted in part before they meet, and the rows of a common one stay where they are.
    """
    counts = stored(rows.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "grams")
    common = F.col("n") * COMMON > rows.count()
    often = F.broadcast(counts.where(common))
    return rows.join(often, "gram").unionByName(rows.join(often, "gram", "left_anti").join(counts.where(~common), "gram"))


def _divided(left: DataFrame, width: int) -> DataFrame:
    """Rows cut into blocks of ``width`` distances; the new gram is a hash of the bytes that all strings of a block share."""
    low, high = F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    blocks = left.withColumn("first", F.explode(F.sequence(low - low % width, high, F.lit(width).cast("long"))))
    cut = F.shiftleft(F.shiftright("place", 16), 16) + F.greatest(low, "first") * 256 + F.least(high, F.col("first") + width - 1)
    core = F.substring("context", SHIFTS - F.col("first").cast("int"), F.lit(LENGTH - width + 1))
    return blocks.select("doc_id", "key", F.xxhash64("first", core).alias("gram"), cut.alias("place"), "context")


def _repeated_spans(contexts: DataFrame, group_rows: int) -> DataFrame:
    """(key, start, end) of strings that an earlier row has too, sorted in groups of about ``group_rows`` rows."""
    kind = contexts.schema["doc_id"].dataType.simpleString()
    width, found = SHIFTS, []
    while True:
        groups = max(1, contexts.count() // group_rows)
        slices = F.ceil(F.col("n") / group_rows)
        dealt = contexts.select("doc_id", "key", "place", "context", slices.alias("slices"), F.pmod("gram", F.lit(groups)).alias("g"),
                                F.pmod(F.xxhash64("key", "place"), slices).alias("slice"))
        compared = stored(dealt.groupBy("g", "slice").applyInArrow(
            _compare, f"doc_id {kind}, key long, start long, end long, place long, context binary"), "compared")
        found.append(compared.where("context is null").select("key", "start", "end"))
        left = compared.where("context is not null")
        if left.isEmpty():
            return reduce(DataFrame.union, found)
        width = (width + 1) // 2
        contexts = stored(_where_repeated(stored(_divided(left, width), "divided")), "contexts")


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    for batch in batches:
        out = []
        for key, text, spans in zip(*(batch.column(c) for c in ("key", "text", "spans"))):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            cover = np.zeros(len(data) + 1, np.int64)
            np.add.at(cover, spans.values.field("start").to_numpy(), 1)
            np.add.at(cover, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(cover) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False))
            out.append({"key": key.as_py(), "n_removed": int(gone.sum()), "kept_sha256": hashlib.sha256(data[~gone[:-1]].tobytes()).hexdigest(),
                        "spans": [{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]})
        yield pa.RecordBatch.from_pylist(out, schema)


def repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row a document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans.

    Texts count as UTF-8 bytes. A byte goes if a string of 100 bytes over it also
    starts earlier: in a document of smaller id, or further ahead in its own.
    ``spans`` are the maximal runs removed (start, end), judged on the texts as
    given, and ``kept_sha256`` is the digest of what is left.

    A null text is empty. Documents without an id come last in the order, and
    different texts under one id in the order of their row keys; rows that repeat
    both are one document and get the same result. Other columns are ignored.
    ``group_rows`` is about how many minimizers one task sorts; the result doesn't depend on it.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("key", row_key("doc_id", "text"))
    described = stored(own.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest")), "texts")
    # Copies of a whole text are settled by its digest; the first goes on.
    first = described.where(F.col("n_bytes") >= LENGTH).groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first_key"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = stored(described.join(first, "digest", "left").select(
        "doc_id", "key", "n_bytes", "digest", F.coalesce(F.col("key") != F.col("first_key"), F.lit(False)).alias("copy")), "copies")
    copies = stored(known.where("copy").select("key").distinct(), "copy-keys")
    texts = own.where(F.octet_length("text") >= LENGTH).join(broadcast_if_few(copies), "key", "left_anti")

    # Rows that repeat find their own minimizers again: one of each counts.
    twice = broadcast_if_few(stored(known.where("not copy").groupBy("key").count().where("count > 1").select("key"), "repeated-rows"))
    texts = texts.join(twice, "key", "left_anti").union(texts.join(twice, "key", "left_semi").dropDuplicates(["key"]))
    found = stored(texts.select("key", "text").mapInArrow(_find_minimizers, "gram long, key long, place long"), "minimizers")
    by_text = stored(_where_repeated(found).groupBy("key").agg(F.collect_list(F.struct("gram", "n", "place")).alias("found")), "shared")
    kind = own.schema["doc_id"].dataType.simpleString()
    contexts = stored(texts.join(by_text, "key").select("doc_id", "key", "text", "found").mapInArrow(
        _cut_contexts, f"doc_id {kind}, key long, gram long, n long, place long, context binary"), "contexts")

    spans = _repeated_spans(contexts, group_rows)
    by_key = stored(spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    removed = stored(
        texts.select("key", "text").join(broadcast_if_few(by_key.select("key")), "key", "left_semi").join(by_key, "key").mapInArrow(
            _without_spans, "key long, n_removed long, kept_sha256 string, spans array<struct<start:long,end:long>>"), "removed")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return known.join(removed, "key", "left").select(
        "doc_id", "n_bytes", F.when(F.col("copy"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        F.when(F.col("copy"), whole).otherwise(F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>"))).alias("spans"),
    ).withColumn("n_spans", F.size("spans").cast("long"))
