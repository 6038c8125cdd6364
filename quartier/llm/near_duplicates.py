"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, described by minwise tokens: for
each of 64 hash orders, the smallest shingle. A path starts at the root of a
tree and grows by one token at a time: which orders a node uses is chosen by
the node, so that documents that share a node and a token there share a child.
With 1.25 orders used a node on average, two sets of similarity 0.8 keep one
common path in expectation, however deep the tree grows, while unlike sets part
soon. Documents in a small node are compared exhaustively. In a large node each
is compared with one pivot, which already joins a group of copies; only if
documents that are not connected remain together does the node branch further.
Independent trees are repeated to reach the recall asked for, and every link is
confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.components import connected_components
from quartier.llm.tables import broadcast_if_few, row_key, stored
from quartier.llm.words import lower_ascii, mix, slices, span_hashes, word_spans

TOKENS = 64
SMALL_NODE = 12
#: Larger nodes too are compared exhaustively as long as all of them together take so many comparisons a set.
COMPARISONS = 4
#: Comparisons a set, between components, that blocks may take: most end at the minwise tokens, a few nanoseconds each.
BLOCK_COMPARISONS = 1000
FURTHER_LEVELS = 12
BLOCK = 256
#: Shingles that are looked at together when blocks are counted.
COLUMNS = 4096
#: Of the tokens, a pair whose similarity is at the threshold agrees in fewer with a chance below 1 in 10,000.
TOKEN_SLACK = 0.2
_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))
_XOR, _ODD = (_SEEDS >> np.uint64(32)).astype(np.uint32), _SEEDS.astype(np.uint32) | np.uint32(1)


def trees_for(recall: float, similarity: float, depth: int) -> int:
    """How many trees find a pair of this similarity with a chance of ``recall`` at ``depth`` levels.

    A quarter of the nodes use two tokens and the others one. The pair's chance
    to agree in a token is taken two standard deviations low, as all trees draw
    from the same 64 tokens.
    """
    p = similarity - 2 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    lost = 0.0
    for _ in range(depth):
        stay = 1 - p * (1 - lost)
        lost = 0.75 * stay + 0.25 * stay * stay
    return max(1, math.ceil(math.log(1 - recall) / math.log(lost)))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct shingles of ``words`` words.

    Words are runs without ASCII white space, with A-Z in lower case. Fewer words
    than a shingle has form one shingle; a null or a text without words has none.
    """
    for _, data, bounds in slices(texts):
        data = lower_ascii(data)
        starts, ends = word_spans(data, bounds)
        hashes = span_hashes(data, starts, ends)
        rolled = hashes[: max(0, len(hashes) - words + 1)]
        for k in range(1, words):
            rolled = mix(rolled * np.uint64(31) + hashes[k : k + len(rolled)])
        at = np.searchsorted(starts, bounds)
        for first, last in zip(at[:-1], at[1:]):
            if last - first >= words:
                yield np.unique(rolled[first : last - words + 1])
            else:
                short = np.full(min(1, last - first), last - first, np.uint64)
                for h in hashes[first:last]:
                    short = mix(short * np.uint64(37) + h)
                yield short


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """One byte for the smallest shingle in each of 64 orders."""
    least = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(x), 4096):
        np.minimum(least, ((x[k : k + 4096] ^ _XOR[:, None]) * _ODD[:, None]).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, tokens = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                keys.append(int(mix(np.array([mix(s).sum() if len(s) else 0], np.uint64))[0] >> np.uint64(1)))
                tokens.append(minwise_tokens(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(tokens, pa.binary())], ["doc_id", "key", "n_shingles", "set_key", "tokens"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array(sets, pa.binary())], ["set_key", "shingles"])
    return run


def _grow(node: np.ndarray, tokens: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children of each (node, row): one, or two in a quarter of the nodes."""
    def child(node, row, choice):
        order = (choice % np.uint64(TOKENS)).astype(np.int64)
        return mix(node * np.uint64(3) + (order.astype(np.uint64) << np.uint64(8)) + tokens[row, order])

    chosen = mix(node)
    two = (chosen >> np.uint64(40)) % np.uint64(4) == 0
    return (np.concatenate([child(node, row, chosen), child(node[two], row[two], chosen[two] >> np.uint64(16))]),
            np.concatenate([row, row[two]]))


def _branch(trees: int, depth: int):
    """Rows (node, set_key): from the root of each tree, or on from the node that a row names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint8).reshape(n, TOKENS)
            keys = batch.column("set_key").to_numpy()
            row = np.tile(np.arange(n), trees)
            if trees:
                node = np.repeat(mix(np.arange(1, trees + 1, dtype=np.uint64)), n)
            else:
                row, node = np.arange(n), batch.column("node").to_numpy().view(np.uint64)
            for _ in range(depth):
                node, row = _grow(node, tokens, row)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(keys[row])], ["node", "set_key"])
    return run


def _alike(similarity: float):
    """Pairs whose full sets are similar enough, in whole numbers of hundredths."""
    hundredths = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= hundredths * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _agreeing(similarity: float):
    """Pairs whose minwise tokens agree often enough to be worth a look at the full sets."""
    least = (similarity - TOKEN_SLACK) * TOKENS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, TOKENS) for c in ("tokens_a", "tokens_b"))
                yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))
    return run


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.999,
    id_column: str = "doc_id", text_column: str = "text", count_links: bool = True,
) -> DataFrame:
    """One row a document: doc_id, n_shingles, component_id, n_links, kept, key, keeper.

    Documents are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity``; ``component_id`` is the smallest id among the documents
    that links reach, and ``kept`` marks the document that bears it. ``n_links``
    counts the links between this document's set and all other sets of its group;
    that compares each pair in a group, and ``count_links=False`` leaves the column out.
    ``key`` names the row (see ``row_key``) and ``keeper`` the one row to keep of its group.

    Equal sets are one node of the graph, however many documents share them. An
    empty set is linked with nothing. Rows without an id take part; their group
    is named by the smallest id in it, or null. Rows that repeat an id are each
    returned. Other columns are ignored.
    """
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    keyed = own.withColumn("key", row_key("doc_id", "text"))
    described = stored(
        keyed.mapInArrow(_describe(words), f"doc_id {own.schema['doc_id'].dataType.simpleString()}, key long, n_shingles long, set_key long, tokens binary"),
        "sets",
    )
    sets = stored(
        described.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")),
        "distinct-sets",
    )
    links = _links(keyed, sets, words, similarity, recall)
    groups = connected_components(links)
    linked = stored(groups.withColumnRenamed("node", "set_key"), "groups")
    if count_links:
        linked = stored(linked.join(_link_counts(linked, keyed, sets, words, similarity), "set_key"), "groups")
    n_links = ["n_links"] if count_links else []
    named = described.join(linked, "set_key", "left").select(
        "doc_id", "key", "n_shingles", *(F.coalesce(n, F.lit(0)).alias(n) for n in n_links),
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("component"),
    )
    smallest = named.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("least"))
    alone = F.col("component").isNull()
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
        *n_links, "key", F.when(alone, F.col("key")).otherwise(F.col("least.key")).alias("keeper"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _exhaustive_size(about: DataFrame, most: int) -> int:
    """The power of two up to which all nodes together take at most ``most`` comparisons."""
    by_size = about.groupBy(F.ceil(F.log2("held")).cast("int").alias("bits")).agg(F.sum(F.pow("held", F.lit(2)) / 2).alias("pairs"))
    size, taken = SMALL_NODE, 0.0
    for bits, pairs in sorted(tuple(r) for r in by_size.collect()):
        taken += pairs
        if taken > most:
            break
        size = max(size, 2**bits)
    return size


def _links(keyed: DataFrame, sets: DataFrame, words: int, similarity: float, recall: float) -> DataFrame:
    """Confirmed links (a, b) between distinct sets: all that join different groups, and those from small nodes."""
    count = sets.count()
    # Unlike texts agree in about a tenth of the tokens at most; from this depth on, a node holds few of them.
    depth = max(2, math.ceil(math.log(count + 2, 10)))
    paths = sets.select("set_key", "tokens").mapInArrow(_branch(trees_for(recall, similarity, depth), depth), "node long, set_key long")
    about = stored(
        paths.groupBy("node").agg(F.count("*").alias("held"), F.min("set_key").alias("pivot")).where("held > 1"), "node-sizes")
    size = _exhaustive_size(about, COMPARISONS * count)
    nodes = stored(paths.join(about, "node"), "nodes")
    small = nodes.where(F.col("held") <= size).select("node", "set_key")
    pairs = small.withColumnRenamed("set_key", "a").join(small.withColumnRenamed("set_key", "b"), "node").where("a < b").select("a", "b")
    nodes = nodes.where(F.col("held") > size)
    links = _confirmed(pairs.union(_to_pivot(nodes)).distinct(), keyed, sets, words, similarity)
    before = math.inf
    for level in range(FURTHER_LEVELS + 1):
        if nodes.isEmpty():
            break
        groups = connected_components(links).withColumnRenamed("node", "set_key")
        # Nodes of several trees whose pivots are connected hold much the same documents: they count as one.
        of_pivot = groups.select(F.col("set_key").alias("first"), F.col("component").alias("pivot"))
        merged = nodes.select("node", F.col("pivot").alias("first"), "set_key").join(of_pivot, "first", "left").select(
            "node", F.coalesce("pivot", "first").alias("pivot"), "set_key")
        together = stored(
            merged.select("pivot", "set_key").distinct().join(groups, "set_key", "left")
            .withColumn("component", F.coalesce("component", "set_key")), "together")
        parts = stored(together.groupBy("pivot", "component").agg(F.count("*").alias("n")), "parts")
        mixed = parts.groupBy("pivot").agg(((F.pow(F.sum("n"), F.lit(2)) - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")).where("pairs > 0")
        left = mixed.agg(F.sum("pairs")).first()[0]
        if not left:
            break
        if left <= BLOCK_COMPARISONS * count or left > before / 2 or level == FURTHER_LEVELS:  # copies stay together however deep
            found = _across(together, parts.join(mixed, "pivot"), keyed, sets, words, similarity)
            return links.union(found).distinct()
        before = left
        onward = merged.join(mixed.select("pivot"), "pivot").select("node", "set_key").join(sets.select("set_key", "tokens"), "set_key")
        paths = stored(onward.mapInArrow(_branch(0, 1), "node long, set_key long"), "paths")
        about = paths.groupBy("node").agg(F.count("*").alias("held"), F.min("set_key").alias("pivot")).where("held > 1")
        nodes = stored(paths.join(about, "node"), "nodes")
        links = stored(links.union(_confirmed(_to_pivot(nodes).distinct(), keyed, sets, words, similarity)).distinct(), "links")
    return links


def _to_pivot(nodes: DataFrame) -> DataFrame:
    return nodes.where("set_key <> pivot").select(F.col("pivot").alias("a"), F.col("set_key").alias("b"))


def _across(together: DataFrame, parts: DataFrame, keyed: DataFrame, sets: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between different components of each mixed node, found exhaustively, block against block.

    A large component fills blocks of its own and small ones share blocks, so
    that two blocks of one component are never compared.
    """
    own = F.col("n") >= BLOCK
    rest = parts.where(~own).groupBy("pivot").agg(F.sum("n").alias("rest"))
    placed = (
        together.join(parts.select("pivot", "component", "n"), ["pivot", "component"]).join(rest, "pivot", "left")
        .withColumn("part", F.when(own, F.col("component")))
        .withColumn("block", F.xxhash64("part", F.pmod(F.xxhash64("set_key"), F.ceil(F.when(own, F.col("n")).otherwise(F.col("rest")) / BLOCK))))
        .select("pivot", "block", "part", "set_key", "component")
    )
    placed = stored(placed, "blocks")
    blocks = placed.select("pivot", "block", "part").distinct()
    x, y = blocks.alias("x"), blocks.alias("y")
    against = x.join(y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.block") <= F.col("y.block")) & ~F.coalesce(F.col("x.part") == F.col("y.part"), F.lit(False))).select(
        F.col("x.pivot").alias("pivot"), F.col("x.block").alias("first"), F.col("y.block").alias("second"))
    either = stored(against, "block-pairs")
    full = _sets_of(placed.select("set_key").distinct(), keyed, sets, words)
    sides = either.select("pivot", F.col("first").alias("block"), "first", "second").union(
        either.where("first <> second").select("pivot", "second", "first", "second"))
    rows = sides.join(placed, ["pivot", "block"]).join(full, "set_key").join(sets.select("set_key", "tokens"), "set_key")
    return stored(
        rows.select("pivot", "first", "second", "block", "set_key", "component", "tokens", "shingles")
        .groupBy("pivot", "first", "second").applyInPandas(_between_blocks(similarity), "a long, b long"), "links")


def _between_blocks(similarity: float):
    hundredths, least = round(100 * similarity), (similarity - TOKEN_SLACK) * TOKENS

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        tokens = np.frombuffer(b"".join(rows["tokens"]), np.uint8).reshape(-1, TOKENS)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        keys, part = rows["set_key"].to_numpy(), rows["component"].to_numpy()
        here = (rows["block"] == rows["first"]).to_numpy()
        there = here if rows["first"].iat[0] == rows["second"].iat[0] else ~here
        found = []
        for i in np.flatnonzero(here):
            for j in np.flatnonzero(there & (part != part[i]) & ((tokens == tokens[i]).sum(axis=1) >= least)):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= hundredths * (len(sets[i]) + len(sets[j]) - both):
                    found.append((min(keys[i], keys[j]), max(keys[i], keys[j])))
        return pd.DataFrame(sorted(set(found)), columns=["a", "b"], dtype="int64")
    return run


def _link_counts(groups: DataFrame, keyed: DataFrame, sets: DataFrame, words: int, similarity: float) -> DataFrame:
    """(set_key, n_links): how many sets of its component each set is linked with.

    A large component is cut into blocks, each of which meets every other one;
    small components share blocks. Only counts leave a task, never pairs.
    """
    sizes = stored(groups.groupBy("component").agg(F.count("*").alias("n")), "component-sizes")
    in_small = sizes.where(F.col("n") < BLOCK).agg(F.sum("n")).first()[0] or 0
    own = F.col("n") >= BLOCK
    blocks = F.when(own, F.ceil(F.col("n") / BLOCK)).otherwise(1)
    placed = groups.join(sizes, "component").select(
        "set_key", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("set_key"), blocks).alias("block"),
        F.when(own, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(in_small // BLOCK + 1))).alias("bundle"))
    full = _sets_of(groups.select("set_key"), keyed, sets, words)
    met = placed.join(full, "set_key").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (
        met.select("bundle", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "set_key", "component", "shingles")
        .groupBy("bundle", "first", "second").applyInPandas(_counted(similarity), "set_key long, n long")
        .groupBy("set_key").agg(F.sum("n").alias("n_links"))
    )


def _common(sets: list[np.ndarray], here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """How many shingles each set marked in ``here`` shares with each one in ``there``."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, column = row[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((here.sum(), there.sum()), np.int64)
    for low in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        at = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[at], column[at] - low] = 1
        both += (holds[here] @ holds[there].T).astype(np.int64)
    return both


def _counted(similarity: float):
    """For each set of two blocks, how many of the other block it is linked with; of one block, how many others in it."""
    hundredths = round(100 * similarity)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        keys, part, size = rows["set_key"].to_numpy(), rows["component"].to_numpy(), np.array([len(s) for s in sets])
        here = (rows["block"] == rows["first"]).to_numpy()
        within = rows["first"].iat[0] == rows["second"].iat[0]
        there = here if within else ~here
        both = _common(sets, here, there)
        linked = (100 * both >= hundredths * (size[here][:, None] + size[there] - both)) & (part[here][:, None] == part[there])
        if within:
            return pd.DataFrame({"set_key": keys, "n": linked.sum(axis=1) - 1})
        return pd.DataFrame({"set_key": np.concatenate([keys[here], keys[there]]), "n": np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])})
    return run


def _sets_of(set_keys: DataFrame, keyed: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """(set_key, shingles) of these distinct sets, made again from the text of one document each."""
    wanted = stored(set_keys.join(sets.select("set_key", "key"), "set_key"), "wanted")
    return stored(
        keyed.select("key", "text").join(broadcast_if_few(wanted), "key").dropDuplicates(["set_key"])
        .select("set_key", "text").mapInArrow(_full_sets(words), "set_key long, shingles binary"), "full-sets")


def _confirmed(pairs: DataFrame, keyed: DataFrame, sets: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs that are similar enough, judged on their full sets."""
    about = sets.select("set_key", "n_shingles", "tokens")
    side = lambda df, x: df.select(*(F.col(c).alias(f"{c}_{x}") for c in df.columns)).withColumnRenamed(f"set_key_{x}", x)
    near = stored(
        pairs.join(side(about, "a"), "a").join(side(about, "b"), "b")
        .where(F.least("n_shingles_a", "n_shingles_b") >= similarity * F.greatest("n_shingles_a", "n_shingles_b") - 1e-6)
        .select("a", "b", "tokens_a", "tokens_b").mapInArrow(_agreeing(similarity), "a long, b long"),
        "candidates",
    )
    full = _sets_of(near.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), keyed, sets, words)
    return stored(
        near.join(side(full, "a"), "a").join(side(full, "b"), "b").select("a", "b", "shingles_a", "shingles_b")
        .mapInArrow(_alike(similarity), "a long, b long"), "links")
