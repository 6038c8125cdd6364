"""How the tokens of two tokenizers correspond, by merge-path partitioning.

Both tokenizers cut the same bytes, so their tokens are two sorted lists of ends.
Merging the lists shows where both end at once; these places cut the text into
groups of tokens that cover the same bytes. Binary searches along the diagonals of the
merge divide it into pieces of equal work that need nothing of each other, however
long or short the texts are. Each piece reports the ends that both lists share;
an end whose two copies fall to neighbouring pieces is stitched in between.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartier.llm.tables import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16
#: Texts are aligned together up to about so many characters, and at most so many of them.
SLICE_CHARS, SLICE_TEXTS = 1 << 20, 1 << 14
#: Groups with more pairs of tokens than this are counted by distinct ids.
LARGE_GROUP = 1 << 12
#: Pairs whose counts travel to every task; the others meet theirs in a shuffle.
COMMON_PAIRS = 200_000
_IDS = 24


def _byte_of_char() -> dict[str, int]:
    """The byte that each character stands for in the vocabulary of a byte-level BPE."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE from its JSON file; special tokens are left out, so that their strings are plain text."""

    def __init__(self, content: bytes) -> None:
        model, of_char = json.loads(content)["model"], _byte_of_char()
        vocabulary = {t: i for t, i in model["vocab"].items() if all(c in of_char for c in t)}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        order = [vocabulary[t] for t in merged]
        if order != sorted(order):
            raise ValueError("the ids of the vocabulary do not follow its merges")
        ranks = {bytes(of_char[c] for c in t): i for t, i in vocabulary.items() if len(t) == 1 or i >= order[0]}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


class PieceTokenizer:
    """A sentence-piece model; it puts the space before the text itself."""

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = self.model.get_piece_size()
        as_bytes = lambda i: bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
        self.tokens = [as_bytes(i) for i in range(size)]
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@cache
def _tokenizers(a: bytes, b: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(a), PieceTokenizer(b)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How much of ``a`` and of ``b``, both sorted, lies before each piece of their merge; equal values of ``a`` go first."""
    diagonals = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        from_a = a[middle] <= b[diagonals[open_] - 1 - middle]
        low[open_[from_a]] = middle[from_a] + 1
        high[open_[~from_a]] = middle[~from_a]
    return np.append(low, len(a)), np.append(diagonals - low, len(b))


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """The values that two strictly increasing arrays share, found piece by piece."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64)
    i, j = merge_path(a, b, piece)
    found = []
    for k in range(len(i) - 1):
        if k and i[k] and j[k] < len(b) and a[i[k] - 1] == b[j[k]]:
            found.append(b[j[k] : j[k] + 1])
        merged = np.sort(np.concatenate([a[i[k] : i[k + 1]], b[j[k] : j[k + 1]]]), kind="stable")
        found.append(merged[1:][merged[1:] == merged[:-1]])
    return np.concatenate(found)


def _products(text: np.ndarray, a: np.ndarray, of_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, A id, B id) in one number for each linked pair of ids of a text, and how often it is linked."""
    pack = lambda text, x, y: (text << 2 * _IDS) | (x << _IDS) | y
    n_a = np.bincount(of_a, minlength=len(n_b))
    large = n_a * n_b > LARGE_GROUP
    plain = np.flatnonzero(~large[of_a])
    times = n_b[of_a[plain]]
    before = np.cumsum(times) - times
    at = np.arange(times.sum()) + np.repeat(first_b[of_a[plain]] - before, times)
    keys, held = np.unique(pack(np.repeat(text[plain], times), np.repeat(a[plain], times), b[at]), return_counts=True)
    if not large.any():
        return keys, held
    first_a = np.cumsum(n_a) - n_a
    more = [(keys, held)]
    for g in np.flatnonzero(large):
        x, n = np.unique(a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
        y, m = np.unique(b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
        more.append((pack(text[first_a[g]], x[:, None], y).ravel(), (n[:, None] * m).ravel()))
    keys, inverse = np.unique(np.concatenate([k for k, _ in more]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([n for _, n in more])).astype(np.int64)


def _notation(a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray, names: list[str]) -> list[str]:
    """Each token's id with the sign after it: ``,`` within a side, ``|`` between sides, ``;`` between groups."""
    place = np.concatenate([2 * of_a, 2 * of_b + 1])
    order = np.argsort(place, kind="stable")
    place, ids = place[order], np.concatenate([a, b])[order]
    sign = np.full(len(ids), 2)
    sign[:-1] = np.where(place[1:] == place[:-1], 0, np.where(place[1:] // 2 == place[:-1] // 2, 1, 2))
    return [names[k] for k in (sign * (len(names) // 3) + ids).tolist()]


def align_texts(texts: list[str | None], a: ByteTokenizer, b: PieceTokenizer, names: list[str]) -> list[tuple]:
    """For each text: numbers of A tokens, B tokens, groups and links, the groups, and its linked ids with how often."""
    blank = np.zeros(0, np.int64)
    out = [(0, 0, 0, 0, "", blank, blank, blank)] * len(texts)
    full = [n for n, t in enumerate(texts) if t]
    of_b = b.encode([texts[n] for n in full])
    same = [k for k, (n, ids) in enumerate(zip(full, of_b)) if b"".join(map(b.tokens.__getitem__, ids)) == b" " + texts[n].encode()]
    full, of_b = [full[k] for k in same], [of_b[k] for k in same]
    if not full:
        return out
    of_a = a.encode([texts[n] for n in full])
    n_a, n_b = np.array([len(x) for x in of_a]), np.array([len(x) for x in of_b])
    ids_a = np.concatenate(of_a).astype(np.int64)
    ids_b = np.fromiter(chain.from_iterable(of_b), np.int64, n_b.sum())
    ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    cuts = common_ends(ends_a, ends_b)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    in_b = np.bincount(group_b, minlength=len(cuts))
    text_a = np.repeat(np.arange(len(full)), n_a)
    keys, times = _products(text_a, ids_a, group_a, ids_b, in_b, np.cumsum(in_b) - in_b)
    parts = _notation(ids_a, group_a, ids_b, group_b, names)
    last_a, last = np.cumsum(n_a), np.cumsum(n_a + n_b)
    groups = np.diff(group_a[last_a - 1] + 1, prepend=0)
    key_at = np.searchsorted(keys >> 2 * _IDS, np.arange(len(full) + 1))
    mask = (1 << _IDS) - 1
    for k, n in enumerate(full):
        mine = slice(key_at[k], key_at[k + 1])
        listed = "".join(parts[last[k] - n_a[k] - n_b[k] : last[k]])[:-1]
        out[n] = (int(n_a[k]), int(n_b[k]), int(groups[k]), int(times[mine].sum()), listed,
                  (keys[mine] >> _IDS) & mask, keys[mine] & mask, times[mine])
    return out


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    start, held = 0, 0
    for n, t in enumerate(texts):
        if n > start and (held + len(t or "") > SLICE_CHARS or n - start >= SLICE_TEXTS):
            yield texts[start:n]
            start, held = n, 0
        held += len(t or "")
    yield texts[start:]


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, a, b, times): the tokens of each text under two tokenizers, aligned.

    ``a_file`` is a byte-level BPE in JSON and ``b_file`` a sentence-piece model,
    by default those in TOKENIZER_DIR. ``groups`` lists the ids of the tokens that
    cover the same bytes, as in ``a1,a2|b1;a3|b2,b3``. Every A token is linked with every B
    token of its group: ``a[i]`` is linked with ``b[i]`` in the text ``times[i]`` times.

    A text that is null or empty, or that the second tokenizer does not give back
    byte by byte, has no tokens: its numbers are 0 and its lists are empty. Rows that repeat or lack an id are
    each returned. Other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_file or os.path.join(folder, "byte_bpe_50k.json"), "rb") as f:
        a_content = f.read()
    with open(b_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        b_content = f.read()
    ints = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(a_content, b_content)
        most = max(len(a.lengths), len(b.lengths))
        names = [f"{i}{sign}" for sign in ",|;" for i in range(most)]
        for batch in batches:
            done = 0
            for texts in _slices(batch.column("text").to_pylist()):
                rows = list(zip(*align_texts(texts, a, b, names))) or [[]] * 8
                columns = [pa.array(c, pa.int64()) for c in rows[:4]] + [pa.array(rows[4], pa.string())] + [pa.array(c, ints) for c in rows[5:]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), *columns],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a", "b", "times"])
                done += len(texts)

    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = own.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<int>")


def linked_ids(aligned: DataFrame) -> DataFrame:
    """(a, b, docs, best): how many texts hold each pair of ids linked, and whether no other B id exceeds that for the A id."""
    pairs = aligned.select(F.explode(F.arrays_zip("a", "b")).alias("pair")).select("pair.a", "pair.b")
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def link_agreement(aligned: DataFrame, key: str) -> DataFrame:
    """(key, n_best, count_sum): how well the links of each row agree with those of all rows.

    ``n_best`` counts the links of an A id to the B id that most texts link it
    with, ties included; ``count_sum`` adds up, over the links, how many texts
    hold the same one. ``key`` names a column that tells rows apart. Rows without links are left out.

    Pairs found in most texts have their counts broadcast, up to a fixed number of them; no
    other pair is frequent, so the shuffle that the rest goes through has no hot key.
    """
    counts = stored(linked_ids(aligned), "linked-ids")
    size = F.floor(F.log2("docs")).cast("int")
    held, least = 0, 0
    for bits, n in sorted((tuple(r) for r in counts.groupBy(size).count().collect()), reverse=True):
        held += n
        if held > COMMON_PAIRS:
            least = 2 ** (bits + 1)
            break
    each = aligned.select(key, F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select(key, "link.*")
    met = each.join(F.broadcast(counts.where(F.col("docs") >= least)), ["a", "b"], "left")
    add = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    sums = met.where("docs is not null").groupBy(key).agg(*add)
    if least:
        rare = met.where("docs is null").select(key, "a", "b", "times").join(counts.where(F.col("docs") < least), ["a", "b"])
        sums = sums.union(rare.groupBy(key).agg(*add)).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return sums
