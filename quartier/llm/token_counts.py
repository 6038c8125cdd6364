"""Token counts that follow edits without encoding whole documents again.

A text is cut into leaves where a single space stands between two other characters;
there the tokenizer's pre-token pattern always starts a new pre-token, so
leaves encode as they do in the whole text. A segment tree over the leaves
sums characters and tokens. An edit finds its leaves by character position;
only these and one neighbour on each side, as context for the cuts, are encoded again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32
_CUT = re.compile(r"(?<=\S) (?=\S)")
EDITS = "array<struct<at:long,removed:long,inserted:string>>"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE from the lines of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def leaves_of(text: str) -> list[str]:
    """The text in pieces of at least LEAF characters that start where a pre-token does."""
    out, start = [], 0
    while cut := _CUT.search(text, start + LEAF):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


class CountTree:
    """Sums of characters and tokens over the leaves of one text.

    ``sums[1]`` is the root and ``sums[i]`` adds up ``sums[2i]`` and ``sums[2i+1]``; leaves fill the second half.
    """

    def __init__(self, leaves: np.ndarray) -> None:
        self.n, self.half = len(leaves), 1 << max(0, int(len(leaves) - 1).bit_length())
        self.sums = np.zeros((2 * self.half, 2), np.int64)
        self.sums[self.half : self.half + self.n] = leaves
        row = self.half
        while row > 1:
            self.sums[row // 2 : row] = self.sums[row : 2 * row].reshape(-1, 2, 2).sum(axis=1)
            row //= 2

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[self.half : self.half + self.n]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character position, and where the leaf starts."""
        i, start = 1, 0
        while i < self.half:
            i *= 2
            if at - start >= self.sums[i, 0] and self.sums[i + 1, 0]:
                start += int(self.sums[i, 0])
                i += 1
        return i - self.half, start

    def replace(self, first: int, last: int, new: np.ndarray) -> CountTree:
        """The tree with leaves first..last (inclusive) exchanged; sums change only above them if their number stays."""
        if len(new) != last - first + 1:
            return CountTree(np.concatenate([self.leaves[:first], new, self.leaves[last + 1 :]]))
        low, high = first + self.half, last + self.half
        self.sums[low : high + 1] = new
        while low > 1:
            low, high = low // 2, high // 2
            for i in range(low, high + 1):
                self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]
        return self


def counted(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array([(len(x), len(encoding.encode_ordinary(x))) for x in leaves_of(text)], np.int64).reshape(-1, 2)


def edited(encoding: tiktoken.Encoding, tree: CountTree, text: str, at: int, removed: int, inserted: str) -> tuple[CountTree, str, int]:
    """The tree and text after one edit, and how many characters were encoded for it."""
    at = min(max(at, 0), len(text))
    end = min(len(text), at + max(removed, 0))
    first, start = tree.find(at)
    last, _ = tree.find(end)
    if first > 0:
        first -= 1
        start -= int(tree.leaves[first, 0])
    last = min(last + 1, tree.n - 1)
    stop = start + int(tree.leaves[first : last + 1, 0].sum())
    part = text[start:at] + inserted + text[end:stop]
    return tree.replace(first, last, counted(encoding, part)), text[:at] + inserted + text[end:], len(part)


def count_trees(docs: DataFrame, ranks_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text, chars, tokens, n_tokens): the leaves of each document's tree, to be kept beside the text.

    A null text counts as empty, which has one leaf without tokens. A column
    ``edits`` is carried along. Rows that repeat or lack an id are each counted.
    """
    ranks = _ranks(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            leaves = [counted(encoding, t.as_py() or "") for t in batch.column("text")]
            lists = [pa.array([x[:, k] for x in leaves], pa.list_(pa.int64())) for k in (0, 1)]
            total = pa.array([int(x[:, 1].sum()) for x in leaves], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists, total], [*batch.schema.names, "chars", "tokens", "n_tokens"])

    edits = ["edits"] if "edits" in docs.columns else []
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), *edits)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema)
    return own.mapInArrow(run, f"{kinds}, chars array<long>, tokens array<long>, n_tokens long")


def recount(trees: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """(doc_id, n_before, n_after, n_encoded): token counts around the edits of each row of ``count_trees``.

    ``edits`` is an array of (at, removed, inserted) in characters, applied in
    order; positions beyond the text mean its end, and null edits change nothing. ``n_encoded`` is
    how many characters had to be encoded again.
    """
    ranks = _ranks(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            after, read = [], []
            for text, chars, tokens, edits in zip(*(batch.column(c) for c in ("text", "chars", "tokens", "edits"))):
                tree, now, encoded = CountTree(np.array([chars.as_py(), tokens.as_py()], np.int64).T), text.as_py() or "", 0
                for e in edits.as_py() or []:
                    if e is not None:
                        tree, now, n = edited(encoding, tree, now, e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                        encoded += n
                after.append(int(tree.sums[1, 1]))
                read.append(encoded)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), pa.array(after, pa.int64()), pa.array(read, pa.int64())],
                ["doc_id", "n_before", "n_after", "n_encoded"])

    kind = trees.schema["doc_id"].dataType.simpleString()
    return trees.select("doc_id", "text", "chars", "tokens", "n_tokens", F.col("edits").cast(EDITS).alias("edits")).mapInArrow(
        run, f"doc_id {kind}, n_before long, n_after long, n_encoded long")


def _ranks(path: str | None) -> bytes:
    """The rank file, about a megabyte, which travels to the tasks with their code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()
