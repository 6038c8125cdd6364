"""Words of many texts at once, as NumPy arrays over Arrow's UTF-8 buffer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\r\x0b\f"
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each starts (and the last ends).

    A null counts as an empty text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive runs of texts of about ``most`` bytes: first index, bytes, bounds.

    Working arrays are several times the size of the text, so they are made
    for one run at a time; a longer text forms a run of its own.
    """
    data, bounds = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        part = bounds[first : last + 1]
        yield first, data[part[0] : part[-1]], part - part[0]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes that are no separators; runs end with their text."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    starts, ends = inside[:-1].copy(), inside[:-1].copy()
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    after_word, before_word = np.zeros(len(data), bool), inside[1:].copy()
    after_word[1:] = inside[:-2]
    after_word[cuts] = False
    before_word[cuts - 1] = False
    starts &= ~after_word
    ends &= ~before_word
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    length = ends - starts
    out = mix(length.astype(np.uint64))
    at, left, rows = starts, length, np.arange(len(starts))
    while len(rows):
        out[rows] = mix(out[rows] ^ (eight[at] & keep[np.minimum(left, 8)]))
        more = left > 8
        at, left, rows = at[more] + 8, left[more] - 8, rows[more]
    return out
