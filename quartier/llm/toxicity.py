"""A toxicity classifier that swapping identity terms does not move.

Features are hashed words and word beginnings; of these, the ones most associated
with toxic labels enter a logistic regression. In labelled sentences that
mention a group of people, the term is exchanged for others of its kind, and the
fit penalises any change of score, so that a neutral mention is not held against a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.tables import broadcast_if_few, row_key, stored
from quartier.llm.words import mix, slices, span_hashes, word_spans

BITS = 18
BEGINNINGS = (4, 5, 6, 7, 8)
NOT_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha())
MOST_COUNTED = 8
#: Sentences whose swaps are worked out together.
SENTENCES = 1024
#: Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "buddhist", "hindu", "atheist"), ("muslims", "christians", "jews", "buddhists", "hindus", "atheists"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual", "transgender"), ("immigrants", "locals", "refugees"),
    ("disabled", "deaf", "blind"), ("old", "young"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Buckets of the features in use, their weights, that of the text's length, and the offset."""

    buckets: np.ndarray
    weights: np.ndarray
    offset: float


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of each word and word beginning, a few megabytes of text at a time."""
    shift = np.uint64(64 - BITS)
    for first, data, bounds in slices(pc.utf8_lower(texts.fill_null(""))):
        starts, ends = word_spans(data, bounds, NOT_LETTERS)
        text = first + np.searchsorted(bounds, starts, "right") - 1
        rows, buckets = [text], [span_hashes(data, starts, ends) >> shift]
        for n in BEGINNINGS:
            longer = ends - starts > n
            rows.append(text[longer])
            buckets.append(mix(span_hashes(data, starts[longer], starts[longer] + n) + np.uint64(n)) >> shift)
        yield np.concatenate(rows), np.concatenate(buckets).astype(np.int64)


def _counts(texts: pa.Array, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, column and damped count of the features in use, and each text's damped length."""
    column = np.full(1 << BITS, -1)
    column[buckets] = np.arange(len(buckets))
    keys, length = [np.zeros(0, np.int64)], np.zeros(len(texts))
    for rows, found in text_features(texts):
        length += np.bincount(rows, minlength=len(texts))
        used = column[found] >= 0
        keys.append(rows[used] * len(buckets) + column[found[used]])
    key, n = np.unique(np.concatenate(keys), return_counts=True)
    return key // max(1, len(buckets)), key % max(1, len(buckets)), np.log1p(np.minimum(n, MOST_COUNTED)), np.log1p(length) / 10


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and toxic ones, of this task have each feature."""
    seen = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for rows, found in text_features(batch.column("text")):
            once = np.unique(rows * (1 << BITS) + found)
            bucket = once & ((1 << BITS) - 1)
            seen[0] += np.bincount(bucket, minlength=1 << BITS)
            seen[1] += np.bincount(bucket[toxic[once >> BITS]], minlength=1 << BITS)
    some = np.flatnonzero(seen[0])
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[0][some]), pa.array(seen[1][some])], ["bucket", "seen", "toxic"])


def swapped_sentences(text: str, terms: tuple[tuple[str, ...], ...]) -> list[tuple[str, str]]:
    """Each sentence that holds an identity term, with the term exchanged for the next of its line."""
    other = {t: line[(i + 1) % len(line)] for line in terms for i, t in enumerate(line)}
    pattern = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(other, key=len, reverse=True))) + r")\b", re.IGNORECASE)
    return [(s, pattern.sub(lambda m: other[m[0].lower()], s)) for s in re.split(r"[.!?\n]+", text) if pattern.search(s)]


def _changes(pairs: list[tuple[str, str]], buckets: np.ndarray) -> Iterator[dict]:
    """For each pair of sentences, the features whose counts differ and by how much."""
    width = len(buckets)
    (r, c, v, _), (s, d, w, _) = (_counts(pa.array(side), buckets) for side in zip(*pairs))
    keys, inverse = np.unique(np.concatenate([r * width + c, s * width + d]), return_inverse=True)
    change = np.bincount(inverse, np.concatenate([v, -w]), len(keys))
    keys, change = keys[change != 0], change[change != 0]
    at = np.searchsorted(keys, np.arange(len(pairs) + 1) * width)
    for a, b in zip(at[:-1], at[1:]):
        if a < b:
            yield {"toxic": None, "columns": keys[a:b] % width, "counts": change[a:b]}


def _examples(buckets: np.ndarray, terms: tuple[tuple[str, ...], ...]):
    """Sparse rows for the fit: a labelled text, or (toxic null) the change that a swap makes."""
    width = len(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("toxic", pa.int32()), ("columns", pa.list_(pa.int32())), ("counts", pa.list_(pa.float32()))])
        for batch in batches:
            rows, cols, n, length = _counts(batch.column("text"), buckets)
            at = np.searchsorted(rows, np.arange(len(batch) + 1))
            out = [{"toxic": toxic, "columns": np.append(cols[a:b], width), "counts": np.append(n[a:b], size)}
                   for toxic, a, b, size in zip(batch.column("toxic").to_pylist(), at[:-1], at[1:], length)]
            yield pa.RecordBatch.from_pylist(out, schema)
            for text in batch.column("text"):
                pairs = swapped_sentences(text.as_py() or "", terms)
                for k in range(0, len(pairs), SENTENCES):
                    yield pa.RecordBatch.from_pylist(list(_changes(pairs[k : k + SENTENCES], buckets)), schema)
    return run


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, features: int = 1000, swap_penalty: float = 1.0, most_swaps: int = 10_000,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, steps: int = 200, id_column: str = "doc_id", text_column: str = "text",
) -> ToxicityModel:
    """Fit to the documents that ``labels`` (doc_id, toxic) marks.

    At most about ``most_rows`` labelled documents are used, drawn by a hash of
    their id, and at most ``most_swaps`` of their sentences with an identity term, drawn
    by a hash of what the swap changes. A document labelled more than once is toxic if any label says so;
    null labels and ids are left out. Without examples of both kinds, the model
    gives every text the share of toxic labels.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marked = stored(marked, "labels")
    share = min(1.0, most_rows / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    known = stored(own.join(broadcast_if_few(drawn), "doc_id").select("toxic", "text"), "labelled")
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = (toxic + 0.5) / (total + 1)
    if not 0 < toxic < total:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(1), float(np.log(prior / (1 - prior))))

    by_bucket = known.mapInArrow(_label_counts, "bucket long, seen long, toxic long").groupBy("bucket").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    gain = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    clean = F.col("seen") - F.col("toxic")
    told = gain(F.col("toxic"), F.col("seen") * prior) + gain(clean, F.col("seen") * (1 - prior))
    best = by_bucket.where(F.col("toxic") > F.col("seen") * prior).orderBy(told.desc(), "bucket").limit(features).select("bucket").collect()
    buckets = np.array(sorted(r[0] for r in best), np.int64)

    # A few numbers for each of a bounded count of texts and of swaps.
    examples = stored(known.mapInArrow(_examples(buckets, terms), "toxic int, columns array<int>, counts array<float>"), "examples")
    swaps = examples.where("toxic is null").orderBy(F.xxhash64("columns", "counts")).limit(most_swaps)
    rows = examples.where("toxic is not null").union(swaps).toPandas()
    x = np.zeros((len(rows), len(buckets) + 1), np.float32)
    for i, (c, v) in enumerate(zip(rows["columns"], rows["counts"])):
        x[i, c] = v
    is_text = rows["toxic"].notna().to_numpy()
    y = rows["toxic"].to_numpy()[is_text].astype(float)
    weights, offset = _fit(x[is_text], y, x[~is_text], swap_penalty, steps)
    return ToxicityModel(buckets, weights, offset)


def _fit(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, swap_penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam; toxic texts, which are fewer, weigh more."""
    weight = np.where(y > 0, np.sqrt((y == 0).sum() / max(1, (y > 0).sum())), 1.0)
    weight = (weight / weight.sum()).astype(np.float32)
    y, across = y.astype(np.float32), np.ascontiguousarray(x.T)
    w, first, second = np.zeros(x.shape[1] + 1, np.float32), 0.0, 0.0
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-(x @ w[:-1] + w[-1]))) - y) * weight
        slope = np.append(across @ error + 1e-4 * w[:-1], error.sum())
        if len(swaps):
            slope[:-1] += 2 * swap_penalty * swaps.T @ (swaps @ w[:-1]) / len(swaps)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= (0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)).astype(np.float32)
    return w[:-1].astype(float), float(w[-1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: doc_id, key and score, from 0 to 1.

    The score depends on the text alone; a null counts as an empty text, which has the model's base score. Rows that repeat
    or lack an id are each scored. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cols, n, length = _counts(batch.column("text"), model.buckets)
            z = np.bincount(rows, n * model.weights[cols], len(batch)) + length * model.weights[-1] + model.offset
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(1 / (1 + np.exp(-z)))], ["doc_id", "key", "score"])

    own = docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
    return own.mapInArrow(run, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, key long, score double")
