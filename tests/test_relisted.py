"""Which adverts are one property, against a comparison of all pairs; all texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np

from pyspark.sql import functions as F
from quartier.operators.relisted import _may_match, _sketch, _telling, relisted_properties

SCHEMA = "id long, latitude double, longitude double, description string"


def grouped(spark, rows):
    return {r["id"]: (r["property_id"], r["listings"]) for r in relisted_properties(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_the_shorter_advert_needs_fewer_words(spark):
    words = [f"word{k:02d}" for k in range(45)]
    df = spark.createDataFrame([(words,)], "words array<string>")
    telling = lambda common: df.select(_telling(F.col("words"), F.size("words"), common)).first()[0]
    assert telling(0.8) == words[:10]
    assert telling(1.6 / 1.8) == words[:6]


def test_only_the_words_and_the_place_count(spark):
    text = "Bright flat near the old town, 2 rooms"
    rows = [
        (9, 48.2, 16.3, text), (5, 48.2, 16.3, "ROOMS 2: flat! Bright bright; near/the old_town"), (7, 48.3, 16.3, text), (1, 0.0, 0.0, text),
        (2, None, 16.3, text), (3, 48.2, 16.3, None), (4, 48.2, 16.3, " ... "), (6, 48.2, 16.3, " ... "), (8, 48.2, float("nan"), text),
    ]
    assert grouped(spark, rows) == {i: (5, 2) if i in (5, 9) else (i, 1) for i in range(1, 10)}
    assert grouped(spark, []) == {}


def test_sketches_rule_out_unlike_adverts_and_never_a_match(spark):
    rng = np.random.default_rng(5)
    texts = [[f"word{w}" for w in rng.choice(300, 40, replace=False)] for _ in range(60)]
    texts += [text[:36] + [f"own{i}x{k}" for k in range(4)] for i, text in enumerate(texts)]
    adverts = spark.createDataFrame(list(enumerate(texts)), "id long, words array<string>").select("id", F.size("words").alias("n"), *_sketch())
    side = lambda name: adverts.select(F.struct("*").alias(name))
    left = side("x").join(side("y"), F.expr("x.id < y.id")).where(_may_match(F.col("x"), F.col("y"), 0.8)).select("x.id", "y.id").collect()
    alike = {(i, j) for j, b in enumerate(texts) for i, a in enumerate(texts[:j]) if len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))}
    assert len(alike) == 60
    assert alike <= {tuple(pair) for pair in left} and len(left) < 70
