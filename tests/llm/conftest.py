"""A small made-up corpus with odd rows, shared by the operator tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Near copies, exact copies, repeated rows, nulls, empty texts and columns with clashing names; all invented."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    base = [word() for _ in range(160)]
    near = list(base)
    near[40] = "changed"
    rows = [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (3, " ".join(base).upper()),
        (4, ""), (5, None), (6, "one"), (7, "one"), (8, "one two"), (None, " ".join(word() for _ in range(60))),
        (9, 'x password = "hunter2hunter2" é AKIAABCDEFGHIJKL ' + "0af9" * 10), (10, "ha " * 300),
        (11, " ".join(word() for _ in range(50)) + " " + " ".join(base[:30])),
    ]
    return spark.createDataFrame([(i, t, None if i == 4 else f"s{(i or 0) % 3}", "x", 0) for i, t in rows],
                                 "doc_id long, text string, source string, key string, kept int")
