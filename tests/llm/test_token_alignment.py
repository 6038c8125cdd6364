"""Aligned tokens against a plain walk over both tokenizers' tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quartier.llm import token_alignment as alignment

TEXTS = [
    "The quick brown fox, naïve café; 12,345 things.", "the the the THE", None, "", " ", "  two  spaces\n\ttabs ", "日本語のテキスト",
    "a" * 3000, "<s> </s> <|endoftext|> <unk>", "holds a ▁ mark", "🙂 ok", "The quick brown fox, naïve café; 12,345 things.",
]


@pytest.fixture(scope="module")
def tokenizers():
    content = lambda name: open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read()
    plain = Tokenizer.from_str(content("byte_bpe_50k.json").decode())
    plain.encode_special_tokens = True
    return plain, alignment.PieceTokenizer(content("piece_bpe_32k.model"))


def walked(text, plain, pieces):
    """(A tokens, B tokens, groups) by stepping through both lists of ends."""
    chars = alignment._byte_of_char()
    found = plain.encode(" " + text, add_special_tokens=False) if text else None
    a = [(i, bytes(chars[c] for c in t)) for i, t in zip(found.ids, found.tokens)] if text else []
    b = [(i, pieces.tokens[i]) for i in pieces.model.encode(text or "")]
    if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return 0, 0, []
    groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a == at_b and groups[-1][0]:
            groups.append(([], []))
        if at_a <= at_b and i < len(a):
            groups[-1][0].append(a[i][0])
            at_a, i = at_a + len(a[i][1]), i + 1
        else:
            groups[-1][1].append(b[j][0])
            at_b, j = at_b + len(b[j][1]), j + 1
    return len(a), len(b), groups


def test_pieces_of_any_size_find_all_common_ends():
    rng = np.random.default_rng(1)
    for _ in range(500):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        assert alignment.common_ends(a, b, int(rng.integers(1, 9))).tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("large, common", [(1 << 12, 200_000), (2, 20)])
def test_groups_links_and_agreement(spark, tokenizers, monkeypatch, large, common):
    """Also with groups counted by distinct ids, and with most pairs meeting their counts in a shuffle."""
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    if large == 2:
        a, names = alignment.ByteTokenizer(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb").read()), [f"{i}{s}" for s in ",|;" for i in range(60_000)]
        usual = alignment.align_texts(TEXTS, a, tokenizers[1], names)
        monkeypatch.setattr(alignment, "LARGE_GROUP", large)
        assert str(alignment.align_texts(TEXTS, a, tokenizers[1], names)) == str(usual)
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id long, text string, a string")
    aligned = alignment.align_tokens(docs).withColumn("row", F.col("doc_id")).cache()
    links, held = {}, Counter()
    for r in aligned.collect():
        n_a, n_b, groups = walked(TEXTS[r.doc_id], *tokenizers)
        links[r.doc_id] = Counter((x, y) for a, b in groups for x in a for y in b)
        held.update(links[r.doc_id].keys())
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), sum(links[r.doc_id].values()))
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert dict(zip(zip(r.a, r.b), r.times)) == links[r.doc_id]
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = {(d, sum(n for p, n in c.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in c.items())) for d, c in links.items() if c}
    assert set(map(tuple, alignment.link_agreement(aligned, "row").collect())) == want
    assert alignment.link_agreement(aligned.limit(0), "row").collect() == []
