"""SimHash groups against every pair of fingerprints, made from the definition."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from quartier.llm import simhash


def by_definition(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def connected(prints: list[int]) -> dict[int, int]:
    """The smallest fingerprint that each one reaches in steps of at most three bits."""
    bits, least = np.array(sorted(set(prints)), np.uint64), {}
    for start in range(len(bits)):
        todo = [start]
        while todo:
            at = todo.pop()
            if int(bits[at]) not in least:
                least[int(bits[at])] = int(bits[start])
                todo += np.flatnonzero(np.bitwise_count(bits ^ bits[at]) <= 3).tolist()
    return least


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_fingerprints_follow_the_definition_in_parts_of_any_size(monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    texts = [None, "", "  \t", "One", "one  TWO", "a b c", "É x\x0by z Z é", "to be or not to be " * 9, "w" * 50 + " b c d"]
    assert [simhash.fingerprint(t) for t in texts] == [by_definition(t) for t in texts]


@pytest.mark.parametrize("block", [8192, 16])
def test_links_connect_all_close_fingerprints_in_shards_of_any_size(spark, monkeypatch, block):
    """A cloud of neighbours, chains and lone values; small blocks spread one shard over many tasks."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)}
    chain = rng.getrandbits(64)
    for _ in range(20):
        chain ^= sum(1 << b for b in rng.sample(range(64), 3))
        prints.add(chain)
    prints |= {rng.getrandbits(64) for _ in range(100)} | {0, 1, (1 << 64) - 1}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.fingerprint_links(spark.createDataFrame([(signed(p),) for p in prints], "bits long")).collect()
    pairs = [(a % (1 << 64), b % (1 << 64)) for a, b in links]
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    group = {p: {p} for p in prints}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    assert {p: min(g) for p, g in group.items()} == connected(list(prints))


def test_odd_documents(spark, odd_docs):
    """Nulls, empty texts, repeated rows and clashing columns: every row is returned, empty texts form a group."""
    rows = odd_docs.select("doc_id", "text").collect()
    prints = {r.text: by_definition(r.text) for r in rows}
    least = connected(list(prints.values()))
    smallest = {}
    for r in rows:
        if r.doc_id is not None:
            key = least[prints[r.text]]
            smallest[key] = min(r.doc_id, smallest.get(key, r.doc_id))
    want = sorted(((r.doc_id, f"{prints[r.text]:016x}", smallest.get(least[prints[r.text]])) for r in rows), key=repr)
    assert sorted(map(tuple, simhash.simhash_groups(odd_docs).collect()), key=repr) == want
    assert simhash.simhash_groups(odd_docs.limit(0)).collect() == []
