"""Each operator against a plain version of what it promises, on a few odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartier.llm.decontamination import contaminated_documents
from quartier.llm.mixing import mix_sources
from quartier.llm.near_duplicates import near_duplicate_groups
from quartier.llm.secret_scan import masked, secrets_by_document
from quartier.llm.suffix_dedup import blind_trie_order, repeated_bytes, sort_strings
from quartier.llm.token_counts import CountTree, counted, edited, load_encoding, _ranks
from quartier.llm.top_k import nearest_by_product
from quartier.llm.toxicity import fit_toxicity, toxicity_scores
from quartier.llm.url_filter import judge_urls, page_links
from quartier.llm.warc_bundles import read_bundles, with_revisits, write_bundles


def test_near_copies_share_a_group(odd_docs):
    got = {r["doc_id"]: r for r in near_duplicate_groups(odd_docs, words=2).collect()}
    assert [got[i]["component_id"] for i in (1, 2, 3, 6, 7, 8)] == [1, 1, 1, 6, 6, 8]
    assert [got[i]["n_shingles"] for i in (4, 5, 6, 8)] == [0, 0, 1, 1]
    assert got[4]["kept"] and got[5]["kept"] and not got[7]["kept"]
    assert near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_links_are_counted_in_full_in_a_large_group(spark):
    rng = np.random.default_rng(4)
    texts = []
    for i in range(300):
        words = [f"w{k}" for k in range(100)]
        for at in rng.choice(100, i % 6, replace=False):
            words[at] = f"own{i}"
        texts.append(" ".join(words))
    pairs = {t: frozenset(zip(t.split(), t.split()[1:])) for t in texts}
    distinct = set(pairs.values())
    linked = {s: sum(5 * len(s & o) >= 4 * len(s | o) for o in distinct) - 1 for s in distinct}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicate_groups(docs, words=2).collect()
    assert {r["component_id"] for r in got} == {0}
    assert [r["n_links"] for r in sorted(got)] == [linked[pairs[t]] for t in texts]


def test_benchmark_passages_are_hit_word_by_word(spark, odd_docs):
    base = odd_docs.where("doc_id = 1").first()["text"].split()
    items = spark.createDataFrame([(5, " ".join(base[10:25])), (6, "ONE!"), (7, None), (8, "never seen here")], "item_id long, text string")
    got = {r["doc_id"]: r for r in contaminated_documents(odd_docs, items).collect()}
    assert (got[1]["n_hit"], got[1]["item_ids"], got[1]["contaminated"]) == (15, ["5"], True)
    assert (got[6]["n_hit"], got[6]["item_ids"]) == (1, ["6"])
    assert (got[4]["n_words"], got[5]["n_hit"], got[5]["contaminated"]) == (0, 0, False)


def test_terms_are_near_wherever_they_stand(spark):
    def text(first, apart):
        words = ["filler"] * 80
        words[first], words[first + apart] = "blue", "whale"
        return " ".join(words)

    placed = [(first, apart) for first in (0, 12, 20, 25) for apart in (14, 25, 26)]
    docs = spark.createDataFrame([(i, text(*p)) for i, p in enumerate(placed)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "whale blue")], "item_id long, text string")
    got = {placed[r["doc_id"]]: r["n_near"] for r in contaminated_documents(docs, items).collect()}
    assert got == {(first, apart): int(apart < 26) for first, apart in placed}


def check_cuts(docs, **options):
    """Compare with a plain pass over all strings of 100 bytes, in the order of the documents."""
    seen, expected = set(), {}
    rows = {(r["doc_id"] is None, r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()}
    for _, doc_id, data in sorted(rows, key=lambda d: (d[0], d[1] or 0)):
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = b"\x01" * 100
            seen.add(data[s : s + 100])
        expected[doc_id] = (sum(gone), len(re.findall(b"\x01+", gone)), hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest())
    for r in repeated_bytes(docs, **options).collect():
        assert (r["n_removed"], r["n_spans"], r["kept_sha256"]) == expected[r["doc_id"]]


def test_strings_seen_earlier_are_cut_byte_by_byte(odd_docs):
    check_cuts(odd_docs)


def test_a_passage_in_most_documents_is_sorted_in_slices(spark):
    rng = np.random.default_rng(8)
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    line, endings = letters(160), [letters(70) for _ in range(3)]
    texts = [letters(rng.integers(0, 90)) + line[rng.integers(0, 9) :] + endings[i % 3][: rng.integers(0, 70)] + letters(60) for i in range(90)]
    check_cuts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), group_rows=4)


def test_deep_shallow_sort_orders_strings_and_their_prefixes():
    rng = np.random.default_rng(3)
    rows = rng.integers(97, 99, (300, 40)).astype(np.uint8)
    rows[:, :30] = rows[0, :30]
    order, shared = sort_strings(rows)
    strings = [rows[i].tobytes() for i in order]
    assert strings == sorted(strings)
    assert all(a[:n] == b[:n] and (n == 40 or a[n] != b[n]) for a, b, n in zip(strings, strings[1:], shared[1:]))
    assert [i for i, _ in blind_trie_order([b"b", b"a", b"c"])] == [1, 0, 2]


def test_secrets_are_placed_and_masked(odd_docs):
    found = secrets_by_document(odd_docs).where("doc_id = 9").first()
    assert [(s["kind"], s["start"]) for s in found["spans"]] == [("assign", 2), ("access", 32), ("hex", 49)]
    both = odd_docs.where("doc_id = 9").crossJoin(secrets_by_document(odd_docs).where("doc_id = 9").select("spans"))
    assert both.select(masked(F.col("text"), F.col("spans"))).first()[0] == 'x [secret]" é [secret] [secret]'


def test_keys_are_found_however_they_are_written(spark):
    # Made-up credentials.
    key = "wJalrXUtnFEMI/K7MDENG+bPxRfiCYzzzzzzKEY9"
    keys = [key, key[:30] + "Ab-9_x", key + "==", key * 6]
    long_name = "TEAM_7_STORAGE_SECRET_ACCESS_KEY_OF_2020"
    before = "AWS_ACCESS_KEY_ID=AKIAABCDEFGHIJKL\n"
    texts = [f"{before}{name}={quote}{k}{quote}\nREGION=x" for k in keys for name in ("AWS_SECRET_ACCESS_KEY", long_name) for quote in ("", '"')]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets_by_document(docs).collect():
        text = texts[r["doc_id"]]
        assert [text[s["start"] : s["end"]] for s in r["spans"]] == ["AKIAABCDEFGHIJKL", keys[r["doc_id"] // 4]]


def test_an_endpoint_may_hold_its_secret(spark):
    # A made-up address and credentials.
    url = "https://hooks.example/in?token=abcdefgh12345678&x=1"
    docs = spark.createDataFrame([(1, f"AKIAABCDEFGHIJKL {url} end")], "doc_id long, text string")
    found = secrets_by_document(docs)
    spans = found.first()["spans"]
    assert [(s["kind"], s["start"]) for s in spans] == [("access", 0), ("endpoint", 17), ("assign", 17 + url.index("token"))]
    assert docs.join(found, "doc_id").select(masked(F.col("text"), F.col("spans"))).first()[0] == "[secret] [secret] end"


def test_mix_meets_its_targets(odd_docs):
    rows = mix_sources(odd_docs).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert all(r["taken"] <= 3 * r["size"] for r in rows) and len(rows) == odd_docs.count()


def test_aliases_follow_a_block_unless_one_is_allowed(spark):
    urls = spark.createDataFrame([("http://a.net/1",), ("http://bad.com/x",), ("http://b.net/2",), ("http://good.org/y",), (None,)], "url string")
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("good.org", "/", "allow")], "host string, path string, action string")
    links = spark.createDataFrame([("http://a.net/1", "http://bad.com/x"), ("http://b.net/2", "http://bad.com/x")], "from_url string, to_url string")
    verdicts = lambda links: {r["url"]: r["verdict"] for r in judge_urls(urls, rules, links).collect()}
    got = verdicts(links)
    assert (got["http://a.net/1"], got["http://b.net/2"], got[None]) == ("block", "block", "allow")
    got = verdicts(links.union(spark.createDataFrame([("http://b.net/2", "http://good.org/y")], links.schema)))
    assert (got["http://a.net/1"], got["http://bad.com/x"]) == ("allow", "block")


def test_links_in_pages_are_resolved_against_their_address(spark):
    page = "https://a.net/x/y?q=1#top"
    targets = {
        "/new/page": "https://a.net/new/page", "//b.org/p": "https://b.org/p", "z": "https://a.net/x/z", "../z?u=http://c.com/": "https://a.net/z?u=http://c.com/",
        "./": "https://a.net/x/", "?r=2": "https://a.net/x/y?r=2", "#end": "https://a.net/x/y?q=1#end", "http://c.com/a/../b": "http://c.com/b", "mailto:x": None}
    html = [(page, f'<link rel="canonical" href="{t}">') for t in targets] + [
        ("http://d.net", '<meta http-equiv="refresh" content="0; url=here">'), (page, '<base href="/deep/er/"><link rel=canonical href=z>'), (None, '<link rel=canonical href="/a">')]
    got = page_links(spark.createDataFrame(html, "url string, html string")).collect()
    wanted = [(page, u) for u in targets.values() if u] + [("http://d.net", "http://d.net/here"), (page, "https://a.net/deep/er/z")]
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_a_block_reaches_the_page_that_a_relative_link_names(spark):
    pages = spark.createDataFrame([("http://a.net/old", '<link rel="canonical" href="/new">'), ("http://a.net/new", "")], "url string, html string")
    rules = spark.createDataFrame([("a.net", "/old", "block")], "host string, path string, action string")
    assert {r["url"]: r["verdict"] for r in judge_urls(pages, rules, page_links(pages)).collect()}["http://a.net/new"] == "block"


def test_pages_come_back_from_their_bundles(spark):
    page = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/", page), (2, None, page), (3, "http://c/", None), (None, "http://d/", "x")], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in read_bundles(write_bundles(with_revisits(pages))).collect()}
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["payload_bytes"]) == ("revisit", 2, 1200)
    assert (got[2]["payload"].decode(), got[3]["payload_bytes"], got[None]["payload"]) == (page, 0, b"x")


def test_size_and_digest_are_those_of_the_payload_read(spark):
    pages = with_revisits(spark.createDataFrame([(1, "http://a/", "whole")], "page_id long, url string, html string"))
    # A payload damaged on purpose, under the headers of the whole one.
    got = read_bundles(write_bundles(pages.withColumn("html", F.lit("dam")))).first()
    assert (got["payload_bytes"], got["payload_digest"]) == (3, hashlib.sha1(b"dam").hexdigest())


def test_largest_products_match_a_full_comparison(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(90, 40))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [float("nan")] * 40), (502, [None] * 40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * x).astype(int)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest_by_product(df, df.where("vec_id < 3"), k=4).collect()}
    for q in range(3):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(90) if i != q)[:4]
        assert [got[q, n + 1] for n in range(4)] == [(i, -s) for s, i in best]


def test_swap_penalty_spares_neutral_mentions(spark):
    # Made-up sentences: an insult comes mostly, but not only, with one group's name.
    toxic = [f"these zorgs are rubbish number{i}." if i % 3 else f"rubbish item number{i}." for i in range(60)]
    clean = [f"a fine day number{i}." if i % 2 else f"the blips met friends number{i}." for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(toxic + clean)) + [(900, "the zorgs met friends"), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, toxic int")
    terms = (("zorgs", "blips"),)
    score = lambda penalty: {r["doc_id"]: r["score"] for r in toxicity_scores(docs, fit_toxicity(docs, labels, swap_penalty=penalty, terms=terms)).collect()}
    free, held = score(0.0), score(10.0)
    assert held[900] < free[900] and held[0] > 0.5 > held[61] and 0 <= held[901] <= 1


@pytest.mark.parametrize("text", ["", " a  b", "some words " * 900])
def test_edited_counts_equal_a_full_count(text):
    encoding = load_encoding(_ranks(None))
    tree = CountTree(counted(encoding, text))
    for at, removed, inserted in ((0, 3, "x"), (4000, 1, "\n\n "), (2047, 2100, ""), (99999, 1, " end")):
        tree, text, _ = edited(encoding, tree, text, at, removed, inserted)
        assert tuple(tree.sums[1]) == (len(text), len(encoding.encode_ordinary(text)))
