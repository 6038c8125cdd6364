"""The corpus jobs and the pipeline on small made-up tables, against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

import corpus_pipeline
from quartier.llm import jobs
from quartier.llm.token_counts import count_trees, load_encoding, recount

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "benchmark": "item_id string, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
RNG = random.Random(9)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(3, 8))) for _ in range(400)]
prose = lambda n: " ".join(RNG.choice(WORDS) for _ in range(n))
ITEMS = [prose(40), prose(13), "Short item", "", None, prose(20)]
LONG = prose(300)
TEXTS = [
    f"{prose(30)} {ITEMS[0].upper()} {prose(9)}", f"{prose(500)} {ITEMS[1]}", "a short-item, here", "short, ITEM!", None, "", " ", LONG, LONG,
    LONG.replace(" ", "  ", 3) + " end", f'Password = "hunter2hunter2" x AKIA{"Q" * 12} {"0af9" * 8} token:short api_key=abc.def-12', f"é {'ab12' * 9} é", prose(2),
]
SOURCES = ["web", "Web", None, "books", "é"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Writes tables; those not given are empty."""
    def write(**rows) -> str:
        path = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(str(path / f"{name}.parquet"))
        return str(path)
    return write


@pytest.fixture(scope="module")
def corpus(folder):
    docs = [(n, t, "en", SOURCES[n % 5], len(t or "")) for n, t in enumerate(TEXTS)]
    return folder(documents=docs + docs[:1], benchmark=[(f"i{n}", t) for n, t in enumerate(ITEMS)])


lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def test_contamination(spark, corpus):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for n, item in enumerate(ITEMS):
        w = words(item)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(f"i{n}")
    want = []
    for n, text in [*enumerate(TEXTS), (0, TEXTS[0])]:
        w, hit, items = words(text), set(), set()
        for window, of in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= of
        want.append((n, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(w)))
    assert sorted(tuple(r)[:6] for r in jobs.benchmark_contamination(spark, corpus).collect()) == sorted(want)


def test_secrets(spark, corpus):
    kinds = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8), ("access", "(AKIA[A-Z0-9]+)", 16), ("hex", "([0-9a-f]+)", 32)]
    for r in jobs.document_secrets(spark, corpus).collect():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, p, least) in enumerate(kinds) for m in re.finditer(p, TEXTS[r.doc_id] or "") if len(m[1]) >= least]
        count = Counter(kind for _, _, kind, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(count[k] for k, _, _ in kinds)
        listed = [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)]
        assert r.base_sha256 == sha(",".join(listed)) and set(listed) <= set(r.spans.split(","))


def test_source_mix(spark, corpus):
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    rows = [*range(len(TEXTS)), 0]
    held = Counter()
    for n in rows:
        held[SOURCES[n % 5]] += sizes[n]
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: n % 3 + 1 for n, s in enumerate(order)}, {}, float(sum(held.values()))
    while True:
        free = [s for s in order if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * held[s]]
        if not over:
            target |= share
            break
        target |= {s: 3.0 * held[s] for s in over}
        left -= sum(target[s] for s in over)
    got = jobs.source_mix(spark, corpus).collect()
    taken = Counter()
    for r in got:
        source = SOURCES[r.doc_id % 5]
        assert (r.size, r.source_size) == (sizes[r.doc_id], held[source]) and abs(r.target - target[source]) < 1e-6
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 1 for s in order)
    assert sorted(map(tuple, got)) == sorted(map(tuple, jobs.source_mix(spark, corpus).collect()))


def test_page_verdicts(spark, folder):
    """A link from one query string says nothing about another; pages without an address are allowed."""
    to = lambda url: f'<link rel="canonical" href="{url}">'
    pages = [
        (1, "http://shop.net/a?ref=a", to("http://x.com/de/1")), (2, "http://shop.net/a?ref=b", ""), (3, "http://x.com/de/1", ""), (4, "http://SHOP.net/a?ref=a#top", None),
        (5, None, to("http://x.com/de/1")), (6, "no address", ""), (7, "https://www.Example.org/es/x", ""), (8, "https://example.org/en/12", ""), (9, "https://a.org", ""),
        (10, "http://org/fr", ""), (11, "http://x.com/fr/", ""), (12, None, "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.page_verdicts(spark, folder(pages=pages)).collect()}
    assert got == {
        1: ("shop.net", "/a", None, "block"), 2: ("shop.net", "/a", None, "allow"), 3: ("x.com", "/de/1", "com/de/", "block"), 4: ("shop.net", "/a", None, "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("www.example.org", "/es/x", "example.org/es/", "block"),
        8: ("example.org", "/en/12", "example.org/en/1", "block"), 9: ("a.org", "", None, "allow"), 10: ("org", "/fr", "org/", "allow"),
        11: ("x.com", "/fr/", "com/fr/", "allow"), 12: ("", "", None, "allow")}


def test_an_edit_encodes_only_its_surroundings(spark):
    encoding = load_encoding(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read())
    assert isinstance(encoding, tiktoken.Encoding)
    edits = [(100, 12, "a changed word"), (5000, 0, "\n 25 more"), (3, 5, "")]
    docs = spark.createDataFrame([(1, prose(3000), edits), (2, None, edits), (3, "x" * 500, [None]), (4, "", None)], "doc_id long, text string, edits array<struct<at:long,removed:long,inserted:string>>")
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in recount(count_trees(docs)).collect():
        now = text[r.doc_id]
        for at, removed, inserted in edits if r.doc_id < 3 else ():
            now = now[:at] + inserted + now[at + removed :]
        assert (r.n_before, r.n_after) == (len(encoding.encode_ordinary(text[r.doc_id])), len(encoding.encode_ordinary(now)))
        assert r.doc_id != 1 or r.n_encoded < 1000


@pytest.mark.parametrize("job", [
    jobs.near_duplicate_documents, jobs.benchmark_contamination, jobs.repeated_passages, jobs.page_verdicts, jobs.document_secrets, jobs.archived_pages, jobs.source_mix,
    jobs.document_toxicity, jobs.nearest_embeddings, jobs.embedding_clusters, jobs.tokenizer_alignment, jobs.simhash_documents, corpus_pipeline.run], ids=lambda j: j.__name__)
def test_empty_tables(spark, folder, job):
    assert job(spark, folder()).collect() == []


def test_pipeline_keeps_clean_documents(spark, folder):
    """Toxic texts, copies and benchmark passages go, secrets are masked; a null text and a repeated row do no harm."""
    clean = [prose(120) for _ in range(60)]
    toxic = [f"{prose(20)} vile rotten scum number{n} {prose(5)}" for n in range(30)]
    edited = clean[0].split()
    edited[60] = "edited"
    rows = [*clean, *toxic, clean[1], " ".join(edited), f"{prose(10)} {ITEMS[0]}", f"{prose(100)} password = hunter2hunter2", None]
    docs = [(n, t, "en", "web", len(t or "")) for n, t in enumerate(rows)]
    tables = folder(documents=docs + docs[5:6], benchmark=[("i", ITEMS[0])], labels=[(n, 1, int(n >= 60)) for n in range(0, 90, 2)])
    kept = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, tables).cache()
        left[name] = Counter(r.doc_id for r in kept.collect())
    first = left["toxicity"]
    assert not {n for n in first if 60 <= n < 90} and {*range(60), *range(90, 95)} <= set(first)
    assert set(left["near duplicates"]) == {*range(60), 92, 93, 94} and max(left["near duplicates"].values()) == 1
    assert set(left["benchmark decontamination"]) == {*range(60), 93, 94}
    assert set(left["secret scan"]) == {*range(60), 93, 94}
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {*range(60), 93} and "hunter2" not in texts[93] and texts[7] == clean[7]
