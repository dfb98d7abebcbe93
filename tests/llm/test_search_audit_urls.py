"""Ranked search, the source audit and URL rules against plain versions of the same rules."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from snapmart.llm import ranked_search, source_audit, url_filters
from snapmart.llm.url_filters import Rule

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(pattern, text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]


def random_texts(n, words=60, seed=3):
    """Made-up texts with a few common and many rare words."""
    rng = np.random.default_rng(seed)
    names = [f"{'AbÉж'[i % 4]}w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(words)]
    weights = 1 / np.arange(1, words + 1)
    return [" ".join(rng.choice(names, rng.integers(1, 40), p=weights / weights.sum())) for _ in range(n)]


def plain_search(docs, items, results):
    terms = {i: Counter(terms_of(WORDS, t)) for i, t in docs}
    terms = {i: t for i, t in terms.items() if t}
    n_docs, total = len(terms), sum(sum(t.values()) for t in terms.values())
    holding = Counter(w for t in terms.values() for w in t)
    out = []
    for item, text in items:
        scores = []
        for i, t in terms.items():
            m = 75 + 25 * sum(t.values()) * n_docs // total
            score = 0
            for w in terms_of(WORDS, text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                score += weight * (1_000_000_000 * t[w] // (1000 * t[w] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:results], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [10, 4096])
def test_search_equals_scoring_everything(spark, make_docs, odd_texts, monkeypatch, block_terms):
    # Small pieces, so that blocks are built and skipped.
    monkeypatch.setattr(ranked_search, "PIECE_CELLS", 2_000)
    texts = [*odd_texts, *random_texts(600), *["Copy of one text"] * 30]
    items = [(1, texts[20]), (2, texts[30] + " " + texts[31]), (3, "copy, COPY! one"), (4, None), (5, "nowhere"), (6, "the mill 🙂")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.ranked_documents(make_docs(texts).coalesce(2), queries, results=7, block_terms=block_terms)
    assert sorted(map(tuple, found.collect())) == plain_search(list(enumerate(texts)), items, 7)
    assert ranked_search.ranked_documents(make_docs(texts).limit(0), queries).count() == 0
    assert ranked_search.ranked_documents(make_docs(texts), queries.limit(0)).count() == 0


def test_search_names_documents_without_id(make_docs, spark):
    queries = spark.createDataFrame([(None, "apple")], "item_id int, text string")
    rows = ranked_search.ranked_documents(make_docs(["apple", "apple", "pear"], [4, None, None]), queries).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in rows] == [(None, 1, None), (None, 2, 4)]


def test_blocks_are_skipped(monkeypatch):
    """The summaries keep most documents from being scored."""
    rng = np.random.default_rng(1)
    terms = {b"%d" % i: i for i in range(40)}
    queries = ranked_search.Queries([1], terms, [(np.array([0, 1, 2]), np.array([1, 1, 1]))])
    search = ranked_search.Search(queries, ranked_search.Statistics(1, 1, np.ones(40, np.int64)), 5)
    gains = rng.integers(1, 100, (2000, 40)) * (rng.random((2000, 40)) < 0.2)
    search.add(np.arange(1000), gains[:1000])
    assert search.candidates(gains[1000:]).sum() < 500
    search.add(np.arange(1000, 2000), gains[1000:])
    scores = gains[:, :3].sum(axis=1)
    assert search.best[0][1].tolist() == np.lexsort((np.arange(2000), -scores))[:5].tolist()


def plain_audit(rows, min_documents, top):
    counts, groups = defaultdict(Counter), defaultdict(set)
    holding = defaultdict(Counter)
    for text, lang, source in rows:
        words = Counter(terms_of(LETTERS, text))
        groups[lang or ""].add(source or "")
        holding[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    out = []
    for lang, sources in groups.items():
        kept = [w for w, n in holding[lang].items() if n >= min_documents]

        def shares(counter):
            total = sum(counter[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 1_000_000_000 * (counter[w] + 5) // total for w in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        pairs, marks = defaultdict(list), defaultdict(list)
        for a, b in permutations(sources, 2):
            pairs[a].append((-sum(abs(p[a][w] - p[b][w]) for w in kept), b))
        for s in sources:
            marks[s] = [(whole[w] - p[s][w], w) for w in kept if counts[lang, s][w] and p[s][w] > whole[w]]
        for part, found, limit in (("pair", pairs, None), ("term", marks, top)):
            for s, values in found.items():
                ordered = sorted(values, key=lambda v: (v[0], v[1].encode()))[:limit]
                out += [(lang, s, part, item, -v, rank) for rank, (v, item) in enumerate(ordered, 1)]
    return sorted(out)


def test_audit_equals_plain_counts(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(source_audit, "COUNTED_WORDS", 50)
    rng = np.random.default_rng(5)
    texts = [*random_texts(300), *["one copied text"] * 40, *odd_texts]
    langs, sources = ["en", "de", None], ["a", "b", "c", "d", None]
    rows = [(t, langs[rng.integers(3)], sources[rng.integers(5)]) for t in texts]
    rows += [(None, "fr", "x"), ("", "fr", "y"), ("zu kurz", "nl", "z")]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    found = source_audit.source_report(docs, min_documents=4, top_terms=6)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, 4, 6)
    assert source_audit.source_report(docs.limit(0)).count() == 0


def test_shares_beyond_long_products(spark):
    count, total = 3 * 10**12, 10**13
    got = spark.range(1).select(source_audit.share(*(source_audit.F.lit(v) for v in (count, total, 7)))).first()[0]
    assert got == 1 + 1_000_000_000 * (count + 5) // (total + 35)


def plain_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)
    return (host, path, best.host + best.path, best.verdict) if best else (host, path, None, "allow")


def test_url_rules_equal_trying_each(spark, monkeypatch):
    rules = [Rule("net", "/", "block"), Rule("a.net", "/en/", "allow"), Rule("b.com", "", "block"), Rule("b.com", "/é", "allow")]
    hosts = ["net", "a.net", "x.a.net", "xa.net", "A.NET", "b.com", "w.b.com", "b.com.", "é.b.com", "", "a.net:80", "x" * 5000]
    paths = ["", "/", "/en/", "/en", "/EN/", "/é/x", "?a=/en/", "#/en/", "/en/\n://b.com/", "/" * 5000]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "b.com/", "://b.com", "x://y://b.com/"]
    pages = spark.createDataFrame([(u, "h", "r") for u in urls], "url string, host string, rule string")
    found = url_filters.judged_urls(pages, rules).select("row.url", "host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == [(u, *plain_verdict(u, rules)) for u in urls]
    assert url_filters.allowed_pages(pages, rules).count() == sum(r.verdict == "allow" for r in found)
    assert url_filters.judged_urls(pages, []).filter("rule is not null or verdict = 'block'").count() == 0
    assert url_filters.judged_urls(pages.limit(0), rules).count() == 0
    with pytest.raises(ValueError):
        url_filters.publish_rules(spark, [Rule("a", "/", "perhaps")])


def test_equal_digests_are_told_apart(monkeypatch, spark):
    """With a digest of two values nearly every lookup collides."""
    monkeypatch.setattr(url_filters, "xxh64_intdigest", lambda text: len(text) % 2)
    rules = [Rule(f"h{i}.org", f"/{i}", "block") for i in range(40)]
    name, count, shapes = url_filters.publish_rules(spark, rules)
    urls = [(f"h{i}.org", f"/{i}") for i in range(60)]
    array = url_filters.opened(name, count)
    places = url_filters.longest_rules(array, shapes, *map(list, zip(*urls)))
    assert [array.text(p).decode() if p >= 0 else None for p in places] == [h + p if i < 40 else None for i, (h, p) in enumerate(urls)]
