"""Operators that judge or measure each text, against plain Python versions."""

import hashlib
import os
import re
import time
from collections import Counter

from tokenizers import Tokenizer, models, pre_tokenizers

from snapmart.llm import disclosure, overlap, quality, token_counts
from tests.llm.conftest import PROSE


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(make_docs, odd_texts):
    texts = [*odd_texts, "a b c d e f g h " * 2, "one # two | <three>", PROSE.replace(" ", "\n")]
    got = {r.doc_id: tuple(r) for r in quality.quality_report(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i][1:6] == measured(text), text[:50]
        n, _, _, _, repeated = measured(text)
        assert got[i][6] == (n < 20 or 100 * repeated > 30 * n)


def test_quality_keeps_prose_and_columns(make_docs):
    docs = make_docs([PROSE, "%%% ### " * 30, None], [5, 6, None])
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [5]
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_short_repeated_lines_are_no_reason_to_drop(make_docs):
    other = "A second line with words of its own, for the reader to see that the text is more than a copy of one line."
    docs = make_docs([f"Next\n{PROSE}\nNext\nNext", f"{PROSE}\n{PROSE}\n{other}"])
    assert [r.doc_id for r in quality.good_documents(docs).collect()] == [0]


def test_reports_are_filtered_without_measuring_again(make_docs):
    report = quality.quality_report(make_docs([PROSE, "%%% ### " * 30, *(f"{PROSE} {i}" for i in range(20))]))
    began = time.monotonic()
    assert [r.doc_id for r in report.filter("not kept").collect()] == [1]
    assert report.filter("n_words > 20 and not base_failed").count() == 21
    assert time.monotonic() - began < 60


def test_stop_words_of_known_languages(spark):
    # Made-up words; only the first text has a stop word, written in capitals.
    words = " ".join(f"woord{i}" for i in range(30))
    texts = [(1, "THE " + words, "en"), (2, words, "en"), (3, words, "nl"), (4, words, None)]
    assert [r.doc_id for r in quality.good_documents(spark.createDataFrame(texts, "doc_id long, text string, lang string")).orderBy("doc_id").collect()] == [1, 3]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdecimal()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        double = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(double) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data(make_docs, odd_texts):
    # Made-up addresses and numbers.
    texts = [
        *odd_texts,
        "é🙂 jo@example.org or a@b.c_d@e.f, call +49 (30) 123456-78",
        "1.2.3.4.5.6.7.8 1.2.3.999 001.002.003.0255",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 12345678901234567890",
        "4" * 3000 + "@",
    ]
    got = {r.doc_id: r for r in disclosure.disclosure_report(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        spans = [
            f"{kind}:{m.start()}:{m.end()}"
            for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "")
            if valid(kind, m[0])
        ]
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (spans, got[i])
        assert got[i].spans == ",".join(spans)


def test_terms_that_reveal_a_value(make_docs):
    # A made-up person whose rare nickname always stands beside the address.
    fillers = [" ".join(f"word{c}{d}" for d in "abcdef") for c in "ghijkl"]
    texts = [f"{x.replace('word', 'q')} write to Zorblax at jo@example.org about the mill" for x in fillers] + [PROSE] * 30
    rows = disclosure.disclosure_report(make_docs(texts)).collect()
    for r in rows:
        terms = {texts[r.doc_id][int(a) : int(b)] for k, a, b in (s.split(":") for s in r.spans.split(",") if s) if k == "term"}
        assert ("Zorblax" in terms) == (r.doc_id < len(fillers))
        assert "the" not in terms


def test_revealing_terms_far_from_the_value(make_docs):
    # A made-up person whose rare nickname also stands far from the address.
    fillers = [" ".join(f"q{c}{d}" for d in "abcdef") for c in "ghijkl"]
    texts = [f"{x} write to Zorblax at jo@example.org about the mill" for x in fillers]
    texts = [f"{texts[0]} {PROSE * 2} ZORBLAX", *texts[1:], PROSE * 300, "Zorblax without the address"]
    for r in disclosure.disclosure_report(make_docs(texts)).collect():
        spans = [s.split(":") for s in r.spans.split(",") if s]
        found = [texts[r.doc_id][int(a) : int(b)] for kind, a, b in spans if kind == "term"]
        want = ["Zorblax", "ZORBLAX"] if r.doc_id == 0 else ["Zorblax"] * (r.doc_id < len(fillers))
        assert [x for x in found if x.lower() == "zorblax"] == want


def test_protected_documents(make_docs):
    # Made-up addresses, numbers and a made-up person with a rare nickname.
    fillers = [" ".join(f"q{c}{d}" for d in "abcdef") for c in "ghijkl"]
    named = [f"🙂 {x} write to Zorblax at jo@example.org about the mill" for x in fillers]
    plain = [f"{PROSE}They write about it."] * 30
    texts = [*named, named[0], "call +49 (30) 123456-78, or 4111 1111 1111 1111", None, "", *plain]
    docs = make_docs(texts, [0, 1, 2, 3, 4, 5, 0, *range(7, len(texts))])
    kept = disclosure.protected_documents(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id, r.text, r.row) for r in kept.fillna("none", "text").collect())
    hidden = [f"🙂 {x} write to [private] at [email] about the mill" for x in fillers]
    want = [*hidden, hidden[0], "call [phone], or [card]", "none", "", *plain]
    assert got == sorted((i, t, "r") for i, t in zip([0, 1, 2, 3, 4, 5, 0, *range(7, len(texts))], want))
    removed = {r.doc_id: r.text for r in disclosure.protected_documents(docs, {}).collect()}
    assert removed[7] == "call , or " and removed[1] == f"🙂 {fillers[1]} write to  at  about the mill"


def test_benchmark_overlap(make_docs, spark):
    item = "Red green BLUE one two three four five six seven eight nine"
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "tiny item"), (9, None), (10, "..."), (None, "no id")], "item_id long, text string")
    texts = [f"x {item.lower()} y", "red green blue one two three four five six seven", "red green blue one two", "a tiny, ITEM", None, "", "no id"]
    for block_words in (3, 1000):
        found = overlap.with_overlap(make_docs(texts), benchmark, block_words=block_words).select("row.doc_id", "overlap").collect()
        got = {r.doc_id: (r.overlap.n_words, r.overlap.hits, r.overlap["items"]) for r in found}
        assert got[0] == (14, [1, 13], [7]) and got[1] == (10, [0, 10], [7]) and got[3] == (3, [1, 3], [8])
        assert got[2] == (5, [], []) and got[4] == got[5] == (0, [], []) and got[6] == (2, [], [])
    clean = overlap.clean_documents(make_docs(texts), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 4, 5, 6]
    assert overlap.overlap_report(make_docs(texts), benchmark.limit(0)).filter("contaminated").count() == 0


def test_token_counts_equal_the_tokenizer(make_docs, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES_FILE)
    tokenizer = Tokenizer(models.Unigram(token_counts.read_pieces(path), 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = [*odd_texts, "  a  b ", "日本語 テスト🙂", "▁▁x▁", "<s> <0x41>", "aaaaaaaaa bbbbbbbb"]
    got = {r.doc_id: r.n_tokens for r in token_counts.token_report(make_docs(texts)).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
