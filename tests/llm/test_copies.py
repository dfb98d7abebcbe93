"""Operators that compare documents with each other, against plain Python versions."""

import random

import numpy as np

from snapmart.llm import line_runs, sentence_spans, simhash
from tests.llm.conftest import PROSE


def removed_lines(texts, min_chars):
    """Lines in a run that an earlier, not overlapping place holds too; all runs are tried."""
    seqs = [[x.strip() for x in t.split("\n") if x.strip()] for t in texts]
    runs = [
        (doc, a, tuple(q[a:b]))
        for doc, q in enumerate(seqs)
        for a in range(len(q))
        for b in range(a + 1, len(q) + 1)
        if sum(map(len, q[a:b])) >= min_chars
    ]
    first = {}
    for doc, a, run in runs:
        first.setdefault(run, (doc, a))
    gone = [set() for _ in seqs]
    for doc, a, run in runs:
        if first[run][0] != doc or a >= first[run][1] + len(run):
            gone[doc].update(range(a, a + len(run)))
    return {doc: len(x) for doc, x in enumerate(gone)}


def test_line_runs(make_docs):
    rng = random.Random(5)
    lines = ["ab", "cd ef", "the quick brown", "x", "y z", "", "a line of more than thirty characters"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 20))) for _ in range(30)]
    got = {r.doc_id: r.n_removed for r in line_runs.without_repeated_lines(make_docs(texts), 30).select("row.doc_id", "n_removed").collect()}
    assert got == removed_lines(texts, 30)


def test_line_runs_of_repeated_rows(make_docs):
    text = "\n".join(["a" * 5, "b" * 5, "c" * 20, "d" * 20])
    docs = make_docs([text, text, text, text, text], [1, 1, 2, None, None])
    got = line_runs.without_repeated_lines(docs, 50).select("row.doc_id", "n_removed").collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 4), (9, 4), (9, 4)]


def test_cleaned_documents(make_docs):
    long_line = "This line has more than fifty characters, as lines of prose do."
    docs = make_docs([f"a\n\n{long_line}\nb", f"{long_line}\nc", long_line, None, "", long_line], [1, 2, 3, 4, None, None])
    cleaned = line_runs.cleaned_documents(docs)
    assert cleaned.columns == docs.columns
    assert {(r.doc_id, r.text) for r in cleaned.collect()} == {(1, f"a\n\n{long_line}\nb"), (2, "c"), (4, None), (None, "")}
    assert line_runs.cleaned_documents(docs.limit(0)).count() == 0


def test_sentence_spans(make_docs):
    passage = "One two three four five six. Seven eight nine ten eleven twelve thirteen! Fourteen fifteen sixteen seventeen eighteen nineteen twenty twentyone?"
    texts = [f"Own start. {passage} Own end.", f"Another. {passage} Rest.", passage, None, "", "w " * 60, "w " * 60 + "z"]
    got = {r.doc_id: r.text for r in sentence_spans.sentence_report(make_docs(texts)).collect()}
    assert got[0] == texts[0] and got[1] == "Another. Rest." and got[2] == "" and got[3] is None and got[4] == ""


def test_equal_short_hashes_cut_nothing_more(make_docs, monkeypatch):
    passage = "one two three four five six seven eight nine ten. " * 2 + "and eleven more. "
    other = "red green blue white black grey pink brown gold teal. " + "he she it we you they who what that this. "
    docs = make_docs([passage + "first.", other + "second.", passage + "third."])
    runs = lambda: sorted(map(tuple, sentence_spans.repeated_runs(docs).collect()))
    texts = lambda: {r.doc_id: r.text for r in sentence_spans.sentence_report(docs).collect()}
    n_runs, expected = len(runs()), texts()
    monkeypatch.setattr(sentence_spans, "SHORT_HASH", 0)
    assert len(runs()) > n_runs and texts() == expected
    assert expected[1].endswith("second.") and expected[2] == "third."


def test_passages_inside_long_sentences(make_docs):
    # Made-up words; the number of words before the passage differs.
    passage = " ".join(f"shared{i * i}" for i in range(50))
    texts = [f"{'a b c d e f g h i j k l '[: 2 * n]}{passage} end{n}" for n in range(12)]
    texts += ["one " + "again " * 50 + "two", "three four " + "again " * 55 + "five"]
    got = {r.doc_id: r.text for r in sentence_spans.sentence_report(make_docs(texts)).collect()}
    assert got[0] == texts[0]
    for n in range(1, 12):
        assert got[n].count("shared") < 25 and got[n].endswith(f"end{n}")
    assert got[13].count("again") < 25 and got[13].startswith("three four ") and got[13].endswith("five")


def test_fingerprints_and_groups(make_docs, odd_texts):
    words = PROSE.split()
    rng = random.Random(3)
    near = [" ".join(rng.choice(words) if rng.random() < 0.02 else w for w in words * 4) for _ in range(60)]
    docs = make_docs([*odd_texts, *near])
    for limit in (4000, 2):
        rows = simhash.near_copies(docs, bucket_limit=limit).collect()
        ids = [r.doc_id for r in rows]
        prints = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
        root = {i: i for i in ids}
        for _ in ids:
            before = dict(root)
            for i, p in zip(ids, prints):
                root[i] = min(root[ids[j]] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 3))
            if root == before:
                break
        assert {r.doc_id: r.component_id for r in rows} == root
    assert simhash.fingerprint_of(b"") == 0
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_one_of_each(make_docs):
    docs = make_docs([PROSE * 2, PROSE * 2, PROSE * 2, "", None, "other words here entirely"], [4, 3, 3, 9, None, 5])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 5, 9]


def test_masks_cover_every_triple():
    masks = np.array(simhash.covering_masks(), np.int64).view(np.uint64)
    bits = [np.uint64(1 << i) for i in range(64)]
    for a in range(64):
        for b in range(a, 64):
            for c in range(b, 64):
                assert not (masks & (bits[a] | bits[b] | bits[c])).all()
