"""Operators that arrange or learn from the whole corpus."""

import os
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from snapmart.llm import packing, sharding, toxicity


def test_packed_pieces_rebuild_the_tokens(make_docs, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*odd_texts, " a\n b\t\tc ", "it's  'll\r\n x  <|endoftext|>", "a<|endoftext|> b <|endoftext|><|endoftext|>\n\n c <|endoftext|"]
    rows = packing.packed(make_docs(texts), sequence_tokens=64, rounds=30).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.piece):
            assert r.start == at and (r.piece == 0 or r.length == 64)
            assert r.ids_crc32 == packing.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_plan_holds_every_length():
    rng = np.random.default_rng(1)
    lengths = Counter(rng.integers(1, 100, 5000).tolist())
    fillings = packing.plan(lengths, 100, 50)
    held = Counter()
    for f in fillings:
        assert sum(a * n for a, n in f.pieces) <= 100
        for a, n in f.pieces:
            held[a] += n * f.sequences
    assert held == lengths
    total = sum(a * n for a, n in lengths.items()) / 100
    assert sum(f.sequences for f in fillings) <= 1.02 * total + 1
    assert packing.plan({}, 100) == []


def test_shards_fit(make_docs, odd_texts):
    texts = [*odd_texts, *("x" * n for n in range(300))]
    rows = sharding.shard_report(make_docs(texts), 2000).collect()
    assert len(rows) == len(texts)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    for prefix, members in shards.items():
        assert sum(r.bytes for r in members) == members[0].shard_bytes
        assert members[0].shard_bytes <= 2000 or len(members) == 1
        # Prefixes don't contain each other, and no two shards could have stayed one.
        assert not any(o != prefix and o.startswith(prefix) for o in shards)
        if prefix:
            parent = [r for o, m in shards.items() if o.startswith(prefix[:-1]) for r in m]
            assert sum(r.bytes for r in parent) > 2000
    assert sharding.shard_report(make_docs(texts).limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults mark the toxic rows; a third of those stays unconfirmed.
    rng = np.random.default_rng(0)
    plain, insults = [f"w{i}" for i in range(300)], ["grobble", "snark", "zilch"]
    truth = rng.random(1200) < 0.2
    texts = [" ".join([*rng.choice(plain, 40), *(rng.choice(insults, 2) if t else [])]) for t in truth]
    docs = spark.createDataFrame([*enumerate(texts), (5000, None), (None, "snark")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t and i % 3 > 0)) for i, t in enumerate(truth.tolist())], "doc_id long, toxic int")
    rows = toxicity.toxicity_report(docs, labels, prior=0.2).collect()
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 1200]
    assert len(held) > 100 and len(rows) == 1202
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert toxicity.train(docs, labels.limit(0)).weights == {}
    # Many small blocks, repeated ids and another column order change little.
    repeated = docs.union(docs.filter("doc_id = 3")).select("text", "doc_id")
    model = toxicity.train(repeated, labels, prior=0.2, block_rows=250)
    assert np.mean([(model.score(t.encode()) >= toxicity.THRESHOLD) == truth[i] for i, t in enumerate(texts)]) > 0.97


def test_toxicity_gradients():
    rng = np.random.default_rng(1)
    some = lambda n: toxicity.Rows.of([rng.choice(6, rng.integers(0, 5), replace=False).tolist() for _ in range(n)])
    confirmed, unlabelled, theta = some(30), some(70), rng.normal(size=7)
    toxic, of_toxic, clean, of_clean = toxicity.risks(theta, confirmed, unlabelled, 0.3)
    for i in range(7):
        moved = toxicity.risks(theta + 1e-6 * np.eye(7)[i], confirmed, unlabelled, 0.3)
        assert abs((moved[0] - toxic) / 1e-6 - of_toxic[i]) < 1e-4 and abs((moved[2] - clean) / 1e-6 - of_clean[i]) < 1e-4
    # Dealing keeps every row with its words.
    parts = unlabelled.dealt(4, rng)
    words = lambda r: [tuple(sorted(r.column[r.row == i])) for i in range(r.n)]
    assert sorted(sum(map(words, parts), [])) == sorted(words(unlabelled))
