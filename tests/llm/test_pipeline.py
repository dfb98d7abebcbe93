"""The whole chain from raw documents to packed sequences."""

import random

import corpus_pipeline
from snapmart.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string"


def prose(seed):
    """Made-up text with enough stop words to pass for prose."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and"]) if i % 4 == 0 else f"word{rng.randrange(10**6)}" for i in range(80))


def packed_ids(spark, docs, items):
    folder = new_run_folder(spark, "pipeline-test")
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", "r") for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())


def test_chain_keeps_each_good_text_once(spark):
    item = " ".join(prose(9).split()[:12])
    docs = [
        (0, prose(0)),
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(0)),
        (3, prose(0).replace(" ", "  ", 1)),
        (4, f"{prose(4)} {item} {prose(5)}"),
        (5, None),
        (6, ""),
        (7, "### " * 50),
        (8, prose(8) + "\n" + prose(1)),
    ]
    assert packed_ids(spark, docs, [(1, item), (2, None)]) == [0, 1, 8]


def test_chain_of_nothing(spark):
    assert packed_ids(spark, [], []) == []
