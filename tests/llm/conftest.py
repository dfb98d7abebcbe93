import os
from pathlib import Path

import pytest

# Python workers import the library too, wherever the tests are started from.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, pos string, key string, lines string, row string"

PROSE = "The old mill by the river was built for the people of the town and it is still in use today with all its wheels. "


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with extra columns whose names the operators use themselves."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, "p", "k", "l", "r") for i, t in zip(ids, texts)], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, very long, repeated, beyond ASCII."""
    return [None, "", " \n\t", PROSE * 3, PROSE * 3, "x" * 20_000, "один два три 🙂 " * 10, "a\n" * 500, "Short.\n\n", PROSE * 400]
