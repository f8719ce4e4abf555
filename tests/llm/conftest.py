"""Small made-up documents that exercise odd rows."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, kept string, score string, component_id string"


def prose(seed: int, words: int) -> str:
    """Made-up prose: random words from a fixed vocabulary, in sentences and lines."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    return " ".join(rng.choice(stems) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, repeated and very long texts, a null id, and columns named like results."""
    texts = [None, "", " \t\n", "one", prose(1, 300), prose(1, 300), prose(2, 60_000), "spam spam " * 400, "é" * 5000]
    rows = [(i, text, "x", None, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, prose(3, 80), None, None, None)], DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
