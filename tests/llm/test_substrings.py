"""Repeated passages against a search of all windows in order."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.conftest import DOCUMENTS, prose
from tokendesk.llm import substrings


def searched(rows: list[tuple], window: int) -> list[tuple]:
    """The words that stay, by remembering every window from the smallest id on."""
    seen, found = set(), []
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            own = tuple(words[at : at + window])
            if own in seen:
                gone.update(range(at, at + window))
            seen.add(own)
        kept = [word for at, word in enumerate(words) if at not in gone]
        found.append((doc_id, len(words), len(gone), b" ".join(kept).decode()))
    return found


def test_kept_words_equal_a_search_of_all_windows(spark, monkeypatch):
    """Copies, shared passages, passages repeated within a text, runs of one word, over many slices and ranges."""
    monkeypatch.setattr(substrings, "SLICE_BYTES", 3000)
    monkeypatch.setattr(substrings, "RANGE_BYTES", 10_000)
    rng = random.Random(4)
    passages = [prose(seed, rng.randint(15, 60)) for seed in range(8)]
    texts = [" ".join(rng.choice([*passages, prose(100 + n, 40), "é   x"]) for _ in range(rng.randint(0, 9))) for n in range(120)]
    texts += ["spam " * 90, "spam\tspam\n" * 30, *texts[:15], None, "", " \n"]
    rng.shuffle(texts)
    rows = [(n * 3 - 50, text) for n, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in rows], DOCUMENTS).repartition(4)
    got = substrings.without_repeats(docs).collect()
    assert sorted((row["doc_id"], row["n_words"], row["n_removed"], row["text"]) for row in got) == searched(rows, 20)
    for row in got:
        spans = [tuple(span) for span in row["spans"] or []]
        assert sum(last - first for first, last in spans) == row["n_removed"]
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_hashes_of_windows_of_any_length():
    words = np.random.default_rng(1).integers(0, 2**63, 70).astype(np.uint64)
    for window in (1, 2, 3, 5, 20, 31, 64, 70):
        powers = [pow(substrings.BASE, window - 1 - at, 2**64) for at in range(window)]
        direct = [sum(int(w) * p for w, p in zip(words[at : at + window], powers, strict=True)) % 2**64 for at in range(70 - window + 1)]
        assert substrings.rolling_hashes(words, window).tolist() == direct
    assert len(substrings.rolling_hashes(words[:3], 20)) == 0


def test_odd_rows(spark, odd_documents, no_documents):
    """Repeated rows are one document; another text with the same id is a document of its own."""
    got = substrings.without_repeats(odd_documents).collect()
    assert len(got) == odd_documents.count()
    by_id = {row["doc_id"]: row for row in got}
    assert by_id[None]["n_removed"] == by_id[0]["n_words"] == by_id[6]["n_removed"] == 0
    assert by_id[4]["n_removed"] == 0 and by_id[5]["n_removed"] == 300 and by_id[5]["text"] == ""
    passage = prose(9, 30)
    versions = spark.createDataFrame([(1, passage), (1, passage), (1, f"{passage} more"), (2, passage)], "doc_id int, text string")
    removed = sorted(row["n_removed"] for row in substrings.without_repeats(versions).collect())
    assert removed in ([0, 0, 30, 30], [0, 30, 30, 30])
    assert substrings.without_repeats(no_documents).count() == 0
