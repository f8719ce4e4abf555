"""Compression rules against a plain count of each measure."""

from __future__ import annotations

import base64
import random
import re
import string
from collections import Counter

import zstandard

from tests.llm.conftest import prose
from tokendesk.llm import compression


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_equal_a_plain_count():
    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", "ü", "c ", " ", "\n", "\t", "\x1f", " ", "#", "<", "a b c "]) for _ in range(rng.randint(0, 120)))
        got = compression.measure(text.encode(), zstandard.ZstdCompressor())
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == plain_measures(text)


def test_bands_reject_repetition_and_noise_but_not_prose():
    measure = lambda text: compression.measure(text.encode(), zstandard.ZstdCompressor(level=3))
    rng = random.Random(2)
    noise = " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(100))
    lines = [f"{prose(9, 40)} {i}" for i in range(60)]
    for words in (60, 500, 5000, 50_000):
        assert measure(prose(1, words)).kept
    assert not measure("\n".join(lines)).kept
    assert not measure(noise).kept
    half = prose(1, 4000) + "".join(f" {i % 7}{i // 7 % 9} same tail again" for i in range(3000))
    assert measure(half).bad_share > 0.25


def test_short_noise_is_rejected_and_short_prose_kept():
    """Random letters and base64 characters in 50 and more short words, and everyday sentences made up for the test."""
    measure = lambda text: compression.measure(text.encode(), zstandard.ZstdCompressor(level=3))
    rng = random.Random(6)
    for letters in (string.ascii_letters, string.ascii_letters + string.digits + "+/"):
        for length in (8, 10, 12, 15, 18):
            noise = " ".join("".join(rng.choices(letters, k=length)) for _ in range(52))
            assert not measure(noise).base_failed and not measure(noise).kept
    note = (
        "We walked down to the harbour after lunch because the rain had stopped and the children wanted to see the boats. "
        "An old man was mending a net on the quay, and he told us that the ferry would not leave before six. So we bought "
        "bread, cheese and a few apples at the corner shop and sat on the wall until the wind grew cold. "
    )
    more = (
        "My sister drew the lighthouse in her notebook while I counted gulls. When the bell finally rang, everybody hurried "
        "aboard, and nobody noticed that we had left our umbrella behind under the bench."
    )
    assert len(note) < 512 < len(note + more) < 1024
    assert measure(note).kept and measure(note + more).kept


def test_the_script_does_not_change_the_verdict():
    """The same prose in Latin, Cyrillic, Devanagari and Thai letters, and the same repetition."""
    measure = lambda text: compression.measure(text.encode(), zstandard.ZstdCompressor(level=3))
    for first in (ord("a"), 0x430, 0x915, 0xE01):
        letters = {ord("a") + n: first + n for n in range(26)}
        for words in (60, 150, 500, 2000, 5000, 20_000):
            assert measure(prose(words, words).translate(letters)).kept, (first, words)
        assert not measure("\n".join(f"{prose(9, 40)} {i}" for i in range(60)).translate(letters)).kept


def test_odd_rows(odd_documents, no_documents):
    rows = compression.apply_rules(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    verdicts = {row["doc_id"]: row["kept"] for row in rows}
    assert [verdicts[i] for i in range(9)] == [False, False, False, False, True, True, True, False, False]
    kept = compression.keep_passing(odd_documents)
    assert kept.schema == odd_documents.schema
    assert sorted(row["doc_id"] or -1 for row in kept.collect()) == [-1, 4, 4, 5, 6]
    assert compression.apply_rules(no_documents).count() == compression.keep_passing(no_documents).count() == 0
