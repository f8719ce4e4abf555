"""Packing: ids equal the tokenizer's own, and slots tile the sequences."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tokendesk.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no vocabulary")


@needs_tokenizer
def test_word_ids_equal_ids_of_whole_texts():
    tokenizer, words = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER)
    odd = ["Don't STOP, it's 12.5% ÉTÉ!!", "á é, x y\x1cz <|endoftext|> <|ENDOFTEXT|>!", "ΟΔΟΣ ß İstanbul ﬁn ...", "漢字 かな 123abc's 'll", "wait...|| !?", ""]
    odd += ["EVDEKİ. İ. İ, AİLESİ! İstanbul'daKİ? Kİ|", "Ǆ. ŉ. Ω! ẞ, ᾈ."]
    for text in [*odd, prose(4, 500)]:
        ids = b"".join(words[word] for word in text.encode().split())
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [(space, i) for i, space in enumerate(free) if space >= length]
        if fits:
            free[min(fits)[1]] -= length
        else:
            free.append(capacity - length)
    return len(free)


def test_plan_equals_best_fit_over_single_pieces():
    rng = random.Random(3)
    for capacity in (7, 20, 64):
        for _ in range(30):
            lengths = [min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(rng.randint(1, 200))]
            used = defaultdict(list)
            runs = packing.plan_slots(Counter(lengths), capacity)
            for length, _, pieces, first, each, offset in runs:
                for nth in range(pieces):
                    used[first + nth // each].append((offset + nth % each * length, length))
            assert sorted(length for slots in used.values() for _, length in slots) == sorted(lengths)
            for slots in used.values():
                ends = [0, *(start + length for start, length in sorted(slots))]
                assert [start for start, _ in sorted(slots)] == ends[:-1] and ends[-1] <= capacity
            assert len(used) == best_fit_decreasing(lengths, capacity)


@needs_tokenizer
def test_odd_rows_round_trip(odd_documents, no_documents):
    pieces = packing.tokenized_pieces(odd_documents, TOKENIZER, capacity=512)
    rows = packing.best_fit(pieces, ["doc_id", "piece"], 512).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [row["text"] or "" for row in odd_documents.collect()]
    expected = sorted(tuple([*tokenizer.encode(text, add_special_tokens=False).ids, 1]) for text in texts)
    assert sum(row["length"] for row in rows) == sum(map(len, expected))
    places = defaultdict(list)
    for row in rows:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
        assert row["start"] == row["piece"] * 512 and row["length"] == len(row["ids"]) // 4
    for slots in places.values():
        assert sum(length for _, length in slots) == max(offset + length for offset, length in slots) <= 512
        assert len(set(slots)) == len(slots)
    long = sorted((row for row in rows if row["doc_id"] == 6), key=lambda row: row["piece"])
    assert tuple(np.frombuffer(b"".join(row["ids"] for row in long), "<u4").tolist()) in expected
    assert packing.best_fit(packing.tokenized_pieces(no_documents, TOKENIZER), ["doc_id"]).count() == 0
