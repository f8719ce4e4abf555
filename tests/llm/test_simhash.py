"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.conftest import prose
from tokendesk.llm import simhash


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat sat on the cat sat on the MAT"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), seed=42) for i in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == expected
    assert simhash.fingerprint(b"two words", 4) % 2**64 == xxh64_intdigest("two words", seed=42)
    assert simhash.fingerprint(b" \n", 4) == 0


def test_groups_equal_all_pairs(spark, monkeypatch):
    """Random, biased and densely clustered fingerprints, with buckets that must be cut into blocks."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 40)
    rng = random.Random(1)
    prints = [rng.getrandbits(64) & rng.getrandbits(64) for _ in range(150)]
    for center in prints[:3]:
        prints += [center ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) % 2**64 for _ in range(150)]
    prints += prints[:40]
    values = np.array([p % 2**64 for p in prints], np.uint64)
    label = list(range(len(values)))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    while (new := [min(label[j] for j in np.flatnonzero(row)) for row in near]) != label:
        label = new
    rows = [(i, int(v)) for i, v in enumerate(values.view(np.int64))]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long"), 4)
    assert {row["doc_id"]: row["component_id"] for row in got.collect()} == dict(enumerate(label))


def test_thresholds_always_cover_the_distance():
    for n in (0, 10, 10**6, 10**12):
        both = np.full((64, 64), n / 4) + np.diag(np.full(64, n / 4))
        for parts in range(1, 6):
            groups = simhash.group_bits(both, n, parts)
            assert sorted(bit for group in groups for bit in group) == list(range(64))
            _, radii = simhash.allot_radii(groups, np.full(64, 0.5), n, 4)
            assert sum(2 * radius + 1 for radius in radii if radius >= 0) >= 5


def test_odd_rows(odd_documents, no_documents):
    prints = simhash.fingerprints(odd_documents, 4)
    got = [(row["doc_id"], row["component_id"]) for row in simhash.near_duplicates(prints, 4).collect()]
    assert len(got) == odd_documents.count()
    assert dict(got) | {None: None} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, None: None}
    assert simhash.near_duplicates(simhash.fingerprints(no_documents, 4), 4).count() == 0


def test_edited_copy_joins_its_original(spark):
    text = prose(8, 2000)
    docs = spark.createDataFrame([(7, text), (3, text + " end"), (1, prose(9, 2000))], "doc_id long, text string")
    groups = simhash.near_duplicates(simhash.fingerprints(docs, 4), 4)
    assert {row["doc_id"]: row["component_id"] for row in groups.collect()} == {7: 3, 3: 3, 1: 1}
