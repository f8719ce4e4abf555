"""N-gram scores against a model of plain dictionaries."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import prose
from tokendesk.llm import ngrams


def plain_scores(training: list[str], text: str, order: int) -> tuple[float, float]:
    """Base and model score of a text, by dictionaries keyed with whole k-grams."""
    tokens = lambda t: [*t.lower().split(), "<end>"]
    counts = [Counter() for _ in range(order + 1)]
    for t in training:
        seen = ["<end>", *tokens(t)]
        counts[1].update(seen[1:])
        for k in range(2, order + 1):
            counts[k].update(tuple(seen[i - k + 1 : i + 1]) for i in range(max(k - 1, 1), len(seen)))
    total, base, score = sum(counts[1].values()), 0.0, 0.0
    mass = defaultdict(float)
    count_of = lambda g: counts[1][g[0]] if len(g) == 1 else counts[len(g)][g]
    for k in range(2, order + 1):
        for g, n in counts[k].items():
            mass[g[:-1]] += (n - 0.75) / count_of(g[:-1])
    seen = ["<end>", *tokens(text)]
    for i in range(1, len(seen)):
        chance = (counts[1][seen[i]] + 1) / (total + len(counts[1]) + 1)
        base += math.log10(chance)
        for k in range(2, min(order, i + 1) + 1):
            g = tuple(seen[i - k + 1 : i + 1])
            own = (counts[k][g] - 0.75) / count_of(g[:-1]) if g in counts[k] else 0.0
            chance = own + (1 - mass[g[:-1]]) * chance
        score += math.log10(chance)
    return base, score


def test_scores_equal_plain_dictionaries(spark, tmp_path):
    training = [prose(i % 7, 30 + i) for i in range(40)] + ["A b a b c", "a b", ""]
    other = ["a B c zzz", "", prose(3, 90), prose(99, 20), "b a b"]
    texts = [*training, *other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = ngrams.train(docs.where(f"doc_id < {len(training)}").select("text"), f"file://{tmp_path}/trie", 3)
    assert len(model.levels) == 3
    for row in ngrams.score(docs, model).collect():
        base, score = plain_scores(training, texts[row["doc_id"]], 3)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert abs(row["score"] - score) < 2e-3 * row["n_tokens"]


def test_word_pairs_seen_once_raise_the_score(spark, tmp_path):
    docs = spark.createDataFrame([(0, "a b c d"), (1, "d c b a")], "doc_id long, text string")
    model = ngrams.train(docs.where("doc_id = 0").select("text"), f"file://{tmp_path}/once", 3)
    assert [sum(shard.n for shard in level) for level in model.levels] == [5, 5, 4]
    seen, turned = (row["score"] for row in ngrams.score(docs, model).orderBy("doc_id").collect())
    assert seen > turned + 1


def test_ranges_that_cut_through_frequent_contexts_change_no_score(spark, tmp_path):
    texts = [" ".join(f"the w{(i * j) % 97} of" for j in range(60)) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    scores = []
    for size in (50, 1 << 20):
        model = ngrams.train(docs.select("text"), f"file://{tmp_path}/{size}", 3, size)
        scores.append({row["doc_id"]: row["score"] for row in ngrams.score(docs, model).collect()})
        contexts = [{shard.first // model.base for shard in level} for level in model.levels[1:]]
        assert (len(contexts[0]) < len(model.levels[1])) == (size == 50)  # several ranges begin in one context
    assert scores[0] == pytest.approx(scores[1], abs=1e-3)


def test_packed_keys_return():
    for keys in ([], [5], [-(2**63), -7, 0, 2**63 - 1]):
        assert ngrams.unpack_sorted(ngrams.pack_sorted(np.array(keys, np.int64))).tolist() == keys


def test_elias_fano_returns_every_value():
    rng = np.random.default_rng(4)
    for top in (1, 3, 500):
        values = np.concatenate([[0], np.cumsum(rng.integers(0, top, 400))])
        coded = ngrams.EliasFano(np.frombuffer(ngrams.elias_fano(values), np.uint64))
        at = rng.permutation(len(values))
        assert (coded[at] == values[at]).all()


def test_tokens_are_lower_cased_words_and_an_end(monkeypatch):
    monkeypatch.setattr(ngrams, "SLICE_BYTES", 12)
    texts = [" a\x0bB\u00a0c  \u00c9t\u00c9\t", None, "", " \n ", "a\x1ca A", "b" * 40, "a"]
    found = [[] for _ in texts]
    for tokens in ngrams.slices(pa.array(texts)):
        for text, word, is_end in zip(tokens.text, tokens.hashes[tokens.which], tokens.is_end, strict=True):
            found[text].append((word, is_end))
    known = lambda word: np.uint64(ngrams.xxh64_intdigest(word)).astype(np.int64)
    for text, got in zip(texts, found, strict=True):
        words = (text or "").encode().lower().split()
        assert got == [*((known(word), False) for word in words), (known(ngrams.END), True)]


def test_successors_in_ranges_with_few_and_many_sought_words():
    rng = np.random.default_rng(8)
    sizes = np.array([0, 1, 300, 5, 40])
    kept = np.concatenate([np.sort(rng.choice(1000, n, replace=False)) for n in sizes]).astype(np.uint32)
    ends = np.cumsum(sizes)
    which = np.repeat(np.arange(5), [3, 2, 90, 7, 16])
    sought = rng.integers(0, 1000, len(which)).astype(np.uint32)
    found = ngrams.successors(kept, ends - sizes, ends, which, sought)
    for at, part, word in zip(found, which, sought, strict=True):
        start = ends[part] - sizes[part]
        assert at == start + (kept[start : ends[part]] < word).sum()


def test_odd_rows(odd_documents, no_documents, tmp_path):
    model = ngrams.train(odd_documents.select("text"), f"file://{tmp_path}/odd", 2)
    rows = ngrams.score(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    assert all(row["score"] < 0 and row["n_known"] == row["n_tokens"] >= 1 for row in rows)
    assert {row["doc_id"]: row["n_tokens"] for row in rows}[0] == 1
    assert ngrams.score(no_documents, model).count() == 0
    nothing = ngrams.train(no_documents.select("text"), f"file://{tmp_path}/none", 3)
    assert all(row["score"] == 0 and row["n_known"] == 0 for row in ngrams.score(odd_documents, nothing).collect())
