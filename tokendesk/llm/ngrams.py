"""Language-model scores from an n-gram trie that tasks read through memory-mapped files.

Level k of the trie holds the k-grams of the training texts, sorted by context and word. The children of
a context are a range of its level; the range limits are a monotone sequence kept in Elias-Fano form.
A word is looked up relative to its context, by a successor search within that range. Each k-gram stores
its discounted probability as a 16-bit logarithm, and each context the mass given to its children; the
rest of the mass goes to the shorter context.

A level is written in shards, one for each range of its sorted k-grams, in a folder that all executors
share. Tasks map the files, so they hold in memory only what they touch. The counts of a level tell how to
cut the next one into even ranges, so its k-grams are shuffled once, packed into blocks of sorted keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tokendesk.operators.lineage import materialize

END = b"\n"  # no word holds a line break
DISCOUNT = 0.75
SLICE_BYTES = 2_000_000
# From this many words sought in one range on, the range is searched by a call of its own.
MANY_SOUGHT = 16
STEPS = 6000.0  # quantisation steps for each power of ten
CHANCES = 10 ** (np.arange(1 << 16) / -STEPS)


# A range of k-grams holds about this many occurrences, which bounds the memory of the task that writes it.
RANGE_OCCURRENCES = 1 << 22
# A task adds up the k-grams of its texts until it holds this many.
BLOCK_GRAMS = 1 << 21


class Shard(NamedTuple):
    first: int
    last: int
    n: int
    occurrences: int
    name: str
    cuts: tuple[float, ...]


class Manifest(NamedTuple):
    """What a task needs to open the trie: its folder and the shards of each level."""

    folder: str
    levels: tuple[tuple[Shard, ...], ...]

    @property
    def tokens(self) -> int:
        return sum(shard.occurrences for shard in self.levels[0])

    @property
    def words(self) -> int:
        return sum(shard.n for shard in self.levels[0])

    @property
    def base(self) -> int:
        """Keys of longer k-grams are ``context node * base + word``; the last word stands for unknown ones."""
        return self.words + 1


def elias_fano(values: np.ndarray) -> bytes:
    """A monotone sequence from 0: the number of low bits, the number of values, low bits, and high parts.

    Of the high parts, each value's increase stands as zeros and then a one.
    """
    width = max(int(values[-1]) // len(values), 1).bit_length() - 1
    low = (values[:, None] >> np.arange(width) & 1).astype(np.uint8).ravel()
    high = np.zeros((int(values[-1]) >> width) + len(values), np.uint8)
    high[(values >> width) + np.arange(len(values))] = 1
    packed = (np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").tobytes() for bits in (low, high))
    return np.array([width, len(values)], np.uint64).tobytes() + b"".join(packed)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending whole numbers as differences, byte by byte of all of them, which compresses well."""
    return np.diff(values, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an ascending array, and which of them stands where."""
    new = np.concatenate([[True], values[1:] != values[:-1]])
    return values[new], np.cumsum(new) - 1


class EliasFano:
    def __init__(self, stored: np.ndarray):
        self.width = int(stored[0])
        split = 2 + (self.width * int(stored[1]) + 63) // 64
        self.low, self.words = stored[2:split], stored[split:]
        self.ones = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at sorted or unsorted positions; the high part is where the one number ``at`` stands, less ``at``."""
        word = np.searchsorted(self.ones, at, "right")
        nth = at - np.where(word > 0, self.ones[word - 1], 0)
        place = np.zeros(len(at), np.int64)
        left = self.words[word]
        for width in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(left & np.uint64((1 << width) - 1)).astype(np.int64)
            up = nth >= low
            nth, place = nth - low * up, place + width * up
            left = np.where(up, left >> np.uint64(width), left)
        value = 64 * word + place - at << self.width
        for bit in range(self.width):
            stands = at * self.width + bit
            value |= (self.low[stands >> 6] >> (stands & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << bit
        return value


def successors(kept: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Where in its range of ``kept`` the first word not below each sought one stands, or the range's end.

    ``which`` tells the range of each sought word, in ascending order.
    """
    low, high = starts[which], ends[which]
    asked = np.searchsorted(which, np.arange(len(starts) + 1))
    for at in np.flatnonzero(np.diff(asked) >= MANY_SOUGHT):  # one call for all words sought in a range
        own = slice(asked[at], asked[at + 1])
        low[own] += np.searchsorted(kept[starts[at] : ends[at]], sought[own])
        high[own] = low[own]
    left = np.flatnonzero(low < high)
    while len(left):  # the others take their steps together
        middle = (low[left] + high[left]) // 2
        below = kept[middle] < sought[left]
        low[left[below]] = middle[below] + 1
        high[left[~below]] = middle[~below]
        left = left[low[left] < high[left]]
    return low


class Trie:
    """Lookups of many k-grams at once in the levels written so far."""

    def __init__(self, manifest: Manifest):
        self.manifest = manifest
        system, self.root = FileSystem.from_uri(manifest.folder)
        self.system = LocalFileSystem(use_mmap=True) if isinstance(system, LocalFileSystem) else system
        self.opened: dict = {}

    def array(self, shard: Shard, name: str, kind: type) -> np.ndarray:
        if (shard.name, name) not in self.opened:
            with self.system.open_input_file(f"{self.root}/{shard.name}.{name}") as source:
                stored = source.read_buffer()
            found = np.frombuffer(stored, f"u{stored.size // shard.n}" if name == "counts" else kind)
            self.opened[shard.name, name] = EliasFano(found) if name == "pointers" else found
        return self.opened[shard.name, name]

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's position in the sorted vocabulary (-1: unknown) and its count."""
        ids, counts, start = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), 0
        order = np.argsort(hashes)  # neighbouring searches then touch neighbouring keys
        for shard in self.manifest.levels[0]:
            low = np.searchsorted(hashes, shard.first, sorter=order)
            mine = order[low : np.searchsorted(hashes, shard.last, "right", sorter=order)]
            keys = self.array(shard, "keys", np.int64)
            at = np.searchsorted(keys, hashes[mine])
            known = keys[at] == hashes[mine]
            ids[mine[known]] = start + at[known]
            counts[mine[known]] = self.array(shard, "counts", np.int64)[at[known]]
            start += shard.n
        return ids, counts

    def counts(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The counts of nodes in ascending order."""
        found, start = np.zeros(len(nodes), np.int64), 0
        for shard in self.manifest.levels[level]:
            mine = slice(*np.searchsorted(nodes, [start, start + shard.n]))
            if mine.start < mine.stop:
                found[mine] = self.array(shard, "counts", np.int64)[nodes[mine] - start]
            start += shard.n
        return found

    def children(self, level: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each context node, in ascending order, and word: the child node (-1: none), its probability, and the context's mass."""
        size = self.manifest.base
        nodes, chance, mass, start = np.full(len(words), -1), np.zeros(len(words)), np.zeros(len(words)), 0
        for shard in self.manifest.levels[level]:
            first = shard.first // size
            mine = np.arange(*np.searchsorted(contexts, [first, shard.last // size + 1]))
            if len(mine):
                own, which = runs(contexts[mine] - first)
                mass[mine] += self.array(shard, "mass", np.float32)[own][which]
                pointers = self.array(shard, "pointers", np.uint64)
                mine, which = mine[known := words[mine] < self.manifest.words], which[known]
                starts, ends = pointers[own], pointers[own + 1]
                kept, sought = self.array(shard, "words", np.uint32), words[mine].astype(np.uint32)
                low, end = successors(kept, starts, ends, which, sought), ends[which]
                hit = np.flatnonzero(low < end)
                hit = hit[kept[low[hit]] == sought[hit]]
                nodes[mine[hit]] = start + low[hit]
                chance[mine[hit]] = CHANCES[self.array(shard, "chances", np.uint16)[low[hit]]]
            start += shard.n
        return nodes, chance, mass


class Tokens(NamedTuple):
    """The tokens of some texts in a row: the distinct ones' hashes, and which one stands where."""

    hashes: np.ndarray
    which: np.ndarray
    text: np.ndarray
    is_end: np.ndarray


def slices(texts: pa.Array) -> Iterator[Tokens]:
    """The lower-cased words of each text and an end token, for a few megabytes of text at a time."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=0)) + 1
    edges = np.unique([0, *cuts, len(texts)])
    for first, last in pairwise(edges.tolist()):
        yield _tokens(first, pc.ascii_lower(pc.fill_null(texts.slice(first, last - first), "")))


def _tokens(first: int, texts: pa.Array) -> Tokens:
    split = pc.ascii_split_whitespace(texts)
    words, text = split.flatten(), np.asarray(pc.list_parent_indices(split))
    filled = pc.not_equal(words, "")  # white space at either end of a text leaves an empty word there
    coded = words.filter(filled).dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    lengths = np.bincount(text[np.asarray(filled)], minlength=len(texts)) + 1
    is_end = np.zeros(lengths.sum(), bool)
    is_end[np.cumsum(lengths) - 1] = True
    which = np.full(len(is_end), len(distinct))
    which[~is_end] = np.asarray(coded.indices)
    hashes = np.fromiter(map(xxh64_intdigest, chain(distinct, [END])), np.uint64, len(distinct) + 1).view(np.int64)
    return Tokens(hashes, which, np.repeat(np.arange(first, first + len(texts)), lengths), is_end)


def grams(trie: Trie, tokens: Tokens, ids: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Contexts and words of the k-grams that end at each token, for k = 2 to ``order``.

    Yields ``(places, contexts, words)`` and expects the found nodes back. ``ids`` are the nodes of the
    distinct tokens. The end of a text is the first context of the next one, and no context reaches past it.
    """
    nodes, end = ids[tokens.which], trie.word_ids(np.array([xxh64_intdigest(END)], np.uint64).view(np.int64))[0]
    words = np.where(nodes < 0, trie.manifest.words, nodes)
    for k in range(2, order + 1):
        before = np.concatenate([end if k == 2 else [-1], nodes[:-1]])
        if k > 2:
            before[1:][tokens.is_end[:-1]] = -1
        places = np.flatnonzero(before >= 0)
        found = yield places, before[places], words[places]
        if found is not None:
            nodes = np.full(len(words), -1)
            nodes[places] = found


def range_ends(manifest: Manifest, partitions: int) -> np.ndarray:
    """The keys at which ranges of the next level begin, but for the first one.

    Words are cut by their hashes. A context has about as many children as occurrences, so longer k-grams are cut
    where the occurrences of contexts reach the size of a range, also inside a frequent context.
    """
    if not manifest.levels:
        return np.array([(2 * at - partitions) * 2**63 // partitions for at in range(1, partitions)], np.int64)
    starts = np.cumsum([0, *(shard.n for shard in manifest.levels[-1])])
    cuts = [(int(start) + int(cut)) * manifest.base + int(cut % 1 * manifest.base) for start, shard in zip(starts, manifest.levels[-1]) for cut in shard.cuts]
    return np.array(cuts[1:], np.int64)


def count_grams(texts: DataFrame, manifest: Manifest, ends: np.ndarray) -> DataFrame:
    """``(range, keys, counts)`` of the next level, a row for each range that a block of texts has k-grams in.

    Keys are word hashes first, then ``context node * base + word``. A block counts each of its k-grams once.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, keys, n = Trie(manifest), [], []
        for tokens in chain.from_iterable(slices(batch.column(0)) for batch in batches):
            if not manifest.levels:
                keys.append(tokens.hashes)
                n.append(np.bincount(tokens.which, minlength=len(tokens.hashes)))
            else:
                steps = grams(trie, tokens, trie.word_ids(tokens.hashes)[0], len(manifest.levels) + 1)
                _, contexts, words = next(steps)
                for level in range(1, len(manifest.levels)):
                    _, contexts, words = steps.send(distinct_children(trie, level, contexts, words)[0])
                for column, values in zip((keys, n), np.unique(contexts * manifest.base + words, return_counts=True), strict=True):
                    column.append(values)
            if sum(map(len, keys)) > BLOCK_GRAMS:
                yield by_range(*add_equal(keys, n), ends)
                keys, n = [], []
        if keys:
            yield by_range(*add_equal(keys, n), ends)

    return texts.mapInArrow(counted, "range int, keys binary, counts binary")


def by_range(keys: list[np.ndarray], n: list[np.ndarray], ends: np.ndarray) -> pa.RecordBatch:
    """Distinct ascending keys and their counts, packed for each range that has any."""
    (keys,), (n,) = keys, n
    edges = [0, *np.searchsorted(keys, ends).tolist(), len(keys)]
    filled = [(at, slice(*edge)) for at, edge in enumerate(pairwise(edges)) if edge[0] < edge[1]]
    columns = [
        pa.array([at for at, _ in filled], pa.int32()),
        pa.array([pack_sorted(keys[own]) for _, own in filled], pa.binary()),
        pa.array([pack_sorted(np.cumsum(n[own])) for _, own in filled], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["range", "keys", "counts"])


def merged(batches: Iterator[pa.RecordBatch], most: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a range in ascending order and their counts, added up over the slices.

    At most ``most`` keys, or as many as there are distinct ones so far, wait to be added to the others.
    """
    keys, n, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for batch in batches:
        for more, counts in zip(batch.column(1), batch.column(2), strict=True):
            keys.append(unpack_sorted(more.as_py()))
            n.append(np.diff(unpack_sorted(counts.as_py()), prepend=0))
            waiting += len(keys[-1])
            if waiting > max(most, len(keys[0])):
                (keys, n), waiting = add_equal(keys, n), 0
    (keys,), (n,) = add_equal(keys, n)
    return keys, n


def add_equal(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """One run of distinct keys in place of several sorted runs, with the sums of their counts."""
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.diff(joined, prepend=joined[:1] - 1))
    return [joined[first]], [np.add.reduceat(np.concatenate(n)[order], first) if len(first) else joined]


def distinct_children(trie: Trie, level: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """``Trie.children`` with each distinct k-gram looked up once, in order."""
    size = trie.manifest.base
    keys, which = np.unique(contexts * size + words, return_inverse=True)
    return tuple(found[which] for found in trie.children(level, keys // size, keys % size))


def write_level(texts: DataFrame, manifest: Manifest, range_size: int, last: bool) -> Manifest:
    """Count the k-grams of the next level and write them; returns the manifest with it.

    Nothing looks up the counts of the ``last`` level, so they are left out.
    """
    level, size = len(manifest.levels), manifest.levels and manifest.base
    ends = range_ends(manifest, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = merged(batches, range_size)
        if not len(keys):
            return
        system, root = FileSystem.from_uri(manifest.folder)
        name = uuid.uuid4().hex
        files = {"keys": keys, "counts": n}
        if level:
            contexts = keys // size
            own, which = np.unique(contexts, return_inverse=True)
            totals = Trie(manifest).counts(level - 1, own)[which]
            chance = np.maximum(n - DISCOUNT, 0) / totals
            stored = np.minimum(np.round(-np.log10(chance) * STEPS), 65535).astype(np.uint16)
            within = contexts - contexts[0]
            pointers = np.concatenate([[0], np.cumsum(np.bincount(within))])
            mass = np.bincount(within, CHANCES[stored]).astype(np.float32)
            files = {"words": (keys % size).astype(np.uint32), "chances": stored, "mass": mass, "pointers": elias_fano(pointers)}
            files |= {} if last else {"counts": n}
        if "counts" in files:
            files["counts"] = n.astype(np.min_scalar_type(n.max()))  # the size of the file tells the width
        for kind, values in files.items():
            with system.open_output_stream(f"{root}/{name}.{kind}", compression=None) as out:
                out.write(values if isinstance(values, bytes) else values.tobytes())
        reached = np.cumsum(n)
        marks = np.arange(range_size, reached[-1], range_size)
        at = np.searchsorted(reached, marks, "right")
        cuts = at + (marks - reached[at] + n[at]) / n[at]
        yield pa.RecordBatch.from_pydict(
            {"first": [int(keys[0])], "last": [int(keys[-1])], "n": [len(keys)], "occurrences": [int(n.sum())], "name": [name], "cuts": [[0.0, *cuts.tolist()]]}
        )

    packed = count_grams(texts, manifest, ends).repartitionById(len(ends) + 1, "range")
    shards = materialize(packed.mapInArrow(written, "first long, last long, n long, occurrences long, name string, cuts array<double>")).collect()
    return manifest._replace(levels=(*manifest.levels, tuple(sorted(Shard(*row) for row in shards))))


def train(texts: DataFrame, folder: str, order: int, range_size: int = RANGE_OCCURRENCES) -> Manifest:
    """Count all k-grams up to ``order`` of ``texts(text)`` and write their trie below ``folder``.

    One task writes the k-grams of about ``range_size`` occurrences.
    """
    system, root = FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    manifest = write_level(texts, Manifest(folder, ()), range_size, last=False)
    for k in range(2, order + 1):
        if manifest.levels[-1]:
            manifest = write_level(texts, manifest, range_size, last=k == order)
    return manifest


def score(docs: DataFrame, manifest: Manifest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` of every whole text.

    Scores are log10 probabilities: ``base_score`` of the words alone with one added to each count, ``score`` of
    the n-gram model. A null or empty text is its end token. A model without training texts gives every
    token the probability 1. Repeated rows are scored alike; an empty table stays empty.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(manifest)
        for batch in batches:
            totals = np.zeros((4, batch.num_rows))
            for tokens in slices(batch.column(1)):
                ids, counts = trie.word_ids(tokens.hashes)
                alone = (counts + 1) / (manifest.tokens + manifest.words + 1)
                chance, steps, found = alone[tokens.which], grams(trie, tokens, ids, len(manifest.levels)), None
                for level in range(1, len(manifest.levels)):
                    places, contexts, words = steps.send(found)
                    found, own, mass = distinct_children(trie, level, contexts, words)
                    chance[places] = own + np.maximum(1 - mass, 1e-6) * chance[places]
                for row, values in enumerate((None, counts[tokens.which] > 0, np.log10(alone)[tokens.which], np.log10(chance))):
                    totals[row] += np.bincount(tokens.text, values, batch.num_rows)
            if batch.num_rows:
                columns = [pa.array(totals[0].astype(np.int64)), pa.array(totals[1].astype(np.int64)), pa.array(totals[2]), pa.array(totals[3])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double"
    return docs.select(id_col, text_col).mapInArrow(scored, schema)
