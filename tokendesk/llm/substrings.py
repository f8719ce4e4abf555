"""Removes passages that an earlier document, or the same document earlier on, already has.

Every window of a fixed number of words gets a rolling polynomial hash (Rabin-Karp). Windows with equal
hashes meet in one task, which keeps the first of them in order of document and position; the others lose
their words. Repeated windows that overlap or touch merge into one interval of words to remove.

A row for each window would cost far more than the text itself. Tasks therefore work on slices of several
megabytes of text, drop windows that repeat within the slice, and send the rest as compressed arrays, one for
each range of hashes. A passage that stands in very many documents is sent once for each slice, so its
windows do not pile up in one task.

Two different windows share a 64-bit hash with a chance of about n^2 / 2^65 over all n windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tokendesk.llm.text import utf8

WINDOW = 20
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 12_000_000
# Bytes of text for each range of hashes, and for each group of documents whose intervals are merged at once.
RANGE_BYTES = 4_000_000
PACKED = "part int, repeats boolean, hashes binary, docs binary, versions binary, starts binary"


def pack(values: np.ndarray) -> bytes:
    """An array byte by byte, all first bytes before all second ones, compressed: near values cost little."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def unpack(packed: pa.Array, kind: type) -> np.ndarray:
    """All packed arrays of a column in a row."""
    width = np.dtype(kind).itemsize
    planes = (np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1) for data in packed.to_pylist())
    return np.concatenate([np.ascontiguousarray(plane.T).reshape(-1).view(kind) for plane in planes])


def rolling_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """The hash of every ``window`` words in a row, from shorter hashes of doubling length."""
    size, total, length, place = 1, np.zeros(len(words), np.uint64), 0, words
    while size <= window:
        power = np.uint64(pow(BASE, size, 2**64))
        if window & size:  # this power of two is part of the length: append its hash
            ahead = place[length:] if length else place
            total = total[: len(ahead)] * power + ahead
            length += size
        place, size = place[: max(len(place) - size, 0)] * power + place[size:], 2 * size
    return total


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for each word of the texts in a row, and the number of words of each text."""
    split = pc.ascii_split_whitespace(texts)
    words, text = split.flatten(), np.asarray(pc.list_parent_indices(split))
    filled = pc.not_equal(words, "")  # white space at either end of a text leaves an empty word there
    coded = words.filter(filled).dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[np.asarray(coded.indices)], np.bincount(text[np.asarray(filled)], minlength=len(texts))


def _parts(ranges: np.ndarray, repeats: bool, hashes: np.ndarray, *places: np.ndarray) -> Iterator[dict]:
    """One row for each distinct value of the ascending ``ranges``."""
    edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)]
    for first, last in pairwise(edges if len(ranges) else []):
        own = slice(first, last)
        yield {"part": int(ranges[first]), "repeats": repeats, "hashes": pack(hashes[own]), **{name: pack(column[own]) for name, column in zip(("docs", "versions", "starts"), places, strict=True)}}


def _by_document(n: int, docs: np.ndarray, versions: np.ndarray, starts: np.ndarray) -> Iterator[dict]:
    """Starts of repeated windows, dealt by document."""
    ranges = (docs.view(np.uint64) * np.uint64(BASE) >> np.uint64(33)) % np.uint64(n)
    order = np.argsort(ranges, kind="stable")
    yield from _parts(ranges[order], True, np.zeros(len(order), np.uint8), docs[order], versions[order], starts[order])


def _table(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    if found := list(rows):
        schema = pa.schema([("part", pa.int32()), ("repeats", pa.bool_()), *[(name, pa.binary()) for name in ("hashes", "docs", "versions", "starts")]])
        yield pa.RecordBatch.from_pylist(found, schema)


def _slices(texts: pa.Array) -> Iterator[slice]:
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=0)) + 1
    return (slice(*edge) for edge in pairwise(np.unique([0, *cuts, len(texts)]).tolist()))


def _windows(batch: pa.RecordBatch, window: int, n: int) -> Iterator[dict]:
    """The first of equal windows in some texts by range of hashes, and the others by document."""
    docs, versions = np.asarray(batch.column(0)), np.asarray(batch.column(1))
    order = np.lexsort((versions, docs))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(docs[order]) != 0) | (np.diff(versions[order]) != 0)
    order = order[new]  # equal rows are one document
    words, lengths = _words(pc.fill_null(batch.column(2).take(pa.array(order)), ""))
    hashes = rolling_hashes(words, window)
    text = np.repeat(np.arange(len(order)), lengths)
    starts = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.flatnonzero((starts + window <= lengths[text])[: len(hashes)])  # within one text
    found, first = np.unique(hashes[whole], return_index=True)
    again = np.ones(len(whole), bool)
    again[first] = False
    places = docs[order], versions[order]
    at = whole[first]
    ranges = ((found >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    yield from _parts(ranges, False, found, *(column[text[at]] for column in places), starts[at].astype(np.uint32))
    at = whole[again]
    yield from _by_document(n, *(column[text[at]] for column in places), starts[at].astype(np.uint32))


def repeated_spans(docs: DataFrame, parts: int, window: int = WINDOW) -> DataFrame:
    """``(doc, version, spans)`` of the documents that lose words.

    ``docs(doc long, version long, text)`` are in order of ``doc``, then ``version``. Spans are maximal
    intervals of word positions, the end excluded.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in _slices(batch.column(2)):
                yield from _table(_windows(batch.slice(own.start, own.stop - own.start), window, parts))

    def later(table: pa.Table) -> pa.Table:
        """All windows of a range but the first of each; repeats found before pass through."""
        passed = table.filter(table["repeats"])
        table = table.filter(pc.invert(table["repeats"]))
        rows = []
        if table.num_rows:
            hashes = unpack(table["hashes"], np.uint64)
            places = [unpack(table[name], kind) for name, kind in (("docs", np.int64), ("versions", np.int64), ("starts", np.uint32))]
            order = np.argsort(hashes, kind="stable")
            same = np.diff(hashes[order]) == 0
            shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            own, (docs, versions, starts) = hashes[shared], (column[shared] for column in places)
            order = np.lexsort((starts, versions, docs, own))
            own, docs, versions, starts = own[order], docs[order], versions[order], starts[order]
            new = np.ones(len(own), bool)
            new[1:] = own[1:] != own[:-1]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            kept = (docs == docs[first]) & (versions == versions[first]) & (starts == starts[first])  # copies of one row
            rows = list(_by_document(parts, docs[~kept], versions[~kept], starts[~kept]))
        return pa.concat_tables([passed, pa.Table.from_pylist(rows, passed.schema)])

    def merged(table: pa.Table) -> pa.Table:
        docs, versions, starts = (unpack(table[name], kind) for name, kind in (("docs", np.int64), ("versions", np.int64), ("starts", np.uint32)))
        order = np.lexsort((starts, versions, docs))
        docs, versions, starts = docs[order], versions[order], starts[order].astype(np.int64)
        other = np.ones(len(docs), bool)
        other[1:] = (docs[1:] != docs[:-1]) | (versions[1:] != versions[:-1])
        new = other.copy()
        new[1:] |= starts[1:] > starts[:-1] + window
        first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
        spans = pa.StructArray.from_arrays([pa.array(starts[first]), pa.array(starts[last] + window)], ["first", "last"])
        at = np.flatnonzero(other[first])
        offsets = pa.array(np.append(at, len(first)), pa.int32())
        return pa.table({"doc": docs[first[at]], "version": versions[first[at]], "spans": pa.ListArray.from_arrays(offsets, spans)})

    met = docs.select("doc", "version", "text").mapInArrow(sent, PACKED).groupBy("part").applyInArrow(later, PACKED)
    return met.groupBy("part").applyInArrow(merged, "doc long, version long, spans array<struct<first: long, last: long>>")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``(id, n_words, n_removed, spans, text)`` of every document, without passages that stand earlier.

    A word goes if it lies in a window of ``window`` words that also starts earlier: in a document with a
    smaller id, or in the same one further up. Windows are judged on the texts as they come. ``spans`` are the
    intervals of word positions that go, and ``text`` holds the other words, joined by one space.

    Ids are whole numbers; a null one counts as the smallest. Null, empty and short texts lose nothing. Rows
    with equal ids and texts are one document and give equal results; different texts with one id are
    documents of their own, in a fixed order. An empty table stays empty; other columns are not read.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    size, n, n_ids = docs.agg(F.sum(F.octet_length(text_col)), F.count("*"), F.count_distinct(key)).first()
    version = F.lit(0).cast("long") if n == n_ids else F.coalesce(F.xxhash64(text_col), F.lit(0))
    rows = docs.select(key.alias("doc"), version.alias("version"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    spans = repeated_spans(rows, (size or 0) // RANGE_BYTES + 1, window)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, cuts in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words, kept, at = text.split(), [], 0
                for cut in cuts or []:
                    kept += words[at : cut["first"]]
                    at = cut["last"]
                kept += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), batch.column(2), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "n_words", "n_removed", "spans", "text"])

    joined = rows.join(spans.hint("shuffle_hash"), ["doc", "version"], "left").select("id", "text", "spans")
    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(cleaned, f"`{id_col}` {kind}, n_words long, n_removed long, spans array<struct<first: long, last: long>>, text string")
