"""Rules that reject repetitive or incompressible text by how well zstandard compresses it.

A text's ratio is its UTF-8 size divided by its compressed size. Prose lies in a band that moves up
with length, because a longer text gives the compressor more to refer back to; the limits are
therefore looked up by size, for the whole text and again for each fixed chunk of it, so a repetitive
stretch inside a long text counts although the rest dilutes the overall ratio.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tokendesk.llm.text import utf8

# Smallest size in bytes, lowest and highest ratio that pass. Below 256 bytes the frame overhead and
# the lack of context say more than the text does, so such texts and chunks pass. Base64 and random
# letters compress to at most 1.27 below 512 bytes and 1.33 below 1024; prose to at least 1.34 and 1.43.
BANDS = ((0, 0.0, math.inf), (256, 1.3, 3.0), (512, 1.37, 3.0), (1024, 1.4, 4.0), (16384, 1.5, 5.0))
CHUNK_BYTES = 4096
# Largest share of a text's bytes that may lie in chunks outside their band.
BAD_SHARE = 0.25
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first


class Measures(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    ratio: float
    bad_share: float
    kept: bool


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, bad_share double, kept boolean"
)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    number = defaultdict(count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-2] * len(number) + ids[1:-1]
    if len(number) ** 3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(words) - 2 + shift] |= again
    return int(covered.sum())


def outside(raw: bytes, compressor: zstandard.ZstdCompressor, bands=BANDS) -> tuple[float, bool]:
    """Compression ratio of ``raw`` and whether it lies outside the band of its size.

    The bytes of one character are easy to tell from each other, so prose in letters of several bytes
    compresses further; the upper limit grows with the bytes of a character.
    """
    _, low, high = next(band for band in reversed(bands) if len(raw) >= band[0])
    ratio = len(raw) / len(compressor.compress(raw))
    outside = not low <= ratio <= high
    if outside and ratio > high:
        outside = ratio > high * len(raw) / max(len(raw.translate(None, CONTINUATION)), 1)
    return ratio, outside


def measure(text: bytes, compressor: zstandard.ZstdCompressor) -> Measures:
    words = text.split()
    spaces = len(text) - len(text.translate(None, SPACES))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    base_failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio, bad = outside(text, compressor)
    bad_bytes = 0
    if len(text) > CHUNK_BYTES:
        for start in range(0, len(text), CHUNK_BYTES):
            chunk = text[start : start + CHUNK_BYTES]
            bad_bytes += len(chunk) * outside(chunk, compressor)[1]
    bad_share = bad_bytes / max(len(text), 1)
    return Measures(
        len(words), len(text.decode("utf-8", "replace")) - spaces, len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeats, base_failed, ratio, bad_share,
        not (base_failed or bad or bad_share > BAD_SHARE),
    )


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document: ``id_col`` and the columns of ``MEASURES``.

    A null or empty text has no words and is not kept. Each row is judged by itself: repeated rows give
    repeated results, an empty table gives none, and other columns are not read.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = [measure(text, compressor) for text in utf8(batch.column(1))]
            columns = [pa.array(values) for values in zip(*rows, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *Measures._fields])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(measured, f"`{id_col}` {kind}, {MEASURES}")


def keep_passing(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns, without a shuffle."""
    at = docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            kept = [measure(text, compressor).kept for text in utf8(batch.column(at))]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)
