"""Whole-text helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are maximal runs of anything but the space and the control characters tab to carriage return,
# which is also how ``bytes.split()`` cuts.
WORD = r"[^\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column, one at a time; a null is an empty text."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def crc_bucket(key: Column, buckets: int) -> Column:
    """crc32 of a key written as text, modulo ``buckets``: a stable split of rows into folds."""
    return F.crc32(key.cast("string").cast("binary")) % buckets
