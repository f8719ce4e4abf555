"""Best-fit packing of tokenized documents into fixed-length training sequences.

Packing is planned over the histogram of piece lengths, which has at most one entry per possible
length however many documents there are. The plan says, for every run of equally long pieces, which
sequences they go to; pieces then find their slot by their rank within the total order.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tokendesk.llm.text import utf8
from tokendesk.operators.evaluation import global_rank
from tokendesk.operators.lineage import materialize

CAPACITY = 4096
END_ID = 1
# Words whose ids a Python worker remembers; the memory starts afresh when it is full.
REMEMBERED_WORDS = 500_000


class WordIds(dict):
    """Token ids by word, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never merge across it, the ids of a text are those of its
    words in a row, so each distinct word is encoded once rather than at every occurrence.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = word.lower()
        if plain.isalpha() and plain.isascii():  # one lower-case run of letters: no splitting or mapping
            ids = self.get(plain) or [token.id for token in self.tokenizer.model.tokenize(plain.decode())]
        else:
            core = word.rstrip(b".,!?|")
            # Letters and stops never merge. Some capitals end in a combining mark once in lower case, and marks do.
            if core != word and core.decode("utf-8", "replace").lower()[-1:].isalpha():
                ids = self[core] + self[word[len(core) :]]
            else:
                ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        self[word] = ids if isinstance(ids, bytes) else np.array(ids, "<u4").tobytes()
        return self[word]


@cache
def word_ids_of(tokenizer_path: str) -> WordIds:
    """One memory of word ids for each Python worker, kept from task to task."""
    return WordIds(tokenizer_path)


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``: ``(id, piece, start, length, ids)``.

    A document's ids are those of its text, then the end id. Only longer documents are cut, into full
    pieces and a last shorter one. ``ids`` holds little-endian unsigned 32-bit integers. A null or empty
    text is the end id alone; repeated rows give repeated pieces; other columns are not read.
    """
    end = np.array([END_ID], "<u4").tobytes()
    size = 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = word_ids_of(tokenizer_path)
        for batch in batches:
            texts = [b"".join(map(word_ids.__getitem__, text.split())) + end for text in utf8(batch.column(1))]
            cuts = [(row, at) for row, ids in enumerate(texts) for at in range(0, len(ids), size)]
            ids = [texts[row][at : at + size] for row, at in cuts]
            if cuts:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([row for row, _ in cuts])),
                        pa.array([at // size for _, at in cuts], pa.int32()),
                        pa.array([at // 4 for _, at in cuts], pa.int64()),
                        pa.array([len(piece) // 4 for piece in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    [id_col, "piece", "start", "length", "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids binary"
    return docs.select(id_col, text_col).mapInArrow(pieces, schema)


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Best-fit placement, longest first, of ``histogram[length]`` pieces of each length.

    Returns runs ``(length, first_rank, pieces, first_sequence, per_sequence, offset)``: the pieces with
    ranks from ``first_rank`` (1-based, longest first) fill ``per_sequence`` neighbouring slots of each
    sequence from ``first_sequence`` on, starting at ``offset``. Sequences with equal free space are kept
    as ranges, so the work depends on the number of lengths, not of pieces.
    """
    runs, sequences, rank = [], 0, 1
    spaces: list[int] = []
    ranges = defaultdict(list)

    def leave(space: int, first: int, n: int) -> None:
        if space and n:
            if not ranges[space]:
                insort(spaces, space)
            ranges[space].append((first, n))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, n = ranges[space].pop()
                if not ranges[space]:
                    spaces.pop(at)
            else:
                space, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = space // length
            used = min(n, -(-left // each))
            placed = min(left, used * each)
            runs.append((length, rank, placed, first, each, capacity - space))
            full, rest = divmod(placed, each)
            leave(space - each * length, first, full)
            leave(space - rest * length, first + full, 1 if rest else 0)
            leave(space, first + used, n - used)
            rank, left = rank + placed, left - placed
    return runs


def best_fit(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell pieces apart; rows equal in all of them still get slots of their
    own. Every sequence is filled from 0 without gaps. An empty table stays empty.
    """
    pieces = materialize(pieces)
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, _first long, _pieces long, _sequence long, _each long, _offset long",
    )
    ranked = global_rank(pieces, [F.desc("length"), *order], "_rank")
    nth = F.col("_rank") - F.col("_first")
    slot = (nth >= 0) & (nth < F.col("_pieces"))
    # At most a few runs for each possible length.
    placed = ranked.join(F.broadcast(runs), "length").where(slot)
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )
