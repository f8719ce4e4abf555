"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns are kept, given another role, deleted, or inserted without text; blank and repeated turns must go, and
a turn that is cut off costs extra if it stays.

For the edits only a turn's kind counts: its role and its fault. The cheapest edits of a stretch of turns, for
every state the conversation can be in before and after it, form a small matrix, and the matrix of two
stretches in a row is their min-plus product. Conversations repeat the same few patterns, so each task writes
its conversations in a grammar first (Re-Pair: the most frequent pair of symbols becomes a symbol of its own)
and multiplies once for each rule, not for each conversation. A matrix holds its edits as a rope, the pair of
the ropes that it was made from.

Long conversations are cut into pieces, so that no task has to work through one alone; their matrices are
multiplied at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokendesk.llm.text import utf8
from tokendesk.operators.lineage import materialize

PIECE_BITS = 9  # a piece has at most 2^9 turns
MIN_USES = 8
MAX_RULES = 256

ROLES = ("system", "user", "assistant")
FAULTS = ("none", "truncated", "unusable")
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
FOLLOWS = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
ENDS = (0, 3)

SPACE = r"\x20\x09-\x0D"
Rope = str | tuple
Matrix = tuple[tuple[tuple[int, Rope] | None, ...], ...]


def text_of(rope: Rope) -> str:
    """The edits of a rope in a row."""
    parts, left = [], [rope]
    while left:
        if isinstance(rope := left.pop(), str):
            parts.append(rope)
        else:
            left += reversed(rope)
    return "".join(parts)


def cheaper(one: tuple[int, Rope] | None, other: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper edits; of equally cheap ones those whose initials come first."""
    if one is None or other is None:
        return one or other
    if one[0] != other[0]:
        return min(one, other, key=itemgetter(0))
    return one if text_of(one[1]) <= text_of(other[1]) else other


def times(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits of two stretches in a row, from every state to every other."""
    rows = []
    for row in a:
        cells = []
        for end in STATES:
            found = None
            for first, second in zip(row, (b[middle][end] for middle in STATES), strict=True):
                if first and second:
                    found = cheaper(found, (first[0] + second[0], (first[1], second[1])))
            cells.append(found)
        rows.append(tuple(cells))
    return tuple(rows)


def _matrix(cells: Iterable[tuple[int, int, int, str]]) -> Matrix:
    rows = [[None] * len(STATES) for _ in STATES]
    for start, end, cost, edits in cells:
        rows[start][end] = cheaper(rows[start][end], (cost, edits))
    return tuple(map(tuple, rows))


def _inserts() -> Matrix:
    """Inserted turns alone: a user or an assistant turn wherever one may follow."""
    one = _matrix([*((state, state, 0, "") for state in STATES), *((start, end, INSERT, "I") for (start, role), end in FOLLOWS.items() if role)])
    return times(one, one)


def _turn(kind: int) -> Matrix:
    """The edits of one turn; ``kind`` is its role and fault, a role of 3 being none of the known ones."""
    role, fault = divmod(kind, len(FAULTS))
    cells = [(state, state, DELETE, "D") for state in STATES]
    if FAULTS[fault] != "unusable":
        extra = TRUNCATED * (FAULTS[fault] == "truncated")
        cells += [(start, end, extra, "K") for (start, own), end in FOLLOWS.items() if own == role]
        cells += [(start, end, extra + REROLE, "R") for (start, new), end in FOLLOWS.items() if new]
    return _matrix(cells)


INSERTS = _inserts()
KINDS = (len(ROLES) + 1) * len(FAULTS)
TURNS = tuple(times(INSERTS, _turn(kind)) for kind in range(KINDS))


def grammar(sequences: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, ...]]]:
    """Re-Pair over all sequences: rules, numbered from ``KINDS`` on, and the shortened sequences."""
    ends = np.cumsum([len(sequence) + 1 for sequence in sequences])
    flat = np.full(ends[-1] if len(ends) else 0, -1)
    if len(ends):
        flat[np.delete(np.arange(len(flat)), ends - 1)] = np.frombuffer(b"".join(sequences), np.uint8)
    rules = []
    while len(rules) < MAX_RULES and len(flat) > 1:
        size = KINDS + len(rules)
        pairs = np.where((flat[:-1] >= 0) & (flat[1:] >= 0), flat[:-1] * size + flat[1:], -1)
        counts = np.bincount(pairs[pairs >= 0], minlength=1)
        pair = int(counts.argmax())
        if counts[pair] < MIN_USES:
            break
        at = np.flatnonzero(pairs == pair)
        if pair // size == pair % size:  # in a run of one symbol, every other pair
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(at - np.repeat(at[run], np.diff(np.append(run, len(at))))) % 2 == 0]
        rules.append(divmod(pair, size))
        flat[at] = size
        flat = np.delete(flat, at + 1)
    return rules, [tuple(part[:-1].tolist()) for part in np.split(flat, np.flatnonzero(flat < 0) + 1)[:-1]]


def transfers(sequences: list[bytes]) -> list[Matrix]:
    """The matrix of each sequence of turn kinds; equal parts are multiplied once for all."""
    distinct = sorted(set(sequences))
    rules, shortened = grammar(distinct)
    known = [*TURNS]
    for left, right in rules:
        known.append(times(known[left], known[right]))
    matrices = {}
    for sequence, symbols in zip(distinct, shortened, strict=True):
        matrix = known[symbols[0]]
        for symbol in symbols[1:]:
            matrix = times(matrix, known[symbol])
        matrices[sequence] = matrix
    return [matrices[sequence] for sequence in sequences]


def product(matrices: list[Matrix]) -> Matrix:
    """The product of matrices in a row, by halves."""
    while len(matrices) > 1:
        pairs = [times(*pair) for pair in zip(matrices[::2], matrices[1::2], strict=False)]
        matrices = pairs + matrices[2 * len(pairs) :]
    return matrices[0]


def cheapest(matrix: Matrix) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a whole conversation."""
    found, after = None, times(matrix, INSERTS)
    for end in ENDS:
        found = cheaper(found, after[0][end])
    return found[0], text_of(found[1])


def scripts(audit: str, kinds: bytes) -> list[str]:
    """What becomes of each turn.

    ``K``, ``U`` and ``A`` keep it, as it is or as a user's or assistant's turn; ``u`` and ``a`` stand for
    inserted turns before it, or after it at the end of the conversation. A deleted turn leaves only these.
    """
    found, own, state, turns = [], "", 0, iter(kinds)
    for edit in audit:
        role = 2 if state == 2 else 1  # the only one that can be inserted or given here
        if edit == "K":
            role = next(turns) // len(FAULTS)
        elif edit != "I":
            next(turns)
        if edit != "D":
            state = FOLLOWS[state, role]
            own += "K" if edit == "K" else "?ua"[role] if edit == "I" else "?UA"[role]
        if edit != "I":
            found.append(own)
            own = ""
    if own:
        found[-1] += own
    return found


def _initial(role: Column) -> Column:
    return F.coalesce(F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2), F.lit(len(ROLES)))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, place)``: turns in order, by a number that a long conversation shares out over tasks.

    Turns with equal numbers are in order of role and text (by its start, then by a hash).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"_start": F.substring("text", 1, 40), "_hash": F.xxhash64("text"), "_row": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "_start", "_hash", "_row"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_start", "_hash", "_row")
    return materialize(ordered.withColumn("place", F.monotonically_increasing_id()))


def with_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, place, role, fault)``, the role as a number and the fault as the first that applies."""
    light = turns.select(
        "conv_id", "turn", "place", "role", F.struct("conv_id", "role", F.sha2("text", 256)).alias("_same"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("_blank"), (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("_cut"),
    )
    several = light.groupBy("_same").agg(F.min("place").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    later = light.join(several, "_same").where("place > _first").select("place", F.lit(True).alias("_again"))
    fault = F.when(F.col("_blank"), "blank").when(F.col("_again"), "duplicate").when(F.col("_cut"), "truncated").otherwise("none")
    return light.join(later, "place", "left").select("conv_id", "turn", "place", _initial(F.col("role")).alias("role"), fault.alias("fault"))


def _multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = [[cell for row in matrix for cell in row] for matrix in transfers(batch["kinds"].to_pylist())]
        costs = pa.array([[cell and cell[0] for cell in row] for row in cells], pa.list_(pa.int64()))
        edits = pa.array([[cell and text_of(cell[1]) for cell in row] for row in cells], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*batch.columns, costs, edits], [*batch.schema.names, "costs", "edits"])


def _conversation(pieces: list[dict]) -> Iterator[dict]:
    """The pieces of one conversation with their turns' scripts; what holds for the whole is on the first."""
    matrices = []
    for piece in pieces:
        cells = [None if cost is None else (cost, edits) for cost, edits in zip(piece["costs"], piece["edits"], strict=True)]
        matrices.append(tuple(tuple(cells[len(STATES) * start :][: len(STATES)]) for start in STATES))
    cost, audit = cheapest(product(matrices))
    kinds = b"".join(piece["kinds"] for piece in pieces)
    roles = [kind // len(FAULTS) for kind in kinds]
    illegal = sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:], strict=False))
    found, at = scripts(audit, kinds), 0
    for piece in pieces:
        size = len(piece["kinds"])
        whole = {"cost": None, "audit": None, "illegal": None} if at else {"cost": cost, "audit": audit, "illegal": illegal}
        yield {"conv_id": piece["conv_id"], "places": piece["places"], "scripts": found[at : at + size], **whole}
        at += size


def _in_order(pieces: DataFrame) -> DataFrame:
    """All pieces of a conversation in one task, one after the other."""
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")


def _planned(faults: DataFrame) -> DataFrame:
    """``(conv_id, places, scripts, cost, audit, illegal)`` for each piece of a conversation."""
    kind = (F.col("role") * len(FAULTS) + F.when(F.col("fault") == "none", 0).when(F.col("fault") == "truncated", 1).otherwise(2)).cast("int")
    pieces = faults.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", F.lpad(F.hex(kind), 2, "0").alias("kind")))).alias("turns")
    ).select("conv_id", "piece", F.col("turns.place").alias("places"), F.unhex(F.array_join("turns.kind", "")).alias("kinds"))
    id_type = faults.schema["conv_id"].dataType.simpleString()

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _by_conversation(batches):
            schema = pa.schema([
                batch.schema.field("conv_id"), batch.schema.field("places"), ("scripts", pa.list_(pa.string())),
                ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()),
            ])
            yield pa.RecordBatch.from_pylist([piece for own in rows for piece in _conversation(own)], schema)

    columns = f"conv_id {id_type}, piece long, places array<long>, kinds binary"
    matrices = pieces.mapInArrow(_multiplied, f"{columns}, costs array<long>, edits array<string>")
    return _in_order(matrices).mapInArrow(planned, f"conv_id {id_type}, places array<long>, scripts array<string>, cost long, audit string, illegal long")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[dict]]]]:
    """The rows of each batch by conversation; one that goes on in the next batch waits for its end."""
    batch, waiting = None, []
    for batch in batches:
        groups = [list(own) for _, own in groupby([*waiting, *batch.to_pylist()], itemgetter("conv_id"))]
        waiting = groups.pop() if groups else []
        if groups:
            yield batch, groups
    if waiting:
        yield batch, [waiting]


class Repaired(NamedTuple):
    """``conversations(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` and the repaired
    ``turns(conv_id, place, step, turn, role, text, edit)``, in order of place and step."""

    conversations: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repaired:
    """Find the faults of ``turns(conv_id, turn, role, text)`` and repair them with the cheapest edits.

    Turns are taken in order of their number, null first, then of role and text. A role counts by its first
    letter: s, u or a. The first fault of a turn counts: *blank* (no text), *duplicate* (role and text stand
    further up), *truncated* (does not end in ``.``, ``!`` or ``?``). ``gaps`` are missing turn numbers and
    ``illegal`` neighbours that no sound conversation has.

    Keeping a turn is free, a new role costs 1, deleting 2, inserting 5, and keeping a truncated turn 5 more.
    ``audit`` has the initials (Keep, Rerole, Delete, Insert) of the cheapest edits in order; of equally cheap
    ones those that come first in the alphabet.

    A null role or text counts as empty. Turns without a conversation's id are one conversation. Repeated rows
    are duplicates. An empty table gives two empty ones; other columns are not read.
    """
    ordered = numbered_turns(turns)
    faults = materialize(with_faults(ordered))
    planned = materialize(_planned(faults))
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
    )
    whole = planned.where("cost is not null").select(F.col("conv_id").alias("_id"), "illegal", "cost", "audit")
    report = counts.join(whole, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")

    steps = planned.select(F.explode(F.arrays_zip("places", "scripts")).alias("own")).select(F.col("own.places").alias("place"), F.col("own.scripts").alias("script"))
    edits = ordered.join(steps.where("script != ''"), "place").select("*", F.posexplode(F.split("script", "")).alias("step", "edit")).where("edit != ''")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", ROLES[1]).otherwise(ROLES[2])
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return Repaired(report, edits.select("conv_id", "place", "step", "turn", role.alias("role"), text.alias("text"), "edit"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's lines ``role:text``; only one piece is in memory at a time."""
    line = F.concat_ws(":", "role", "text").alias("line")
    pieces = turns.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("place", "step", line))).alias("lines")
    ).select("conv_id", "piece", F.array_join("lines.line", "\n").alias("lines"))
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total, kind = None, None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([own], kind), pa.array([total.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, lines in zip(batch["conv_id"].to_pylist(), utf8(batch["lines"]), strict=True):
                if total is None or conv_id != own:
                    if total is not None:
                        yield row()
                    own, total = conv_id, sha256(lines)
                else:
                    total.update(b"\n" + lines)
        if total is not None:
            yield row()

    return _in_order(pieces).mapInArrow(hashed, f"conv_id {id_type}, sha256 string")
