"""Chat formatting of logged conversations, after collapsing snapshots that a longer log continues.

A service that logs the whole conversation at every turn leaves each conversation behind as a series of
growing copies. Every prefix of a conversation gets a rolling hash of its turns; a conversation whose
full hash is a proper prefix of another one is a snapshot and is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tokendesk.operators.lineage import materialize

TURN = ("<|im_start|>", "\n", "<|im_end|>\n")


def whole_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` with each repeated row once, kept together by conversation."""
    filled = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    return turns.where("conv_id is not null").select("conv_id", "turn", *filled).repartition("conv_id").distinct()


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_copies)`` of the conversations that no longer one begins with.

    Of equal conversations the smallest ``conv_id`` stays, and ``n_copies`` counts them.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = whole_turns(turns).withColumn("n", F.row_number().over(in_order))
    # Two 64-bit hashes: one alone would meet by chance among some billions of prefixes.
    rolling = [F.bit_xor(F.xxhash64(F.lit(salt), "n", "role", "text")).over(so_far).alias(f"h{salt}") for salt in (0, 1)]
    prefixes = materialize(
        numbered.select("conv_id", "n", *rolling, F.lead("n").over(in_order).isNull().alias("whole"))
    )
    key = ["n", "h0", "h1"]
    whole = prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = prefixes.where("not whole").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_copies, text)``: each maximal conversation rendered with role markers.

    Turns are put in the order of their number, ties by role and text; a row logged twice counts once. A
    null role or text is empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    A conversation becomes one text and so must fit in one row. Other columns are not read.
    """
    start, middle, end = map(F.lit, TURN)
    said = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    text = F.array_join(F.transform(said, lambda t: F.concat(start, t["role"], middle, t["text"], end)), "")
    kept = maximal_conversations(turns)
    rendered = whole_turns(turns).join(kept, "conv_id", "left_semi").groupBy("conv_id").agg(text.alias("text"))
    return kept.join(rendered, "conv_id").select("conv_id", "n_turns", "n_copies", "text")
