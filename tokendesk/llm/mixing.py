"""Mixing sources to target weights by temperature, and dealing the mixture out in balanced blocks.

Each source's weight is its token share raised to an exponent between 0 (all sources alike) and 1
(their natural shares). The exponent is found by bisection as the flattest mixture that repeats no
source too often, or that reaches a target entropy. The largest source is shown once and smaller ones
more often, so no document is left out.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tokendesk.operators.lineage import materialize

REPETITION_LIMIT = 2.0
BLOCK_TOKENS = 4_000_000
# Running token sums are taken within chunks of about this size, so no source is summed in one task.
CHUNK_TOKENS = 250_000
# Source weights are broadcast up to this many sources; beyond it the join shuffles them.
BROADCAST_SOURCES = 100_000
EXPONENTS_PER_PASS = 15


def find_exponent(totals: DataFrame, repetition_limit: float, target_entropy: float | None = None) -> float:
    """The smallest exponent whose mixture keeps within both limits, to about 1e-7.

    ``totals`` has one row per source with its ``_total`` tokens. ``target_entropy`` is in nats. Each pass
    is one aggregate that tries evenly spaced exponents and keeps the interval where the limits begin
    to hold; 1 is returned if even the natural shares exceed the target entropy.
    """
    low, high = 0.0, 1.0
    log = F.log(F.col("_total").cast("double"))
    filled = totals.where("_total > 0")
    for _ in range(6):
        tries = [low + (high - low) * k / EXPONENTS_PER_PASS for k in range(EXPONENTS_PER_PASS + 1)]
        sums = filled.agg(
            F.min(log), F.max(log), *[F.sum(F.exp(a * log)) for a in tries], *[F.sum(log * F.exp(a * log)) for a in tries]
        ).first()
        if sums[0] is None:
            return 1.0

        def fits(k: int) -> bool:
            power, weighted = sums[2 + k], sums[2 + k + len(tries)]
            entropy = math.log(power) - tries[k] * weighted / power
            repeats = math.exp((1 - tries[k]) * (sums[1] - sums[0]))
            return repeats <= repetition_limit * (1 + 1e-9) and (target_entropy is None or entropy <= target_entropy)

        first = next((k for k in range(len(tries)) if fits(k)), None)
        if first is None:
            return 1.0
        if first == 0:
            return tries[0]
        low, high = tries[first - 1], tries[first]
    return high


def mix(
    docs: DataFrame,
    key_col: str,
    source_col: str,
    tokens_col: str,
    repetition_limit: float = REPETITION_LIMIT,
    target_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """``(document, epoch, block, place)``: each showing of each row of ``docs``, as the struct ``document``.

    Every epoch goes through a source in another random order. A source's showings are spread evenly over
    the blocks, so each block holds every source in its target share to within a document. Ordering by
    ``block`` and ``place`` gives the training order. Every row is shown at least once; the last epoch of a
    source ends where its token budget does. A null source counts as the source ''; sources without
    tokens are shown once; repeated rows are separate documents; an empty table stays empty.
    """
    narrow = materialize(
        docs.select(
            F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
            F.coalesce(F.col(tokens_col), F.lit(0)).cast("long").alias("_tokens"),
            F.xxhash64(key_col).alias("_key"),
        )
    )
    totals = materialize(narrow.groupBy("_source").agg(F.sum("_tokens").alias("_total")))
    exponent = find_exponent(totals, repetition_limit, target_entropy)
    n_sources, largest = totals.agg(F.count("*"), F.max("_total")).first()
    epochs = F.when(F.col("_total") == 0, 1.0).otherwise(F.pow((largest or 0) / F.col("_total"), F.lit(1 - exponent)))
    shares = totals.select(
        "_source", "_total", epochs.alias("_epochs"), F.ceil(F.greatest("_total", F.lit(1)) / CHUNK_TOKENS).alias("_chunks")
    )
    budget = shares.agg(F.sum(F.col("_epochs") * F.col("_total"))).first()[0] or 0.0
    n_blocks = max(1, math.ceil(budget / block_tokens))
    if n_sources <= BROADCAST_SOURCES:
        shares = F.broadcast(shares)

    def dealt(rows: DataFrame) -> DataFrame:
        """Each row in a random chunk of its source."""
        place = F.pmod(F.xxhash64(F.lit(seed), "_key"), F.lit(1 << 40)) / float(1 << 40)
        return rows.join(shares, "_source").withColumn("_chunk", F.floor(place * F.col("_chunks")))

    # An epoch shows the chunks in an order of its own; rows are shuffled once, whatever the epochs.
    chunk = ["_source", "_chunk"]
    last = F.greatest(F.ceil(F.round("_epochs", 9)) - 1, F.lit(0).cast("long"))
    in_turn = Window.partitionBy("_source").orderBy("epoch", F.xxhash64(F.lit(seed), "epoch", "_chunk"), "_chunk")
    earlier = F.sum("_sum").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    chunks = (
        dealt(narrow).groupBy(*chunk, "_epochs").agg(F.sum("_tokens").alias("_sum"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select(*chunk, "epoch", F.coalesce(earlier, F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*chunk).orderBy("_key", "_tokens").rowsBetween(Window.unboundedPreceding, -1)
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
        F.coalesce(F.col(tokens_col), F.lit(0)).cast("long").alias("_tokens"),
        F.xxhash64(key_col).alias("_key"),
    )
    placed = dealt(rows).withColumn("_start", F.coalesce(F.sum("_tokens").over(within), F.lit(0))).join(chunks, chunk)
    start, allowed = F.col("_start") + F.col("_before"), F.col("_epochs") * F.col("_total")
    block = F.least(F.floor(start / F.greatest(allowed, F.lit(1.0)) * n_blocks), F.lit(n_blocks - 1))
    return placed.where((F.col("epoch") == 0) | (start < allowed)).select(
        "document", "epoch", block.cast("long").alias("block"), F.xxhash64(F.lit(seed + 1), "epoch", "_key").alias("place")
    )
