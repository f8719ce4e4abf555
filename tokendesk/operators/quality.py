"""Cleaning stage: deduplicate, type, quality-gate and enrich normalized transactions.

Deduplication is a hash aggregate, not a window: each (source, event_id) keeps the smallest of one
ordering struct, so map-side partial aggregation collapses copies before the shuffle and a key with
very many copies never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokendesk.functions.parsing import epoch_micros, parse_decimal, parse_timestamp
from tokendesk.sources.schemas import NORMALIZED_COLUMNS

KEY = ("source", "event_id")

# Text columns that break ties between otherwise equal copies, compared in this order, nulls first.
TIE_BREAK = ("timestamp", "symbol", "side", "quantity", "price_usd", "counterparty",
             "chain_or_broker", "settlement_ref")

TYPED = {
    "timestamp": lambda c: parse_timestamp(c),
    "quantity": lambda c: parse_decimal(c, 18, 6),
    "price_usd": lambda c: parse_decimal(c, 18, 6),
}


def passes_gate(quantity: Column, price: Column, timestamp: Column) -> Column:
    """The quality gate on typed values: quantity > 0, price > 0 and a time; never null."""
    return F.coalesce((quantity > 0) & (price > 0) & timestamp.isNotNull(), F.lit(False))


def reject_reason(quantity: Column, price: Column, timestamp: Column) -> Column:
    """First failing gate test, or null for a row that passes."""
    return (
        F.when(F.coalesce(quantity <= 0, F.lit(True)), "bad_quantity")
        .when(F.coalesce(price <= 0, F.lit(True)), "bad_price")
        .when(timestamp.isNull(), "bad_timestamp")
    )


def with_typed(normalized: DataFrame) -> DataFrame:
    """Add typed copies ``t_timestamp``, ``t_quantity``, ``t_price_usd`` and the ``valid`` flag."""
    df = normalized
    for name, parse in TYPED.items():
        df = df.withColumn(f"t_{name}", parse(F.col(name)))
    return df.withColumn(
        "valid", passes_gate(F.col("t_quantity"), F.col("t_price_usd"), F.col("t_timestamp"))
    )


def preference() -> Column:
    """A copy with its typed values, as a struct of which the smallest is the preferred copy.

    Preference: a copy that passes the gate, then the latest ``received_at``, then the smallest tie
    break texts (nulls first). Works on the output of :func:`with_typed`.
    """
    latest_first = F.coalesce(-epoch_micros(F.col("received_at")), F.lit(9223372036854775807))
    carried = [c for c in NORMALIZED_COLUMNS if c not in KEY and c not in TIE_BREAK]
    return F.struct(
        F.when(F.col("valid"), 0).otherwise(1).alias("_invalid"),
        latest_first.alias("_latest"),
        *[F.col(c) for c in TIE_BREAK],
        *[F.col(c) for c in carried],
        "t_timestamp",
        "t_quantity",
        "t_price_usd",
        "valid",
    )


def best_copies(normalized: DataFrame) -> DataFrame:
    """One row per (source, event_id): the preferred copy, its typed values and its copy count.

    The choice is ``min`` of one struct per key, a partial aggregation that sorts its rows. Keys begin alike, so
    their hash goes first: comparing two numbers tells most of them apart.
    """
    typed = with_typed(normalized)
    best = typed.groupBy(F.xxhash64(*KEY).alias("_hash"), *KEY).agg(F.min(preference()).alias("_best"), F.count(F.lit(1)).alias("copies"))
    fields = [c for c in NORMALIZED_COLUMNS if c not in KEY] + [
        "t_timestamp", "t_quantity", "t_price_usd", "valid"
    ]
    return best.select(*KEY, *[F.col("_best")[c].alias(c) for c in fields], "copies")


def dedupe_transactions(normalized: DataFrame) -> DataFrame:
    """The chosen raw copy per (source, event_id), columns unchanged."""
    return best_copies(normalized).select(*NORMALIZED_COLUMNS)


def cast_transactions(best: DataFrame) -> DataFrame:
    """Typed columns of the chosen copies: time, quantity and price; invalid text is null.

    Takes the output of :func:`best_copies` (or :func:`dedupe_transactions`, in which case the
    values are parsed here).
    """
    if "t_quantity" not in best.columns:
        best = with_typed(best)
    return best.select(
        *[
            F.col(f"t_{c}").alias(c) if c in TYPED else F.col(c)
            for c in NORMALIZED_COLUMNS
        ]
    )


def quarantined_transactions(best: DataFrame) -> DataFrame:
    """Chosen copies that fail the gate, with the first failing test and their raw texts."""
    if "t_quantity" not in best.columns:
        best = with_typed(best)
    reason = reject_reason(F.col("t_quantity"), F.col("t_price_usd"), F.col("t_timestamp"))
    return best.where(~F.col("valid")).select(
        *KEY,
        reason.alias("reject_reason"),
        F.col("quantity").alias("raw_quantity"),
        F.col("price_usd").alias("raw_price_usd"),
        F.col("timestamp").alias("raw_timestamp"),
    )


def derive_trade_columns(typed: DataFrame) -> DataFrame:
    """Add exact notional (quantity x price, decimal(37,12)), trade date and 'yyyy-MM' month."""
    return typed.withColumns(
        {
            "notional_usd": F.col("quantity") * F.col("price_usd"),
            "trade_date": F.to_date("timestamp"),
            "trade_month": F.date_format("timestamp", "yyyy-MM"),
        }
    )


def clean_transactions(best: DataFrame) -> DataFrame:
    """Gold rows: chosen copies that pass the gate, typed and with trade columns."""
    if "t_quantity" not in best.columns:
        best = with_typed(best)
    return derive_trade_columns(cast_transactions(best.where("valid")))


def quality_counts() -> list[Column]:
    """What the report needs to know of the output of :func:`best_copies`, whose ``copies`` hold the duplicates."""
    return [
        F.sum("copies").alias("rows_ingested"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("valid")).alias("rows_loaded_gold"),
    ]


COUNTED = "rows_ingested long, keys long, rows_loaded_gold long"


def quality_report(best: DataFrame) -> DataFrame:
    """One row: ingested = duplicates dropped + rejected + loaded, and the pass rate."""
    return quality_summary(best.agg(*quality_counts()))


def quality_summary(counts: DataFrame) -> DataFrame:
    """The report from ``quality_counts``, which a job can also observe while it writes the rows."""
    counts = counts.fillna(0, ["rows_ingested"])
    return counts.select(
        "rows_ingested",
        (F.col("rows_ingested") - F.col("keys")).alias("duplicate_rows_dropped"),
        (F.col("keys") - F.col("rows_loaded_gold")).alias("rows_rejected_quality_gate"),
        "rows_loaded_gold",
        F.bround(
            F.try_divide(F.col("rows_loaded_gold").cast("double"), F.col("rows_ingested")), 4
        ).alias("data_quality_pass_rate"),
    )


def duplicate_event_report(normalized: DataFrame) -> DataFrame:
    """Keys that arrived more than once: copies, distinct versions, first and last arrival.

    A version is a distinct combination of the tie-break texts with nulls equal; counting distinct
    structs keeps rows whose fields are null.
    """
    version = F.struct(*[F.col(c) for c in TIE_BREAK])
    return (
        normalized.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") >= 2)
    )
