"""Anomaly-model features of clean ledger trades.

* Per-symbol z-scores use a grouped aggregate joined back by symbol (a hot symbol is pre-aggregated
  map-side; the joined side has one row per symbol).
* The trailing seven-day count per counterparty never puts a whole counterparty in one task: time is
  cut into short buckets, each row is counted against its own bucket (running count), the full
  buckets in between (a per-bucket count table), and the bucket seven days back (that bucket's rows,
  shifted forward by seven days and merged into the row's own bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.functions.parsing import epoch_micros

FEATURES = ("quantity", "price_usd", "notional_usd", "z_qty", "z_price", "client_trade_count_7d")
Z_EPSILON = 1e-9
COUNT_WINDOW_DAYS = 7
# Buckets per count window; one bucket (about an hour) of one counterparty is the unit of work.
COUNT_WINDOW_SPLITS = 168


def attach_labels(ledger_clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Ledger trades with their planted-anomaly label (missing label = 0); amounts as doubles."""
    lab = labels.select("event_id", F.col("is_anomaly").alias("_label"))
    return ledger_clean.join(lab, "event_id", "left").select(
        "event_id",
        "timestamp",
        "symbol",
        "counterparty",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("price_usd").cast("double").alias("price_usd"),
        F.col("notional_usd").cast("double").alias("notional_usd"),
        F.coalesce(F.col("_label"), F.lit(0)).cast("int").alias("is_anomaly"),
    )


def symbol_zscores(ledger_clean: DataFrame, epsilon: float = Z_EPSILON) -> DataFrame:
    """z_qty and z_price against all trades of the same symbol (sample deviation + epsilon)."""
    scored = with_zscores(ledger_clean, symbol_statistics(ledger_clean), epsilon)
    return scored.select("event_id", "symbol", "z_qty", "z_price")


def symbol_statistics(trades: DataFrame) -> DataFrame:
    """Per symbol: the number of trades, and mean and sample deviation of quantity and price."""
    quantity, price = F.col("quantity").cast("double"), F.col("price_usd").cast("double")
    return trades.groupBy("symbol").agg(
        F.avg(quantity).alias("q_mean"),
        F.stddev_samp(quantity).alias("q_sd"),
        F.avg(price).alias("p_mean"),
        F.stddev_samp(price).alias("p_sd"),
        F.count(F.lit(1)).alias("n"),
    )


def with_zscores(trades: DataFrame, statistics: DataFrame, epsilon: float = Z_EPSILON) -> DataFrame:
    """``trades`` with z_qty and z_price against ``statistics``; null for a symbol with fewer than two trades there."""
    quantity, price = F.col("quantity").cast("double"), F.col("price_usd").cast("double")
    stats = statistics.select(F.struct(*statistics.columns).alias("_s"))
    joined = trades.join(stats, F.col("symbol").eqNullSafe(F.col("_s.symbol")), "left")
    several = F.col("_s.n") > 1
    return joined.select(
        *trades.columns,
        F.when(several, (quantity - F.col("_s.q_mean")) / (F.col("_s.q_sd") + F.lit(epsilon))).alias("z_qty"),
        F.when(several, (price - F.col("_s.p_mean")) / (F.col("_s.p_sd") + F.lit(epsilon))).alias("z_price"),
    )


def trailing_trade_count(ledger_clean: DataFrame, key: str = "counterparty",
                         days: int = COUNT_WINDOW_DAYS, splits: int = COUNT_WINDOW_SPLITS,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the same key in ``(t - days, t]`` that sort at or before the row by (time, event_id).

    A null key counts 1. Exact for any key size: work is partitioned by (key, bucket). ``carry`` names
    further columns of the trades to return.
    """
    window_us = int(days) * 86_400_000_000
    if window_us % splits:
        raise ValueError("splits must divide the count window into whole microseconds")
    width = window_us // splits
    rows = ledger_clean.select(
        "event_id", F.col(key).alias("_key"), "timestamp", epoch_micros(F.col("timestamp")).alias("_t"), *carry
    )
    keyed = rows.where(F.col("_key").isNotNull()).withColumn("_bucket", F.floor(F.col("_t") / width))

    # Rows per (key, bucket), and per row the rows of the (splits - 1) whole buckets before its own.
    per_bucket = keyed.groupBy("_key", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    middle = Window.partitionBy("_key").orderBy("_bucket").rangeBetween(-(splits - 1), -1)
    between = per_bucket.select(
        "_key", "_bucket", F.coalesce(F.sum("_n").over(middle), F.lit(0)).alias("_between")
    )

    # Own rows, plus the rows of bucket b - splits carried forward by one window into bucket b.
    own = keyed.select("event_id", "_key", "timestamp", "_bucket", "_t", F.lit(1).alias("_own"), *carry)
    carried = keyed.select(
        F.lit(None).cast("string").alias("event_id"),
        "_key",
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        (F.col("_bucket") + splits).alias("_bucket"),
        (F.col("_t") + window_us).alias("_t"),
        F.lit(0).alias("_own"),
    )
    merged = own.unionByName(carried, allowMissingColumns=True)
    # Carried rows sort before own rows at the same time: a row exactly one window back is out.
    w = Window.partitionBy("_key", "_bucket").orderBy("_t", "_own", "event_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("_key", "_bucket")
    carried_flag = 1 - F.col("_own")
    counted = merged.select(
        "event_id",
        "_key",
        "timestamp",
        "_bucket",
        "_own",
        (
            F.sum("_own").over(upto)
            + F.sum(carried_flag).over(whole)
            - F.sum(carried_flag).over(upto)
        ).alias("_near"),
        *carry,
    ).where(F.col("_own") == 1)
    keyed_counts = counted.join(between, ["_key", "_bucket"], "inner").select(
        "event_id",
        F.col("_key").alias(key),
        "timestamp",
        (F.col("_near") + F.col("_between")).cast("long").alias("client_trade_count_7d"),
        *carry,
    )
    unkeyed = rows.where(F.col("_key").isNull()).select(
        "event_id", F.col("_key").alias(key), "timestamp", F.lit(1).cast("long").alias("client_trade_count_7d"), *carry
    )
    return keyed_counts.unionByName(unkeyed)


def has_trade_count(trades: DataFrame) -> bool:
    return "client_trade_count_7d" in trades.columns


def counted_trades(ledger_clean: DataFrame, *more: str) -> DataFrame:
    """Trades with their trailing trade count and the columns the other features need, and ``more``.

    Only earlier trades count, so later ones never change a trade's row.
    """
    return trailing_trade_count(ledger_clean, carry=("symbol", "quantity", "price_usd", "notional_usd", *more))


def anomaly_features(ledger_clean: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
    """The six-number feature vector per trade, nulls as 0, in model order: ``(event_id, timestamp, features)``.

    Z-scores are against the trades themselves, or against stored ``statistics``. The amounts travel through
    the trade count, so the only join of whole trades is with the small table of symbol statistics. Trades that
    already have their trade count keep it.
    """
    counted = ledger_clean if has_trade_count(ledger_clean) else counted_trades(ledger_clean)
    vector = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES])
    scored = with_zscores(counted, symbol_statistics(ledger_clean) if statistics is None else statistics)
    return scored.select("event_id", "timestamp", vector.alias("features"))
