"""Month-end volumes as known at the close, against the final ones.

A month closes when the next one begins. Which copy of a trade was the best known at a close depends only
on the copies' months of arrival, so each trade is first reduced to its best copy per month of arrival
(a partial aggregate). The best copy so far then stays in force from its month until the next arrival,
and counts for the close of its own trade month if that falls in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.operators import planning, quality

# Sorts after every month: copies without an arrival time count only in the final figures.
NEVER = "~"


def month_close_restatement(normalized: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """Per month and asset class: volume at the close, late and corrected amounts, and final volume.

    ``closed_volume_usd + late_usd + corrected_usd = final_volume_usd``. A trade is late if the closed figures
    of its final month and class lack it. Everything else that changed is in ``corrected_usd``.
    """
    arrived = F.coalesce(F.date_format("received_at", "yyyy-MM"), F.lit(NEVER)).alias("_arrived")
    copies = quality.with_typed(normalized).groupBy(*quality.KEY, arrived).agg(F.min(quality.preference()).alias("_copy"))
    by_arrival = Window.partitionBy(*quality.KEY).orderBy("_arrived")
    known = copies.select(
        *quality.KEY, "_arrived",
        F.min("_copy").over(by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_best"),
        F.lead("_arrived").over(by_arrival).alias("_next"),
    ).where("_best.valid")
    trades = known.select(
        *quality.KEY, "_arrived", "_next",
        F.col("_best.symbol").alias("symbol"),
        F.date_format("_best.t_timestamp", "yyyy-MM").alias("trade_month"),
        (F.col("_best.t_quantity") * F.col("_best.t_price_usd")).alias("notional_usd"),
    )
    ref = asset_classes.select("symbol", F.col("asset_class").alias("_class"))
    month, usd = F.col("trade_month"), F.col("notional_usd")
    is_final = F.col("_next").isNull()
    at_close = (F.col("_arrived") != NEVER) & (F.col("_arrived") <= month) & (is_final | (month < F.col("_next")))
    # A trade has at most one version at the close of a month, and one final version.
    per_trade = trades.join(ref, "symbol", "left").groupBy(
        *quality.KEY, "trade_month", F.coalesce("_class", F.lit(planning.UNCLASSIFIED)).alias("asset_class")
    ).agg(F.max(F.when(at_close, usd)).alias("closed"), F.max(F.when(is_final, usd)).alias("final"))
    late = F.when(F.col("closed").isNull(), F.col("final"))

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(37,12)")

    sums = per_trade.where("closed is not null or final is not null").groupBy("trade_month", "asset_class").agg(
        total(F.col("closed")).alias("closed"), F.count("closed").alias("closed_trades"),
        total(late).alias("late"), F.count(late).alias("late_trades"), total(F.col("final")).alias("final"),
    )
    changed = (F.col("final") - F.col("closed")).cast("decimal(37,12)") - F.col("late")
    amount = "decimal(38,12)"
    return sums.select(
        "trade_month", "asset_class", F.col("closed").cast(amount).alias("closed_volume_usd"), "closed_trades",
        F.col("late").cast(amount).alias("late_usd"), "late_trades", changed.cast(amount).alias("corrected_usd"),
        F.col("final").cast(amount).alias("final_volume_usd"),
    )
