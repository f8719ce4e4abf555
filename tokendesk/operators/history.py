"""Mergeable daily summaries of trades: statistics per symbol and score sketches.

A day's summary is computed once from that day's trades. Mean and deviation before any date, and quantiles of
any period of whole days, come from the summaries alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.operators.evaluation import CONTAMINATION, stand_in_score
from tokendesk.operators.features import Z_EPSILON

MEASURES = {"qty": "quantity", "price": "price_usd"}
WINDOW_DAYS = 30
# Size of a day's score sketch. Ranks are then off by about 0.0004 of the rows, at up to some 400 KB a day.
SKETCH_SIZE = 16_000


def daily_statistics(trades: DataFrame) -> DataFrame:
    """Per symbol and trade date: the number of trades, and of each measure its mean, the squared deviations from it, and its limits."""
    parts = [F.count(F.lit(1)).alias("n")]
    for name, column in MEASURES.items():
        x = F.col(column).cast("double")
        parts += [F.avg(x).alias(f"{name}_mean"), (F.var_pop(x) * F.count(x)).alias(f"{name}_m2"), F.min(x).alias(f"{name}_min"), F.max(x).alias(f"{name}_max")]
    return trades.groupBy("symbol", "trade_date").agg(*parts)


def statistics_before(daily: DataFrame, day: dt.date | None = None) -> DataFrame:
    """``(symbol, trade_date, n, *_mean, *_sd)`` over all earlier days, for each day of a symbol or for ``day``.

    Sums are taken about the mean of the symbol's first day, which keeps them small. A deviation is null with
    fewer than two trades or when all values are equal. The windows run over a symbol's days, not its trades.
    """
    if day is not None:
        daily = daily.where(F.col("trade_date") < F.lit(day)).unionByName(
            daily.select("symbol", F.lit(day).alias("trade_date")).distinct(), allowMissingColumns=True
        )
    days = Window.partitionBy("symbol").orderBy("trade_date")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    columns = [n.alias("n")]
    for name in MEASURES:
        centre = F.first(f"{name}_mean").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        daily = daily.withColumn(f"{name}_centre", centre).withColumn(f"{name}_off", F.col(f"{name}_mean") - F.col(f"{name}_centre"))
        total = F.sum(F.col("n") * F.col(f"{name}_off")).over(before)
        squares = F.sum(F.col(f"{name}_m2") + F.col("n") * F.pow(f"{name}_off", F.lit(2.0))).over(before)
        differ = (n > 1) & (F.min(f"{name}_min").over(before) < F.max(f"{name}_max").over(before))
        variance = F.greatest(F.try_divide(squares - F.try_divide(total * total, n), n - 1), F.lit(0.0))
        columns += [
            (F.col(f"{name}_centre") + F.try_divide(total, n)).alias(f"{name}_mean"), F.when(differ, F.sqrt(variance)).alias(f"{name}_sd")
        ]
    found = daily.select("symbol", "trade_date", *columns)
    return found if day is None else found.where(F.col("trade_date") == F.lit(day))


def point_in_time_zscores(trades: DataFrame, daily: DataFrame) -> DataFrame:
    """Z-scores of each trade against its symbol's trades of earlier days; null without a deviation."""
    known = statistics_before(daily).select(F.struct("*").alias("_s"))
    same = F.col("symbol").eqNullSafe(F.col("_s.symbol")) & (F.col("trade_date") == F.col("_s.trade_date"))
    scores = [
        F.bround((F.col(column).cast("double") - F.col(f"_s.{name}_mean")) / (F.col(f"_s.{name}_sd") + F.lit(Z_EPSILON)), 6).alias(f"z_{name}")
        for name, column in MEASURES.items()
    ]
    return trades.join(known, same).select("event_id", "symbol", "trade_date", F.col("_s.n").alias("prior_trades"), *scores)


def daily_sketches(scores: DataFrame) -> DataFrame:
    """Per trade date: the number of scores and a sketch of their distribution."""
    return scores.groupBy("trade_date").agg(F.count("score").alias("n"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch"))


def period_threshold(sketches: DataFrame, *period: str, contamination: float = CONTAMINATION) -> DataFrame:
    """``(*period, window_trades, threshold)``: the approximate (1 - contamination) quantile over the days of each period."""
    merged = sketches.groupBy(*period).agg(F.sum("n").alias("window_trades"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantile = F.kll_sketch_get_quantile_double("sketch", F.lit(1.0 - contamination))
    return merged.select(*period, "window_trades", quantile.alias("threshold"))


def rolling_thresholds(scores: DataFrame, sketches: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per trade date: the threshold over it and the ``days`` - 1 days before, and its own trades above that.

    Each day's sketch joins the windows of the days after it, so the rows shuffled grow with days, not trades.
    """
    window = F.explode(F.sequence("trade_date", F.date_add("trade_date", days - 1))).alias("day")
    ahead = sketches.select(window, "n", "sketch").join(sketches.select(F.col("trade_date").alias("day")), "day", "left_semi")
    limits = period_threshold(ahead, "day")
    flagged = scores.join(limits, F.col("trade_date") == F.col("day")).groupBy("trade_date").agg(
        F.first("window_trades").alias("window_trades"), F.first("threshold").alias("threshold"),
        F.count_if(F.col("score") > F.col("threshold")).alias("n_flagged"),
    )
    return flagged


def scored(zscores: DataFrame) -> DataFrame:
    """``(event_id, trade_date, score)`` from point-in-time z-scores."""
    return stand_in_score(zscores).select("event_id", "trade_date", "score")
