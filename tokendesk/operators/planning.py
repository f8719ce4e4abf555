"""Plan versus actual: monthly flash results per asset class against a trailing budget.

The heavy step is the monthly aggregate over clean transactions (partial + final hash aggregation).
Everything after it works on one row per (month, class), a table whose size is bounded by the
calendar and the class list, not by the number of trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

UNCLASSIFIED = "unclassified"
BUDGET_GROWTH = 1.02
BUDGET_LOOKBACK = 3
VARIANCE_THRESHOLD = 0.05


def classify_assets(clean: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """Attach each transaction's asset class by exact symbol, defaulting to 'unclassified'.

    The reference table is tiny; Spark broadcasts it when its measured size is under the broadcast
    threshold, and falls back to a shuffle join otherwise.
    """
    ref = asset_classes.select("symbol", F.col("asset_class").alias("_class"))
    return clean.join(ref, "symbol", "left").select(
        "source",
        "event_id",
        "symbol",
        F.coalesce(F.col("_class"), F.lit(UNCLASSIFIED)).alias("asset_class"),
        "trade_month",
        "side",
        "notional_usd",
    )


def monthly_flash(classified: DataFrame) -> DataFrame:
    """Per (month, class): gross volume, net flow (sells positive), trade count, average ticket."""
    signed = F.when(F.col("side") == "SELL", F.col("notional_usd")).otherwise(-F.col("notional_usd"))
    agg = classified.groupBy("trade_month", "asset_class").agg(
        F.sum("notional_usd").alias("gross_volume_usd"),
        F.sum(signed).alias("net_flow_usd"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return agg.withColumn(
        "avg_ticket_usd", F.col("gross_volume_usd").cast("double") / F.col("trade_count")
    )


def _preceding_months(lookback: int) -> WindowSpec:
    return Window.partitionBy("asset_class").orderBy("trade_month").rowsBetween(-lookback, -1)


def with_budget(flash: DataFrame, growth: float = BUDGET_GROWTH,
                lookback: int = BUDGET_LOOKBACK) -> DataFrame:
    """Flash rows with ``budget_gross_volume_usd``.

    Budget = growth x mean gross of the class's up to ``lookback`` preceding reported months. Months
    without rows are skipped (a rows frame, not a range frame); a class's first month uses its own
    gross.
    """
    gross = F.col("gross_volume_usd").cast("double")
    mean = F.avg(gross).over(_preceding_months(lookback))
    return flash.withColumn("budget_gross_volume_usd", F.coalesce(mean, gross) * F.lit(growth))


def trailing_budget(flash: DataFrame, growth: float = BUDGET_GROWTH,
                    lookback: int = BUDGET_LOOKBACK) -> DataFrame:
    return with_budget(flash, growth, lookback).select(
        "trade_month", "asset_class", "gross_volume_usd", "budget_gross_volume_usd"
    )


def variance_report(budgeted: DataFrame, threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """Budgeted flash rows with variance in dollars, absolute variance fraction and the flag."""
    variance = F.col("gross_volume_usd").cast("double") - F.col("budget_gross_volume_usd")
    pct = F.abs(F.try_divide(variance, F.nullif(F.col("budget_gross_volume_usd"), F.lit(0.0))))
    return budgeted.select(
        "trade_month",
        "asset_class",
        "gross_volume_usd",
        "net_flow_usd",
        "trade_count",
        "avg_ticket_usd",
        "budget_gross_volume_usd",
        variance.alias("variance_usd"),
        pct.alias("variance_pct"),
        F.coalesce(pct > F.lit(threshold), F.lit(False)).alias("variance_flag"),
    )


def flash_variance_report(classified: DataFrame, growth: float = BUDGET_GROWTH,
                          lookback: int = BUDGET_LOOKBACK,
                          threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    return variance_report(with_budget(monthly_flash(classified), growth, lookback), threshold)


def variance_drivers(classified: DataFrame, report: DataFrame, growth: float = BUDGET_GROWTH,
                     lookback: int = BUDGET_LOOKBACK) -> DataFrame:
    """How much each symbol put its class over or under budget, for the flagged rows of ``report``.

    A flagged month's budget is split by the symbols' volumes in the months it was averaged from, so
    the contributions of a month and class add up to its variance. Everything after the first
    aggregate works on one row per month, class and symbol. Symbols with equal contributions rank by
    name, a missing name first.
    """
    volumes = classified.groupBy(F.col("trade_month").alias("_month"), "asset_class", "symbol").agg(
        F.sum("notional_usd").alias("_volume")
    )
    earlier = F.collect_list("trade_month").over(_preceding_months(lookback))
    flagged = report.select("trade_month", "asset_class", "variance_flag", earlier.alias("_earlier")).where("variance_flag")
    months = flagged.select(
        "trade_month", "asset_class", F.size("_earlier").alias("_n"),
        F.explode(F.array_append("_earlier", F.col("trade_month"))).alias("_month"),
    )
    own = F.col("_month") == F.col("trade_month")
    zero = F.lit(0).cast("decimal(38,12)")
    split = months.join(volumes, ["_month", "asset_class"]).groupBy("trade_month", "asset_class", "symbol").agg(
        F.coalesce(F.sum(F.when(own, F.col("_volume"))), zero).cast("decimal(38,12)").alias("actual_usd"),
        F.try_divide(
            F.coalesce(F.sum(F.when(~own, F.col("_volume"))), zero).cast("double") * F.lit(growth), F.first("_n")
        ).alias("symbol_budget_usd"),
    )
    contribution = F.col("actual_usd").cast("double") - F.col("symbol_budget_usd")
    largest_first = Window.partitionBy("trade_month", "asset_class").orderBy(
        F.abs("contribution_usd").desc(), F.col("symbol").asc_nulls_first()
    )
    return split.withColumn("contribution_usd", contribution).withColumn(
        "driver_rank", F.row_number().over(largest_first).cast("long")
    )


def variance_summary(report: DataFrame) -> DataFrame:
    """One row: months, classes, total gross, flagged month-class rows and their share."""
    agg = report.agg(
        F.count_distinct("trade_month").alias("months_covered"),
        F.count_distinct("asset_class").alias("asset_classes"),
        F.sum("gross_volume_usd").alias("total_gross_volume_usd"),
        F.count_if(F.col("variance_flag")).alias("months_flagged_over_5pct_variance"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "months_covered",
        "asset_classes",
        "total_gross_volume_usd",
        "months_flagged_over_5pct_variance",
        F.bround(
            F.try_divide(F.col("months_flagged_over_5pct_variance").cast("double"), F.col("_rows")), 4
        ).alias("pct_month_asset_rows_flagged"),
    )


def monthly_vs_plan(report: DataFrame) -> DataFrame:
    """Chart data: total gross and total budget per month, in whole dollars (half-even)."""
    return report.groupBy("trade_month").agg(
        F.bround(F.sum("gross_volume_usd"), 0).cast("double").alias("gross"),
        F.bround(F.sum("budget_gross_volume_usd"), 0).alias("budget"),
    )


def variance_by_class(report: DataFrame) -> DataFrame:
    """Chart data: mean variance percent per class (one place), ranked largest first.

    The ranking window runs over one row per class.
    """
    per_class = report.groupBy("asset_class").agg(
        F.bround(F.avg("variance_pct") * F.lit(100.0), 1).alias("variance_pct_mean")
    )
    w = Window.orderBy(F.col("variance_pct_mean").desc_nulls_last(), F.col("asset_class"))
    return per_class.withColumn("rank", F.row_number().over(w).cast("int"))


def symbol_reference_gaps(clean: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """Traded symbol texts missing from the reference, with their trades, volume and time span."""
    missing = clean.join(asset_classes.select("symbol"), "symbol", "left_anti")
    return missing.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("notional_usd").alias("gross_volume_usd"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
