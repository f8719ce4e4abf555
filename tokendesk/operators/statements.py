"""Monthly client statements: holdings, their value and the month's profit.

One first-in-first-out run serves all month ends, as later trades never change earlier matches. Each piece
of a purchase is added in the month it was bought and taken off in the month it was sold; running totals
over an account's months then give every closing balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.operators.lineage import materialize
from tokendesk.operators.tax import ACCOUNT, AMOUNT, fifo_positions, fifo_segments


def _month(time: str) -> Column:
    return F.date_format(time, "yyyy-MM")


def _every_month(rows: DataFrame, key: tuple[str, ...], months: DataFrame) -> DataFrame:
    """Repeat each key's row of a month for the months up to its next row, numbered ``at``; ``own`` marks the first."""
    order = Window.partitionBy(*key).orderBy("nth")
    until = F.coalesce(F.lead("nth").over(order) - 1, F.col("n_months"))
    spread = rows.join(months, "trade_month").drop("trade_month").withColumn("_until", until)
    return spread.withColumn("at", F.explode(F.sequence("nth", "_until"))).withColumn(
        "own", F.col("at") == F.col("nth")
    ).drop("nth", "n_months", "_until")


def monthly_statements(trades: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per account and month from the account's first trade on, up to the last month with any trade.

    ``trades`` are the clients' trades, ``ledger`` the clean ledger transactions, whose last price up to a month's end
    values the holding. The value is null without a price, unless nothing is held; the profit is null where it
    depends on such a value.
    """
    positions = fifo_positions(trades)
    last = F.max_by("price_usd", F.struct("timestamp", "event_id"))
    prices = materialize(ledger.groupBy("symbol", "trade_month").agg(last.alias("closing_price_usd")))
    active = positions.select(*ACCOUNT, _month("timestamp").alias("trade_month")).distinct()
    # One row per calendar month, so one task may number them.
    every = Window.orderBy("trade_month")
    months = materialize(
        prices.select("trade_month").union(active.select("trade_month")).distinct().select(
            "trade_month", F.row_number().over(every).alias("nth"), F.count("*").over(Window.partitionBy()).alias("n_months")
        ).withColumn("n_months", F.col("n_months").cast("int"))
    )

    cost = F.col("quantity") * F.col("buy_price_usd")
    gain = F.col("quantity") * F.col("sell_price_usd") - cost
    bought = F.struct(_month("buy_date").alias("trade_month"), F.col("quantity").alias("held"), cost.alias("cost"),
                      F.lit(None).cast("decimal(38,12)").alias("gain"))
    sold = F.struct(_month("sell_date").alias("trade_month"), (-F.col("quantity")).alias("held"), (-cost).alias("cost"),
                    gain.cast("decimal(38,12)").alias("gain"))
    changes = fifo_segments(positions).select(*ACCOUNT, F.inline(F.array(bought, sold))).where("trade_month is not null")

    def sum_of(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(AMOUNT).alias(name)

    monthly = changes.unionByName(active, allowMissingColumns=True).groupBy(*ACCOUNT, "trade_month").agg(
        sum_of("held"), sum_of("cost"), sum_of("gain")
    )
    so_far = Window.partitionBy(*ACCOUNT).orderBy("trade_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = monthly.select(
        *ACCOUNT, "trade_month", "gain",
        F.sum("held").over(so_far).cast("decimal(19,6)").alias("held"), F.sum("cost").over(so_far).cast(AMOUNT).alias("cost"),
    )
    priced = _every_month(balances, ACCOUNT, months).join(
        _every_month(prices.where("symbol is not null"), ("symbol",), months).drop("own"), ["symbol", "at"], "left"
    )
    value = F.when(F.col("held") == 0, F.lit(0)).otherwise(F.col("held") * F.col("closing_price_usd")).cast(AMOUNT)
    rows = priced.withColumn("value", value).withColumn("unrealized", (F.col("value") - F.col("cost")).cast(AMOUNT))
    realized = F.when(F.col("own"), F.col("gain")).otherwise(F.lit(0)).cast(AMOUNT)
    in_order = Window.partitionBy(*ACCOUNT).orderBy("at")
    before = F.when(F.row_number().over(in_order) == 1, F.lit(0)).otherwise(F.lag("unrealized").over(in_order)).cast(AMOUNT)
    profit = (realized + F.col("unrealized")).cast(AMOUNT) - before
    amounts = {"closing_value_usd": F.col("value"), "realized_gain_usd": realized, "profit_usd": profit}
    closed = rows.select(
        *ACCOUNT, F.col("at").alias("nth"), F.col("held").cast("decimal(28,6)").alias("closing_quantity"),
        F.col("cost").cast("decimal(38,12)").alias("closing_cost_usd"), "closing_price_usd",
        *[column.cast("decimal(38,12)").alias(name) for name, column in amounts.items()],
    )
    return closed.join(months.drop("n_months"), "nth").select(
        *ACCOUNT, "trade_month", "closing_quantity", "closing_cost_usd", "closing_price_usd", *amounts
    )
