"""Tax stage: FIFO lot matching, realized gains, wash sales and Form 1099-DA staging.

FIFO without a queue: on each account's trades in (timestamp, event_id) order, running totals place
every buy on an interval ``(B - q, B]`` of the cumulative bought quantity and every sell on the interval
``(E_prev, E]`` of the cumulative *matched* sold quantity, where ``E = S - D`` and ``D`` is the running
maximum of oversold quantity (what a queue drops when it is empty). A realized lot is the overlap of a
buy interval and a sell interval. Sorting all interval end points of the account in descending order
and carrying the nearest buy and sell end at or above each point gives every overlap as one segment,
without a join.

Wash sales need only the nearest purchase on each side of the sale. Purchases are first reduced to
one row per (account, day) with the day's first and last purchase time; the nearest-purchase windows
then run over calendar days, whose count per account is bounded by the calendar however many trades
an account has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.functions.parsing import elapsed_micros
from tokendesk.operators.combine import side_by_side
from tokendesk.operators.lineage import materialize

ACCOUNT = ("client_id", "symbol")
LONG_TERM_DAYS = 365
WASH_SALE_DAYS = 30
TAX_RATES = {"short_term": 0.32, "long_term": 0.18}

DAY_MICROS = 86_400_000_000
QTY = "decimal(18,6)"
RUNNING = "decimal(38,6)"
# Sums and differences of this type keep all 12 places.
AMOUNT = "decimal(37,12)"


def client_trades(clean: DataFrame) -> DataFrame:
    """Clean transactions that belong to a client (the broker rows): the tax job's input."""
    return clean.where(F.col("client_id").isNotNull()).select(
        "event_id", "client_id", "symbol", "side", "quantity", "price_usd", "timestamp"
    )


def ordered_chunks(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Tag rows with ``name``: the index of their range of the total order ``order``.

    Range partitioning splits the order into balanced, contiguous chunks, so a large account is
    spread over several chunks; the tagged rows are checkpointed so the assignment stays fixed.
    """
    return materialize(df.repartitionByRange(*order).withColumn(name, F.spark_partition_id()))


def fifo_positions(trades: DataFrame) -> DataFrame:
    """Per trade, its place on the account's cumulative-quantity axis.

    Adds ``is_buy``, ``pos`` (``B`` for a buy, ``E`` for a sell), ``pos_start`` (``B - q`` or
    ``E_prev``) and, for sells, ``dropped`` (quantity of this sell that found no open lot).

    Two-level scan: running totals within each chunk of an account's time order, plus per-chunk
    offsets from a small table with one row per (account, chunk).
    """
    is_buy = F.col("side") == "BUY"
    qty = F.col("quantity").cast(RUNNING)
    zero = F.lit(0).cast(RUNNING)
    chunked = ordered_chunks(
        trades.withColumns({"is_buy": is_buy,
                            "_bq": F.when(is_buy, qty).otherwise(zero),
                            "_sq": F.when(is_buy, zero).otherwise(qty)}),
        [*[F.col(c) for c in ACCOUNT], F.col("timestamp"), F.col("event_id")],
        "_chunk",
    )
    local = Window.partitionBy(*ACCOUNT, "_chunk").orderBy("timestamp", "event_id")
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    rows = chunked.withColumns({"_bl": F.sum("_bq").over(upto), "_sl": F.sum("_sq").over(upto)})
    rows = rows.withColumns({
        "_ml": F.max(F.col("_sl") - F.col("_bl")).over(upto),
        "_ml_prev": F.max(F.col("_sl") - F.col("_bl")).over(before),
    })
    totals = rows.groupBy(*ACCOUNT, "_chunk").agg(
        F.sum("_bq").alias("_tb"), F.sum("_sq").alias("_ts"), F.max(F.col("_sl") - F.col("_bl")).alias("_mx")
    )
    earlier = Window.partitionBy(*ACCOUNT).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *ACCOUNT, "_chunk", "_mx",
        F.coalesce(F.sum("_tb").over(earlier), zero).cast(RUNNING).alias("_ob"),
        F.coalesce(F.sum("_ts").over(earlier), zero).cast(RUNNING).alias("_os"),
    )
    offsets = offsets.withColumn(
        "_db",
        F.greatest(zero, F.max(F.col("_os") - F.col("_ob") + F.col("_mx")).over(earlier)).cast(RUNNING),
    ).drop("_mx")
    joined = rows.join(offsets, [*ACCOUNT, "_chunk"], "inner")
    gap = F.col("_os") - F.col("_ob")
    b = F.col("_ob") + F.col("_bl")
    s_ = F.col("_os") + F.col("_sl")
    d = F.greatest(F.col("_db"), gap + F.col("_ml"), zero)
    d_prev = F.greatest(F.col("_db"), gap + F.col("_ml_prev"), zero)
    e = s_ - d
    e_prev = s_ - F.col("_sq") - d_prev
    return joined.select(
        *trades.columns,
        "is_buy",
        F.when(F.col("is_buy"), b).otherwise(e).cast(RUNNING).alias("pos"),
        F.when(F.col("is_buy"), b - qty).otherwise(e_prev).cast(RUNNING).alias("pos_start"),
        F.when(F.col("is_buy"), zero).otherwise(d - d_prev).cast(RUNNING).alias("dropped"),
    )


def fifo_segments(positions: DataFrame) -> DataFrame:
    """Every piece of the cumulative axis between consecutive end points, with its owning buy and sell.

    ``sell_event_id`` is null for pieces above the last matched sale: inventory still open.

    End points are split into contiguous chunks of the (account, position) order. Within a chunk a
    descending scan carries the nearest buy and sell at or above each point; a point with none in
    its own chunk takes the lowest one of the nearest higher chunk, from a table with one row per
    (account, chunk).
    """
    chunked = ordered_chunks(
        positions.select(
            *ACCOUNT, "pos", "timestamp", "event_id", "is_buy",
            F.struct("event_id", "timestamp", "price_usd").alias("_me"),
        ),
        [*[F.col(c) for c in ACCOUNT], F.col("pos"), F.col("timestamp"), F.col("event_id")],
        "_chunk",
    )
    desc = Window.partitionBy(*ACCOUNT, "_chunk").orderBy(
        F.col("pos").desc(), F.col("timestamp").desc(), F.col("event_id").desc()
    )
    upto = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buy_me = F.when(F.col("is_buy"), F.col("_me"))
    sell_me = F.when(~F.col("is_buy"), F.col("_me"))
    rows = chunked.select(
        *ACCOUNT, "_chunk", "pos",
        F.last(buy_me, ignorenulls=True).over(upto).alias("_buy"),
        F.last(sell_me, ignorenulls=True).over(upto).alias("_sell"),
        F.lead("pos", 1).over(desc).alias("_next"),
    )
    point = F.struct("pos", "timestamp", "event_id")
    summary = chunked.groupBy(*ACCOUNT, "_chunk").agg(
        F.min_by(buy_me, F.when(F.col("is_buy"), point)).alias("_low_buy"),
        F.min_by(sell_me, F.when(~F.col("is_buy"), point)).alias("_low_sell"),
        F.max("pos").alias("_top"),
    )
    higher = Window.partitionBy(*ACCOUNT).orderBy(F.col("_chunk").desc())
    above = higher.rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(
        *ACCOUNT, "_chunk",
        F.last("_low_buy", ignorenulls=True).over(above).alias("_carry_buy"),
        F.last("_low_sell", ignorenulls=True).over(above).alias("_carry_sell"),
        F.lead("_top", 1).over(higher).alias("_below_top"),
    )
    joined = rows.join(carries, [*ACCOUNT, "_chunk"], "inner")
    buy = F.coalesce(F.col("_buy"), F.col("_carry_buy"))
    sell = F.coalesce(F.col("_sell"), F.col("_carry_sell"))
    size = (F.col("pos") - F.coalesce(F.col("_next"), F.col("_below_top"), F.lit(0))).cast(QTY)
    return joined.select(
        *ACCOUNT,
        size.alias("quantity"),
        buy["event_id"].alias("buy_event_id"),
        buy["timestamp"].alias("buy_date"),
        buy["price_usd"].alias("buy_price_usd"),
        sell["event_id"].alias("sell_event_id"),
        sell["timestamp"].alias("sell_date"),
        sell["price_usd"].alias("sell_price_usd"),
    ).where((F.col("quantity") > 0) & F.col("buy_event_id").isNotNull())


def fifo_match(trades: DataFrame) -> DataFrame:
    """One row per (sell, buy lot) with the positive quantity the sell took from that lot."""
    segments = fifo_segments(fifo_positions(trades))
    return segments.where(F.col("sell_event_id").isNotNull()).select(
        *ACCOUNT, "buy_event_id", "sell_event_id", "buy_date", "sell_date", "quantity",
        "buy_price_usd", "sell_price_usd",
    )


def open_lots(trades: DataFrame) -> DataFrame:
    """Purchases still partly or wholly unsold after all of their account's trades."""
    return open_pieces(fifo_segments(fifo_positions(trades)))


def open_pieces(segments: DataFrame) -> DataFrame:
    """The unsold part of each purchase from the output of :func:`fifo_segments`."""
    unsold = segments.where(F.col("sell_event_id").isNull())
    return unsold.groupBy(*ACCOUNT, "buy_event_id", "buy_date", "buy_price_usd").agg(
        F.sum("quantity").cast(QTY).alias("remaining_quantity")
    )


def last_prices(trades: DataFrame) -> DataFrame:
    """Per symbol, the price of its last trade by (timestamp, event_id)."""
    last = F.max_by("price_usd", F.struct("timestamp", "event_id"))
    return trades.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(last.alias("last_price_usd"))


def portfolio_profit(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Per account: open quantity and cost, market value at the last price, realized and unrealized gain.

    One FIFO run gives both the sold and the open pieces of every purchase. Accounts that only sold what they
    did not have are listed with zeros; without a price, the value of an open holding is null.
    """
    priced = fifo_segments(fifo_positions(trades)).join(prices, "symbol", "left")
    is_open = F.col("sell_event_id").isNull()
    cost = F.col("quantity") * F.col("buy_price_usd")
    pieces = priced.select(
        *ACCOUNT,
        F.when(is_open, F.col("quantity")).alias("open"),
        F.when(is_open, cost).alias("cost"),
        F.when(is_open, F.col("quantity") * F.col("last_price_usd")).alias("value"),
        F.when(~is_open, F.col("quantity") * F.col("sell_price_usd") - cost).alias("gain"),
    )
    every = trades.select(*ACCOUNT).distinct()

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(AMOUNT).alias(name)

    sums = pieces.unionByName(every, allowMissingColumns=True).groupBy(*ACCOUNT).agg(
        F.coalesce(F.sum("open"), F.lit(0)).cast("decimal(28,6)").alias("open_quantity"),
        total("cost"), total("gain"), F.sum("value").cast(AMOUNT).alias("value"),
    ).join(prices, "symbol", "left")
    value = F.when(F.col("open_quantity") == 0, F.lit(0).cast(AMOUNT)).when(F.col("last_price_usd").isNotNull(), F.col("value"))
    unrealized = (value - F.col("cost")).cast(AMOUNT)
    columns = {
        "open_cost_usd": F.col("cost"), "last_price_usd": None, "market_value_usd": value, "realized_gain_usd": F.col("gain"),
        "unrealized_gain_usd": unrealized, "total_gain_usd": F.col("gain") + unrealized,
    }
    return sums.select(
        *ACCOUNT, "open_quantity",
        *[F.col(name) if column is None else column.cast("decimal(38,12)").alias(name) for name, column in columns.items()],
    )


def oversold_quantity(trades: DataFrame) -> DataFrame:
    """Per account, the sold quantity dropped because no lot was open, and how many sells dropped."""
    positions = fifo_positions(trades).where(~F.col("is_buy") & (F.col("dropped") > 0))
    return positions.groupBy(*ACCOUNT).agg(
        F.sum("dropped").cast(QTY).alias("unmatched_quantity"),
        F.count(F.lit(1)).alias("unmatched_sells"),
    )


def realized_gains(matched: DataFrame, long_term_days: int = LONG_TERM_DAYS) -> DataFrame:
    """Proceeds, basis and gain (exact decimals), whole days held and the holding period."""
    days = F.floor(elapsed_micros(F.col("buy_date"), F.col("sell_date")) / F.lit(DAY_MICROS))
    proceeds = F.col("quantity") * F.col("sell_price_usd")
    basis = F.col("quantity") * F.col("buy_price_usd")
    return matched.select(
        *ACCOUNT, "buy_event_id", "sell_event_id", "buy_date", "sell_date", "quantity",
        proceeds.alias("proceeds_usd"),
        basis.alias("cost_basis_usd"),
        (proceeds - basis).alias("gain_loss_usd"),
        F.when(days > long_term_days, "long_term").otherwise("short_term").alias("holding_period"),
        days.cast("long").alias("holding_days"),
    )


def purchase_days(trades: DataFrame) -> DataFrame:
    """One row per (account, day) with purchases: the day's first and last purchase time."""
    buys = trades.where(F.col("side") == "BUY")
    return buys.groupBy(*ACCOUNT, F.to_date("timestamp").alias("day")).agg(
        F.min("timestamp").alias("first_buy"), F.max("timestamp").alias("last_buy")
    )


def flag_wash_sales(realized: DataFrame, trades: DataFrame, days: int = WASH_SALE_DAYS) -> DataFrame:
    """Add ``wash_sale_flag``: a loss with a purchase of the account within +-days of the sale.

    Both ends are inclusive and the lot's own purchase counts. Per (account, sale day) the nearest
    purchase before and after is found on the day table, then joined back to the lots by key.
    """
    bought = purchase_days(trades)
    sale_days = realized.select(*ACCOUNT, F.to_date("sell_date").alias("day")).distinct()
    calendar = (
        bought.unionByName(sale_days, allowMissingColumns=True)
        .groupBy(*ACCOUNT, "day")
        .agg(F.min("first_buy").alias("first_buy"), F.max("last_buy").alias("last_buy"))
    )
    # Both windows look back, one from each end: Spark adds up such a frame once, not anew for each row.
    before = Window.partitionBy(*ACCOUNT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*ACCOUNT).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    near = calendar.select(
        *ACCOUNT,
        "day",
        F.col("first_buy").isNotNull().alias("_same_day"),
        F.last("last_buy", ignorenulls=True).over(before).alias("_prev_buy"),
        F.last("first_buy", ignorenulls=True).over(after).alias("_next_buy"),
    )
    window = F.expr(f"INTERVAL {int(days)} DAYS")
    lots = realized.withColumn("day", F.to_date("sell_date"))
    joined = lots.join(near, [*ACCOUNT, "day"], "left")
    nearby = (
        F.coalesce(F.col("_same_day"), F.lit(False))
        | F.coalesce(F.col("_prev_buy") >= F.col("sell_date") - window, F.lit(False))
        | F.coalesce(F.col("_next_buy") <= F.col("sell_date") + window, F.lit(False))
    )
    return joined.select(
        *realized.columns, ((F.col("gain_loss_usd") < 0) & nearby).alias("wash_sale_flag")
    )


def lot_tax_estimate(flagged: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Disallowed loss, adjusted gain and estimated tax per lot; losses never offset gains."""
    rates = rates or TAX_RATES
    rate_map = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])
    zero = F.lit(0).cast("decimal(38,12)")
    washed = F.col("wash_sale_flag")
    gain = F.col("gain_loss_usd").cast("decimal(38,12)")
    adjusted = F.when(washed, zero).otherwise(gain)
    rate = F.try_element_at(rate_map, F.col("holding_period"))
    return flagged.select(
        *flagged.columns,
        F.when(washed, -gain).otherwise(zero).alias("disallowed_loss_usd"),
        adjusted.alias("adjusted_gain_usd"),
        rate.alias("est_tax_rate"),
        (F.greatest(adjusted, zero).cast("double") * rate).alias("est_tax_liability_usd"),
    )


def form_1099da_staging(lots: DataFrame) -> DataFrame:
    """Per (client, symbol, holding period): proceeds, basis, net gain, disallowed loss, tax, lots."""
    return lots.groupBy("client_id", "symbol", "holding_period").agg(
        F.sum("proceeds_usd").alias("total_proceeds_usd"),
        F.sum("cost_basis_usd").alias("total_cost_basis_usd"),
        F.sum("adjusted_gain_usd").alias("net_gain_loss_usd"),
        F.sum("disallowed_loss_usd").alias("disallowed_wash_sale_loss_usd"),
        F.sum("est_tax_liability_usd").alias("est_tax_liability_usd"),
        F.count(F.lit(1)).alias("lot_count"),
    )


def tax_summary(lots: DataFrame, staging: DataFrame) -> DataFrame:
    """One row: clients, lots, washed lots, and total net gain, tax and disallowed loss (0 if none)."""
    zero = F.lit(0).cast("decimal(38,12)")
    lot_counts = lots.agg(
        F.count(F.lit(1)).alias("realized_lots"),
        F.count_if(F.col("wash_sale_flag")).alias("wash_sale_flagged_lots"),
    )
    totals = staging.agg(
        F.count_distinct("client_id").alias("clients_processed"),
        F.coalesce(F.sum("net_gain_loss_usd"), zero).alias("total_net_gain_loss_usd"),
        F.coalesce(F.sum("est_tax_liability_usd"), F.lit(0.0)).alias("total_estimated_tax_liability_usd"),
        F.coalesce(F.sum("disallowed_wash_sale_loss_usd"), zero).alias("total_disallowed_wash_sale_loss_usd"),
    )
    return side_by_side(totals, lot_counts).select(
        "clients_processed", "realized_lots", "wash_sale_flagged_lots", "total_net_gain_loss_usd",
        "total_estimated_tax_liability_usd", "total_disallowed_wash_sale_loss_usd",
    )


def tax_by_holding_period(staging: DataFrame) -> DataFrame:
    """Chart data: estimated tax per holding period in whole dollars."""
    return staging.groupBy("holding_period").agg(
        F.bround(F.sum("est_tax_liability_usd"), 0).alias("est_tax_liability_usd")
    )


def client_tax_totals(staging: DataFrame) -> DataFrame:
    """Per client: staged totals across symbols and holding periods, lot counts by period, symbols."""
    return staging.groupBy("client_id").agg(
        F.sum("total_proceeds_usd").alias("total_proceeds_usd"),
        F.sum("total_cost_basis_usd").alias("total_cost_basis_usd"),
        F.sum("net_gain_loss_usd").alias("net_gain_loss_usd"),
        F.sum("disallowed_wash_sale_loss_usd").alias("disallowed_wash_sale_loss_usd"),
        F.sum("est_tax_liability_usd").alias("est_tax_liability_usd"),
        F.coalesce(F.sum(F.when(F.col("holding_period") == "short_term", F.col("lot_count"))), F.lit(0))
        .cast("long").alias("short_term_lots"),
        F.coalesce(F.sum(F.when(F.col("holding_period") == "long_term", F.col("lot_count"))), F.lit(0))
        .cast("long").alias("long_term_lots"),
        F.count_distinct("symbol").alias("symbols"),
    )

