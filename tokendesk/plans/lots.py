"""A store of realized lots that replays only what a change of trades can reach.

First-in-first-out matching has no memory but the open lots. When an account's trades change from some time
on, the open lots of that time follow from the store: undo the later sales. The replay then starts from those
lots, and older sales are neither read nor matched again. Only wash-sale flags reach further back, by the wash
window.

Each refresh is written as a generation of its own, with the times from which it replaces the lots of the
accounts it touches. Files of other accounts stay as they are. A generation counts once its commit is written,
so one that was stopped half-way is written again, and the same trades again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokendesk.operators import tax
from tokendesk.operators.lineage import materialize
from tokendesk.sources.tables import read_or_empty

ACCOUNT = list(tax.ACCOUNT)
TRADES = (
    "event_id string, client_id string, symbol string, side string, quantity decimal(18,6), price_usd decimal(18,6), "
    "timestamp timestamp_ntz"
)
REALIZED = (
    "client_id string, symbol string, buy_event_id string, sell_event_id string, buy_date timestamp_ntz, "
    "sell_date timestamp_ntz, quantity decimal(18,6), proceeds_usd decimal(37,12), cost_basis_usd decimal(37,12), "
    "gain_loss_usd decimal(38,12), holding_period string, holding_days long"
)
LOTS = (
    f"{REALIZED}, wash_sale_flag boolean, disallowed_loss_usd decimal(38,12), adjusted_gain_usd decimal(38,12), "
    "est_tax_rate double, est_tax_liability_usd double"
)
OPEN = "client_id string, symbol string, buy_event_id string, buy_date timestamp_ntz, buy_price_usd decimal(18,6), remaining_quantity decimal(18,6)"
RESTARTS = "client_id string, symbol string, since timestamp_ntz"
# Generations that a read may have to look at before all lots are written as one again.
MOST_GENERATIONS = 16


def changed_since(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(client_id, symbol, since)``: the time of the first trade that only one of the tables has."""
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    changes = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return changes.groupBy(*ACCOUNT).agg(F.min("timestamp").alias("since"))


class LotStore:
    """Lot detail, open lots and the trades they come from, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _commit(self) -> tuple[int, int]:
        """The last generation and the first that still counts."""
        commits = read_or_empty(self.spark, f"{self.root}/commits", "base int, generation int")
        row = commits.agg(F.max("generation"), F.max("base")).first()
        return (-1, 0) if row[0] is None else (row[0], row[1])

    def _write(self, rows: DataFrame, table: str, generation: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/generation={generation}")

    def _read(self, table: str, schema: str) -> DataFrame:
        last, base = self._commit()
        rows = read_or_empty(self.spark, f"{self.root}/{table}", f"{schema}, generation int")
        return rows.where(F.col("generation").between(base, last))

    def trades(self) -> DataFrame:
        """The trades of the last refresh."""
        last = self._commit()[0]
        return self._read("trades", TRADES).where(F.col("generation") == last).drop("generation")

    def lots(self) -> DataFrame:
        """The lot detail: each lot unless a later generation replaces its account from its sale or before."""
        restarts = self._read("restarts", RESTARTS).groupBy(*ACCOUNT).agg(F.collect_list(F.struct("generation", "since")).alias("_later"))
        lots = self._read("lots", LOTS).join(restarts, ACCOUNT, "left")
        replaced = F.exists("_later", lambda r: (r["generation"] > F.col("generation")) & (r["since"] <= F.col("sell_date")))
        return lots.where(~F.coalesce(replaced, F.lit(False))).drop("_later", "generation")

    def open_lots(self) -> DataFrame:
        """What each account still holds, from the last generation that touches it."""
        latest = self._read("restarts", RESTARTS).groupBy(*ACCOUNT).agg(F.max("generation").alias("generation"))
        return self._read("open", OPEN).join(latest, [*ACCOUNT, "generation"], "left_semi").drop("generation")

    def refresh(self, trades: DataFrame) -> None:
        """Bring the lots in line with ``trades``, all client trades as they are now."""
        last, base = self._commit()
        generation = last + 1
        self._write(trades, "trades", generation)
        trades = self.spark.read.schema(TRADES).parquet(f"{self.root}/trades/generation={generation}")
        since = materialize(changed_since(self.trades(), trades))
        if since.isEmpty() and last >= 0:
            return
        window = F.expr(f"INTERVAL {tax.WASH_SALE_DAYS} DAYS")
        stored = self.lots().join(since, ACCOUNT).where(F.col("sell_date") >= F.col("since") - window)
        replayed = materialize(tax.fifo_segments(tax.fifo_positions(self._restart(stored, since, trades))))

        # Sales shortly before may now be washed, or no longer; their lots stay as they are.
        realized = tax.realized_gains(replayed.where(F.col("sell_event_id").isNotNull()))
        near = stored.where(F.col("sell_date") < F.col("since")).select(*realized.columns)
        nearby = trades.join(since, ACCOUNT).where(F.col("timestamp") >= F.col("since") - window - window).select(*trades.columns)
        self._write(tax.lot_tax_estimate(tax.flag_wash_sales(realized.unionByName(near), nearby)), "lots", generation)
        self._write(tax.open_pieces(replayed), "open", generation)
        self._write(since.withColumn("since", F.col("since") - window), "restarts", generation)
        self._finish(generation, base)
        if generation - base >= MOST_GENERATIONS:
            self._merge(generation + 1, trades)

    def _restart(self, stored: DataFrame, since: DataFrame, trades: DataFrame) -> DataFrame:
        """The trades to match: lots open at the restart as purchases, then all trades from there on."""
        price = (F.col("cost_basis_usd") / F.col("quantity")).cast(tax.QTY).alias("buy_price_usd")
        lot = [*ACCOUNT, "buy_event_id", "buy_date"]
        undone = stored.where((F.col("sell_date") >= F.col("since")) & (F.col("buy_date") < F.col("since")))
        unsold = self.open_lots().join(since, ACCOUNT).where(F.col("buy_date") < F.col("since"))
        opened = undone.select(*lot, price, F.col("quantity").alias("remaining_quantity")).unionByName(
            unsold.select(*lot, "buy_price_usd", "remaining_quantity")
        ).groupBy(*lot, "buy_price_usd").agg(F.sum("remaining_quantity").cast(tax.QTY).alias("quantity"))
        bought = opened.select(
            F.col("buy_event_id").alias("event_id"), *ACCOUNT, F.lit("BUY").alias("side"), "quantity",
            F.col("buy_price_usd").alias("price_usd"), F.col("buy_date").alias("timestamp"),
        )
        later = trades.join(since, ACCOUNT).where(F.col("timestamp") >= F.col("since"))
        return bought.unionByName(later.select(*trades.columns))

    def _merge(self, generation: int, trades: DataFrame) -> None:
        """Write all lots as one generation; reads no longer look at the earlier ones."""
        for rows, table in ((trades, "trades"), (self.lots(), "lots"), (self.open_lots(), "open")):
            self._write(rows, table, generation)
        accounts = trades.groupBy(*ACCOUNT).agg(F.min("timestamp").alias("since"))
        self._write(accounts, "restarts", generation)
        self._finish(generation, generation)

    def _finish(self, generation: int, base: int) -> None:
        self._write(self.spark.createDataFrame([(base,)], "base int").coalesce(1), "commits", generation)
