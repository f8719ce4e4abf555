"""Incremental gold merge and lot refresh equal full rebuilds, for several cutoffs and on rerun."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tokendesk.operators import tax
from tokendesk.plans import incremental, lots, queries


def _cutoffs(spark, tables_dir, table, col):
    df = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    return [lo - dt.timedelta(seconds=1), lo + (hi - lo) / 3, hi]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_gold_upsert_equals_full_rebuild(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    full = queries.clean_transactions(spark, tables_dir)
    want = full.columns, [tuple(r) for r in full.collect()]
    for cutoff in _cutoffs(spark, tables_dir, "ledger_events", "ingested_at"):
        got = incremental.upsert_gold_transactions(spark, tables_dir, cutoff)
        assert_same_rows(got, *want, key=["source", "event_id"])
    again = incremental.upsert_gold_transactions(spark, tables_dir, cutoff)
    assert again.count() == len(want[1])


def test_lot_refresh_equals_full_run(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    full = queries.lot_tax_estimate(spark, tables_dir)
    want = full.columns, [tuple(r) for r in full.collect()]
    lines = spark.read.parquet(f"{tables_dir}/confirmation_lines.parquet")
    times = sorted(r[0] for r in lines.select("received_at").distinct().collect())
    for cutoff in (times[len(times) // 2], times[0]):
        got = incremental.incremental_tax_refresh(spark, tables_dir, cutoff)
        assert_same_rows(got, *want, key=["buy_event_id", "sell_event_id"])


def test_a_stopped_merge_can_be_repeated(spark, tiny_dir, tmp_path, monkeypatch):
    """The first try stops after it has damaged the gold table."""
    normalized = queries.normalize_ledger(spark, tiny_dir)
    full = queries.clean_transactions(spark, tiny_dir).where("source = 'blockchain_ledger'")
    middle = incremental.median_arrival(normalized, "received_at")
    early, late = (normalized.where(F.col("received_at") <= F.lit(str(middle)).cast("timestamp_ntz")), normalized)
    gold, staging = f"{tmp_path}/gold", f"{tmp_path}/staging"
    base = incremental.quality.clean_transactions(incremental.quality.best_copies(early))
    base.withColumn("key_bucket", incremental.key_bucket("source", "event_id")).write.partitionBy("key_bucket").parquet(gold)
    replace = incremental._replace_buckets

    def stopped(rows, path):
        replace(rows.where("key_bucket < 20").limit(3), path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_replace_buckets", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.merge_gold(spark, gold, late, staging)
    monkeypatch.setattr(incremental, "_replace_buckets", replace)
    for _ in range(2):
        incremental.merge_gold(spark, gold, late, staging)
        got = spark.read.parquet(gold).select(full.columns)
        assert_same_rows(got, full.columns, [tuple(row) for row in full.collect()], key=["source", "event_id"])


def test_lot_store_follows_every_change(spark, tmp_path, monkeypatch):
    """Trades added early and late, changed and removed; files of untouched accounts stay; generations merge."""
    monkeypatch.setattr(lots, "MOST_GENERATIONS", 3)
    rng, start = random.Random(8), dt.datetime(2025, 1, 1)
    one, cent = 1_000_000, 10_000

    def trade(n: int) -> tuple:
        amount, price = (decimal.Decimal(rng.randint(1, 9) * unit) / one for unit in (one, cent))
        day = start + dt.timedelta(days=rng.randint(0, 300))
        return (f"t{n:04d}", f"CL-{n % 3}", "X", rng.choice(["BUY", "SELL"]), amount, price, day)

    trades = {n: trade(n) for n in range(120)}
    store = lots.LotStore(spark, str(tmp_path))
    for change in range(5):
        if change:
            for n in rng.sample(range(0, 120, 3), 2):  # of one account only
                trades[n] = trade(n)
            trades[201 + 3 * change] = trade(201 + 3 * change)
            del trades[rng.choice([n for n in trades if n % 3 == 0])]
        rows = spark.createDataFrame(list(trades.values()), lots.TRADES)
        store.refresh(rows)
        full = tax.lot_tax_estimate(tax.flag_wash_sales(tax.realized_gains(tax.fifo_match(rows)), rows))
        assert_same_rows(store.lots(), full.columns, [tuple(row) for row in full.collect()], key=["buy_event_id", "sell_event_id"])
        held = tax.open_lots(rows).select("buy_event_id", "remaining_quantity")
        assert_same_rows(store.open_lots().select(held.columns), held.columns, [tuple(row) for row in held.collect()])
        if change == 1:
            assert {row["client_id"] for row in spark.read.parquet(f"{tmp_path}/lots/generation=1").collect()} == {"CL-0"}
    before = sorted(os.listdir(tmp_path / "commits"))
    store.refresh(rows)
    assert sorted(os.listdir(tmp_path / "commits")) == before
