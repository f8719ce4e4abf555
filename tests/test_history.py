"""Daily summaries of trades against direct computations."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokendesk.operators import history
from tokendesk.plans import jobs
from tokendesk.plans.desk import Desk


@pytest.fixture(scope="module")
def trades(spark, odd_dir):
    return Desk(spark, odd_dir).ledger_gold.select("event_id", "symbol", "trade_date", "quantity", "price_usd").cache()


def direct(values: list[float], x: float) -> float | None:
    return round((x - statistics.fmean(values)) / (statistics.stdev(values) + 1e-9), 6) if len(set(values)) > 1 else None


def test_zscores_equal_a_direct_computation(spark, odd_dir, trades):
    rows, by_symbol = trades.collect(), defaultdict(list)
    for row in rows:
        by_symbol[row["symbol"]].append(row)
    got = {row["event_id"]: row for row in jobs.point_in_time_zscores(spark, odd_dir).collect()}
    assert len(got) == len(rows)
    for row in rows:
        past = [other for other in by_symbol[row["symbol"]] if other["trade_date"] < row["trade_date"]]
        found = got[row["event_id"]]
        assert found["prior_trades"] == len(past) and found["symbol"] == row["symbol"]
        for name, column in history.MEASURES.items():
            expected = direct([float(r[column]) for r in past], float(row[column]))
            assert found[f"z_{name}"] == (expected if expected is None else pytest.approx(expected, abs=2e-6, rel=1e-6))


def test_equal_and_far_values(spark):
    """Large prices that differ little, a constant quantity, and a symbol without a name."""
    day = dt.date(2025, 1, 1)
    rows = [(f"{n}", None, day + dt.timedelta(days=n), 2.0, 1e9 + n % 3) for n in range(30)]
    trades = spark.createDataFrame(rows, "event_id string, symbol string, trade_date date, quantity double, price_usd double")
    daily = history.daily_statistics(trades)
    got = {row["event_id"]: row for row in history.point_in_time_zscores(trades, daily).collect()}
    assert all(row["z_qty"] is None for row in got.values())
    past = [row[4] for row in rows[:29]]
    assert got["29"]["z_price"] == pytest.approx(direct(past, rows[29][4]), abs=1e-5)
    known = history.statistics_before(daily, day + dt.timedelta(days=29)).first()
    assert known["price_mean"] == pytest.approx(statistics.fmean(past)) and known["price_sd"] == pytest.approx(statistics.stdev(past))


def test_thresholds_of_trailing_windows(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = jobs.rolling_alert_threshold(spark, tables_dir).collect()
    scores = history.scored(jobs.point_in_time_zscores(spark, tables_dir)).collect()
    by_day = defaultdict(list)
    for row in scores:
        by_day[row["trade_date"]].append(row["score"])
    assert {row["trade_date"] for row in got} == set(by_day)
    for row in got:
        window = np.concatenate([by_day.get(row["trade_date"] - dt.timedelta(days=back), []) for back in range(30)])
        n, limit = len(window), row["threshold"]
        assert row["window_trades"] == n and limit in window
        assert (window < limit).sum() <= 0.989 * n + 1 and (window <= limit).sum() >= 0.987 * n - 1
        assert row["n_flagged"] == sum(score > limit for score in by_day[row["trade_date"]])


def test_sketches_of_any_period(spark):
    """A million scores, more than a sketch holds."""
    scores = spark.range(1_000_000).select(F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 10).cast("int")).alias("trade_date"), F.rand(3).alias("score"))
    sketches = history.daily_sketches(scores).where("trade_date < '2025-01-08'").withColumn("period", F.lit("week"))
    row = history.period_threshold(sketches, "period").first()
    assert row["window_trades"] == 700_000 and abs(row["threshold"] - 0.988) < 0.001
