"""The stored anomaly model: scores from the store, free of later trades, in line with labels and decisions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tokendesk.functions.parsing import zoneless
from tokendesk.operators import evaluation, features
from tokendesk.plans import model
from tokendesk.plans.desk import Desk
from tokendesk.sources.tables import job_dir


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_new_trades_are_scored_from_the_store(spark, small_dir):
    scores = {row["event_id"]: row for row in model.score_new_trades(spark, small_dir).collect()}
    trades = Desk(spark, small_dir).ledger_gold.cache()
    late = trades.where(F.col("timestamp") >= zoneless(model.CUTOFF))
    assert len(scores) == late.count() and all(row["flagged"] == (row["anomaly_score"] > 0) for row in scores.values())

    stored = model.AnomalyModel(spark, f"{job_dir(spark, 'score_new_trades', small_dir)}/model")
    day = model.CUTOFF + dt.timedelta(days=20)
    until = trades.where(F.col("timestamp") < zoneless(day + dt.timedelta(days=3)))
    few = stored.score(until, day).collect()  # neither earlier nor later trades are scored with them
    assert few and all(row["anomaly_score"] == scores[row["event_id"]]["anomaly_score"] for row in few)

    labels = spark.read.parquet(f"{small_dir}/ledger_labels.parquet")
    rows = spark.createDataFrame(list(scores.values())).join(labels, "event_id", "left").fillna(0, ["is_anomaly"])
    assert rows.where("is_anomaly = 1").count() >= 20 and evaluation.roc_auc(rows).first()["roc_auc"] >= 0.9


def test_without_earlier_trades_nothing_is_flagged(spark, odd_dir):
    scores = model.score_new_trades(spark, odd_dir, dt.datetime(2000, 1, 1))
    assert scores.count() == Desk(spark, odd_dir).ledger_gold.count() > 0
    assert scores.where("anomaly_score is not null or flagged").count() == 0


def test_review_of_decided_cases(spark, small_dir):
    review = model.alert_feedback_review(spark, small_dir)
    rows = review.collect()
    decided = Desk(spark, small_dir).case_log.where(~F.col("is_open")).join(Desk(spark, small_dir).ledger_gold, "event_id", "left_semi")
    assert {row["case_id"] for row in rows} == {row["case_id"] for row in decided.collect()}
    assert all(row["confirmed"] == (row["final_state"] == "ESCALATED") and row["flagged"] == (row["anomaly_score"] > 0) for row in rows)
    summary = spark.read.json(f"{job_dir(spark, 'alert_feedback_review', small_dir)}/summary").first()
    hits, flagged, confirmed = (sum(map(f, rows)) for f in (lambda r: r["flagged"] and r["confirmed"], lambda r: r["flagged"], lambda r: r["confirmed"]))
    assert summary["precision"] == pytest.approx(hits / flagged, abs=1e-4) and summary["recall"] == pytest.approx(hits / confirmed, abs=1e-4)
    labels = spark.read.parquet(f"{small_dir}/ledger_labels.parquet").where("is_anomaly = 1")
    planted = {row["event_id"] for row in labels.collect()}
    means = [[row["anomaly_score"] for row in rows if (row["event_id"] in planted) == kind] for kind in (True, False)]
    assert sum(means[0]) / len(means[0]) > sum(means[1]) / len(means[1])


def test_backtest_sees_earlier_months_only(spark, small_dir, tmp_path):
    Desk(spark, small_dir).ledger_gold.write.parquet(f"{tmp_path}/trades")
    trades, labels = spark.read.parquet(f"{tmp_path}/trades"), spark.read.parquet(f"{small_dir}/ledger_labels.parquet")
    sizes = {row["trade_month"]: row["count"] for row in trades.groupBy("trade_month").count().collect()}
    months, found = sorted(sizes), []
    for last in (3, 2):
        part = trades.where(F.col("trade_month") <= months[last])
        found.append({row["trade_month"]: row for row in model.backtest(part, labels, f"{tmp_path}/{last}").collect()})
    rows, earlier = found
    assert {month: row["trades"] for month, row in rows.items()} == {month: sizes[month] for month in months[1:4]}
    assert len(earlier) == 2 and all(rows[month] == row for month, row in earlier.items())
    for row in rows.values():
        hits = row["precision"] * row["n_flagged"], row["recall"] * row["n_ground_truth_anomalies"]
        assert hits[0] == pytest.approx(hits[1], abs=0.1)
        assert row["n_ground_truth_anomalies"] < 20 or row["roc_auc"] >= 0.9


def test_backtest_of_one_month_is_empty(spark, tmp_path):
    trades = spark.createDataFrame([("2025-01",)], "trade_month string")
    assert model.backtest(trades, trades, str(tmp_path)).collect() == []


def test_backtest_counts_trades_once_for_all_months(spark, tiny_dir, tmp_path, monkeypatch):
    Desk(spark, tiny_dir).ledger_gold.write.parquet(f"{tmp_path}/trades")
    trades = spark.read.parquet(f"{tmp_path}/trades").where("trade_month <= '2025-03'")
    calls, count = [], features.trailing_trade_count
    monkeypatch.setattr(features, "trailing_trade_count", lambda *args, **more: calls.append(1) or count(*args, **more))
    rows = model.backtest(trades, spark.read.parquet(f"{tiny_dir}/ledger_labels.parquet"), str(tmp_path)).collect()
    assert len(rows) == trades.select("trade_month").distinct().count() - 1 == 2 and len(calls) == 1
