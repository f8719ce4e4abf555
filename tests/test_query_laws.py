"""Laws of the queries that have no exact reference statement, on the real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tokendesk.plans import jobs, queries
from tokendesk.plans.jobs import Outputs


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_approx_threshold_rank_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    row = queries.approx_alert_threshold(spark, tables_dir).first()
    scores = queries.symbol_zscores(spark, tables_dir).select(
        F.bround(F.coalesce(F.abs("z_qty"), F.lit(0.0)) + F.coalesce(F.abs("z_price"), F.lit(0.0)), 6).alias("s")
    )
    n = scores.count()
    below = scores.where(F.col("s") < row.threshold).count()
    assert row.n_rows == n
    assert (1 - 0.012 - 0.001) * n <= below <= (1 - 0.012 + 0.001) * n + 1
    assert scores.where(F.col("s") == row.threshold).count() >= 1
    exact = queries.flag_anomalies(spark, tables_dir).where("flagged").count()
    assert abs(row.n_flagged - exact) <= 0.001 * n + 1


def test_route_cases_is_deterministic_and_bounded(spark, tiny_dir):
    first = {r.case_id: (r.reviewer, r.priority) for r in queries.route_cases(spark, tiny_dir).collect()}
    again = {r.case_id: (r.reviewer, r.priority) for r in queries.route_cases(spark, tiny_dir).collect()}
    assert first == again and first
    cases = {r.case_id: r.anomaly_score for r in queries.open_cases(spark, tiny_dir).collect()}
    for case_id, (reviewer, priority) in first.items():
        assert reviewer is not None
        assert abs(priority - min(0.15 + 0.6 * cases[case_id], 0.9)) < 1e-12


def test_model_alerts_follow_their_laws(spark, tiny_dir):
    alerts = jobs.aml_alert_job(spark, tiny_dir).collect()
    scores = jobs.score_anomalies(spark, tiny_dir)
    assert len(alerts) == scores.where("flagged").count()
    assert sum(a.is_anomaly for a in alerts) * 2 >= len(alerts)
    ordered = sorted(alerts, key=lambda a: a["rank"])
    assert [a["rank"] for a in ordered] == list(range(1, len(alerts) + 1))
    assert all(x.anomaly_score >= y.anomaly_score for x, y in zip(ordered, ordered[1:]))
    nodes = jobs.fit_isolation_forest(spark, tiny_dir)
    assert nodes.select("tree_id").distinct().count() == 300


def test_model_alerts_open_one_case_each(spark, tiny_dir):
    opened = jobs.model_alert_cases(spark, tiny_dir).collect()
    again = jobs.model_alert_cases(spark, tiny_dir).collect()
    assert sorted(opened) == sorted(again)
    opened.sort(key=lambda case: case.case_id)
    assert [case.case_id for case in opened] == [f"CASE-{n:05d}" for n in range(len(opened))] and opened
    assert len({case.event_id for case in opened}) == len(opened)
    assert all(a.anomaly_score >= b.anomaly_score > 0 for a, b in zip(opened, opened[1:]))
    assert all(case.state == "DETECTED" and case.reviewer and case.priority <= 0.9 for case in opened)


def test_model_run_shares_all_but_the_anomaly_section(spark, tiny_dir):
    got, plain = jobs.nightly_model_run(spark, tiny_dir).first(), queries.run_metrics(spark, tiny_dir).first()
    assert all(got[stage] == plain[stage] for stage in ("etl", "fpna", "tax", "workflow"))
    assert got.aml.n_ground_truth_anomalies == plain.aml.n_ground_truth_anomalies
    assert got.aml.roc_auc >= 0.9 and got.aml.precision >= 0.5


def test_nightly_run_twice_gives_same_record(spark, tiny_dir):
    first = jobs.nightly_desk_run(spark, tiny_dir).collect()
    second = jobs.nightly_desk_run(spark, tiny_dir).collect()
    assert first == second
    assert first == queries.run_metrics(spark, tiny_dir).collect()


def test_clean_job_outputs_are_replaced_on_rerun(spark, tiny_dir):
    first = jobs.clean_and_publish_transactions(spark, tiny_dir).count()
    second = jobs.clean_and_publish_transactions(spark, tiny_dir).count()
    out = Outputs(spark, tiny_dir, "clean_and_publish_transactions")
    silver = spark.read.parquet(out.silver)
    assert first == second == silver.count()
    months = {r.trade_month for r in silver.select("trade_month").distinct().collect()}
    gold_months = {r.trade_month for r in spark.read.parquet(out.gold).select("trade_month").distinct().collect()}
    assert months == gold_months
    quarantine = spark.read.parquet(out.quarantine).count()
    report = spark.read.json(out.quality_report).first()
    assert report.rows_rejected_quality_gate == quarantine and report.rows_loaded_gold == first
