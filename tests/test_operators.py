"""Worked cases of the extract, cleaning, feature, evaluation, case and formatting operators."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tokendesk.functions import money_text, parse_decimal, parse_timestamp, percent_text
from tokendesk.operators import cases, evaluation, extract, features, planning, quality
from tokendesk.sources.schemas import CONFIRMATION_LINES, LEDGER_EVENTS

RECEIVED = dt.datetime(2026, 1, 1)


def lines_df(spark, lines, feed="feed_a.txt"):
    return spark.createDataFrame(
        [(feed, i, line, RECEIVED) for i, line in enumerate(lines)], CONFIRMATION_LINES
    )


# Made-up confirmation lines for the three layouts, with junk and a blank line.
LAYOUT_1 = "CONFIRM Juniper Row: client CL-48213 BUY 7.75 units TGOLD-X @ 61.4 USD settle 2025-09-17 ref#JR552"
LAYOUT_2 = "Ostrava Desk TRADE CONF - TFUND-7 SELL qty=31 px=8.125 settlement_date=2025-11-04 client_id=CL-77 ref=OD-9"
LAYOUT_3 = ("Trade advice: BUY order for CL-30590, TLAND-Q, quantity 218, price 3.09, broker Målselv Handel, "
            "ref MH77, settles 2025-07-23")
JUNK = "*** PARTIAL FEED *** XYZ corrupted segment 1"


def test_three_layouts_match_and_capture(spark):
    rows = {r.line_no: r for r in extract.extract_confirmations(
        lines_df(spark, [LAYOUT_1, LAYOUT_2, "\t " + LAYOUT_3 + "  trailing words", JUNK])).collect()}
    assert [rows[i].layout for i in range(4)] == [1, 2, 3, None]
    assert rows[0].broker == "Juniper Row" and rows[0].quantity == "7.75" and rows[0].symbol == "TGOLD-X"
    assert rows[1].client_id == "CL-77" and rows[1].price_usd == "8.125" and rows[1].ref == "OD-9"
    assert rows[2].broker == "Målselv Handel" and rows[2].settle_date == "2025-07-23"
    assert rows[3].confidence == 0.0 and rows[3].broker is None
    assert rows[0].confidence == 0.97


def test_leading_marker_and_lower_case_side_do_not_match(spark):
    out = extract.extract_confirmations(
        lines_df(spark, ["## " + LAYOUT_1, LAYOUT_1.replace(" BUY ", " buy ")])).collect()
    assert [r.matched for r in out] == [False, False]


def test_ids_count_blank_lines_and_earlier_files(spark):
    first = lines_df(spark, [LAYOUT_1, "   ", JUNK, LAYOUT_2], "feed_a.txt")
    second = lines_df(spark, [LAYOUT_3], "feed_b.txt")
    lines = first.unionByName(second)
    ids = sorted(r.event_id for r in extract.normalize_confirmations(lines).collect())
    assert ids == ["BRK00000000", "BRK00000003", "BRK00000004"]
    exceptions = extract.extraction_exceptions(extract.extract_confirmations(lines)).collect()
    assert [r.line for r in exceptions] == [JUNK]
    report = extract.extraction_report(spark.createDataFrame([], LEDGER_EVENTS), lines).first()
    assert (report.total_lines, report.blank_lines, report.matched_lines, report.unmatched_lines) == (5, 1, 3, 1)
    assert report.match_rate == 0.75


def ledger_row(event_id, direction, memo, quantity="1.0", price="2.0", ts="2025-01-06T01:00:00",
               ingested=RECEIVED, symbol="TEQ-A"):
    return (event_id, ts, symbol, "x", direction, quantity, price, memo, ingested)


def test_ledger_side_and_counterparty(spark):
    memo = '{"wallet_from": "0xext", "wallet_to": "CUSTODY", "chain": "eth", "settlement_ref": "S1"}'
    rows = [ledger_row("E1", "TRANSFER_IN", memo), ledger_row("E2", "REBALANCE", memo),
            ledger_row("E3", None, memo), ledger_row("E4", "buy", memo), ledger_row("E5", "BUY", '{"wallet_')]
    out = {r.event_id: r for r in extract.normalize_ledger(spark.createDataFrame(rows, LEDGER_EVENTS)).collect()}
    assert [out[e].side for e in ("E1", "E2", "E3", "E4")] == ["BUY", "SELL", "SELL", "SELL"]
    assert out["E1"].counterparty == "0xext" and out["E2"].counterparty == "CUSTODY"
    assert out["E5"].counterparty is None and out["E5"].chain_or_broker is None
    problems = {r.event_id: r.problem for r in extract.memo_exceptions(
        spark.createDataFrame(rows + [ledger_row("E6", "BUY", None),
                                      ledger_row("E7", "BUY", '{"wallet_from": "a"}')], LEDGER_EVENTS)).collect()}
    assert problems == {"E5": "unparseable", "E6": "missing", "E7": "incomplete"}


def test_strict_number_and_time_parsing(spark):
    texts = ["1.5", "-2", "1.2.3", "1,102.5", "NaN", " 3", "", None, "1e5", "1234567890123", "0.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_decimal("s").alias("d")).collect()]
    assert [None if g is None else float(g) for g in got] == [1.5, -2.0] + [None] * 9
    times = ["2025-01-06T01:53:53", "2025-01-06 01:53:53.5", "2025-01-06", "2025-02-30", "N/A",
             "06/01/2025 01:53", "2025-01-06 1:53:53", "2025-01-06T24:00:00"]
    tdf = spark.createDataFrame([(t,) for t in times], "s string")
    parsed = [r.t for r in tdf.select(parse_timestamp("s").alias("t")).collect()]
    assert parsed[:3] == [dt.datetime(2025, 1, 6, 1, 53, 53), dt.datetime(2025, 1, 6, 1, 53, 53, 500000),
                          dt.datetime(2025, 1, 6)]
    assert parsed[3:] == [None] * 5


def test_dedupe_prefers_valid_then_latest(spark):
    memo = '{"wallet_from": "a", "wallet_to": "b", "chain": "c", "settlement_ref": "d"}'
    rows = [
        ledger_row("E1", "BUY", memo, quantity="5", ingested=dt.datetime(2026, 1, 3)),
        ledger_row("E1", "BUY", memo, quantity="-5", ingested=dt.datetime(2026, 1, 9)),
        ledger_row("E1", "BUY", memo, quantity="7", ingested=dt.datetime(2026, 1, 5)),
        ledger_row("E2", "BUY", memo, quantity="NaN"),
    ]
    norm = extract.normalize_ledger(spark.createDataFrame(rows, LEDGER_EVENTS))
    best = quality.best_copies(norm)
    chosen = {r.event_id: r.quantity for r in quality.dedupe_transactions(norm).collect()}
    assert chosen == {"E1": "7", "E2": "NaN"}
    report = quality.quality_report(best).first()
    assert (report.rows_ingested, report.duplicate_rows_dropped, report.rows_rejected_quality_gate,
            report.rows_loaded_gold) == (4, 2, 1, 1)
    reasons = [r.reject_reason for r in quality.quarantined_transactions(best).collect()]
    assert reasons == ["bad_quantity"]


def test_budget_skips_missing_months(spark):
    flash = spark.createDataFrame(
        [("2025-01", "c", 100.0), ("2025-03", "c", 50.0), ("2025-04", "c", 80.0)],
        "trade_month string, asset_class string, gross_volume_usd double",
    )
    got = {r.trade_month: r.budget_gross_volume_usd for r in planning.trailing_budget(flash).collect()}
    assert abs(got["2025-01"] - 102.0) < 1e-9 and abs(got["2025-03"] - 102.0) < 1e-9
    assert abs(got["2025-04"] - 76.5) < 1e-9


def _counts(spark, rows):
    df = spark.createDataFrame(rows, "event_id string, counterparty string, timestamp timestamp_ntz")
    return {r.event_id: r.client_trade_count_7d for r in features.trailing_trade_count(df).collect()}


def test_trailing_count_ties_and_window_edge(spark):
    def day(d):
        return dt.datetime(2025, 1, d)

    rows = [("a", "K", day(1)), ("b", "K", day(1)), ("c", "K", day(7)), ("d", "K", day(8)), ("e", None, day(8))]
    assert _counts(spark, rows) == {"a": 1, "b": 2, "c": 3, "d": 2, "e": 1}


def test_trailing_count_equals_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = [(f"e{i:04d}", rng.choice(["K", "K", "K", "L", "M"]),
             base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 40, 30))) for i in range(400)]
    got = _counts(spark, rows)
    for eid, key, ts in rows:
        want = sum(1 for e2, k2, t2 in rows
                   if k2 == key and t2 > ts - dt.timedelta(days=7) and (t2, e2) <= (ts, eid))
        assert got[eid] == want, eid


def test_single_row_symbol_has_null_zscores(spark):
    df = spark.createDataFrame([("e1", "S", 1.0, 2.0), ("e2", "T", 1.0, 2.0), ("e3", "T", 3.0, 4.0)],
                               "event_id string, symbol string, quantity double, price_usd double")
    z = {r.event_id: (r.z_qty, r.z_price) for r in features.symbol_zscores(df).collect()}
    assert z["e1"] == (None, None)
    assert abs(z["e3"][0] - (1.0 / (2 ** 0.5 + 1e-9))) < 1e-9


def test_exact_quantile_equals_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.lognormal(size=5000), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.5, 0.988, 0.0, 1.0):
        got = evaluation.exact_quantile(df, "v", q, max_rows=200, accuracy=100)
        assert abs(got - float(np.quantile(values, q))) < 1e-12


def test_global_rank_is_a_total_order(spark):
    df = spark.range(0, 3000, numPartitions=7).select(
        F.col("id").cast("string").alias("event_id"), (F.col("id") % 13).cast("double").alias("score"))
    ranked = evaluation.global_rank(df, [F.col("score").desc(), F.col("event_id")]).collect()
    ordered = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, 3001))
    assert ordered == sorted(ranked, key=lambda r: (-r.score, r.event_id))


def test_roc_auc_equals_pairwise_count(spark):
    rng = random.Random(11)
    rows = [(rng.choice([0.1, 0.2, 0.3, 0.5, 0.8]) + (0.3 if lab else 0.0), lab)
            for lab in [rng.random() < 0.2 for _ in range(600)]]
    df = spark.createDataFrame([(s, int(lab)) for s, lab in rows], "anomaly_score double, is_anomaly int")
    pos = [s for s, lab in rows if lab]
    neg = [s for s, lab in rows if not lab]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    want = round(pairs / (len(pos) * len(neg)), 4)
    assert evaluation.roc_auc(df, ranges=4).first().roc_auc == want
    approx = evaluation.approx_roc_auc(df).first().roc_auc
    assert abs(approx - pairs / (len(pos) * len(neg))) <= 0.005
    one_class = df.where("is_anomaly = 0")
    assert evaluation.roc_auc(one_class).first().roc_auc is None


def test_metrics_with_nothing_flagged(spark):
    df = spark.createDataFrame([(False, 1), (False, 0)], "flagged boolean, is_anomaly int")
    m = evaluation.alert_metrics(df).first()
    assert (m.precision, m.recall, m.f1, m.n_flagged, m.n_ground_truth_anomalies) == (0.0, 0.0, 0.0, 0, 1)


def test_case_breach_boundary_and_reviewer(spark):
    t = dt.datetime(2025, 3, 1)
    rows = [
        ("C1", "E1", "DETECTED", t, None), ("C1", "E1", "ASSIGNED", t + dt.timedelta(hours=1), "r2"),
        ("C1", "E1", "ASSIGNED", t + dt.timedelta(hours=1), "r1"),
        ("C1", "E1", "CLEARED", t + dt.timedelta(hours=29), "r1"),
        ("C2", "E2", "DETECTED", t, None), ("C2", "E2", "ESCALATED", t + dt.timedelta(hours=29, seconds=1), "r3"),
        ("C2", "E2", "ESCALATED", t + dt.timedelta(hours=29, seconds=1), "r3"),
        ("C3", "E3", "DETECTED", t, None), ("C3", "E3", "ASSIGNED", t, "r3"),
    ]
    df = spark.createDataFrame([r + (t,) for r in rows], "case_id string, alert_event_id string, state string, "
                               "changed_at timestamp_ntz, reviewer string, recorded_at timestamp_ntz")
    log = {r.case_id: r for r in cases.case_log(df).collect()}
    assert (log["C1"].sla_breached, log["C2"].sla_breached) == (False, True)
    assert log["C1"].reviewer == "r1" and log["C1"].cycle_time_hours == 29.0
    assert log["C3"].final_state == "ASSIGNED" and log["C3"].is_open
    funnel = {r.stage: r.cases for r in cases.case_funnel(df).collect()}
    assert funnel == {"DETECTED": 3, "ASSIGNED": 2, "UNDER_REVIEW": 0, "CLEARED": 1, "ESCALATED": 1}


def test_money_and_percent_text(spark):
    df = spark.createDataFrame([(141353728.01,), (351569.85,), (999.5,), (12.0,), (-2500000.0,)], "x double")
    got = [r.t for r in df.select(money_text("x").alias("t")).collect()]
    assert got == ["$141.4M", "$352K", "$1,000", "$12", "$-2.5M"]
    pct = spark.createDataFrame([(0.99305,)], "x double").select(percent_text("x").alias("p")).first().p
    assert pct == "99.3%"


def test_exact_quantile_with_a_dominant_value(spark):
    rng = np.random.default_rng(8)
    values = np.concatenate([np.full(2000, 1.5), np.round(rng.normal(size=4000), 4)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.2, 0.5, 0.988):
        got = evaluation.exact_quantile(df, "v", q, max_rows=100, accuracy=50)
        assert abs(got - float(np.quantile(values, q))) < 1e-12
