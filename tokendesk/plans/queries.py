"""Queries over one folder of raw tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the read-only views of the stage graph in :mod:`tokendesk.plans.desk`. Jobs that also
write their outputs are in :mod:`tokendesk.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokendesk.operators import cases, evaluation, extract, features, planning, quality, reports, restatement, statements, tax
from tokendesk.plans.desk import Desk

# ----------------------------------------------------------------------------- extract


def normalize_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).ledger_normalized


def extract_confirmations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).confirmations_extracted.drop("line", "received_at")


def normalize_confirmations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).confirmations_normalized


def extraction_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extraction_exceptions(Desk(spark, tables_dir).confirmations_extracted)


def extraction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Desk(spark, tables_dir)
    return extract.extraction_report(d.t.ledger_events, d.t.confirmation_lines)


def memo_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.memo_exceptions(Desk(spark, tables_dir).t.ledger_events)


def normalized_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalized transaction of both feeds (the rows of the extract job)."""
    return Desk(spark, tables_dir).normalized


# ----------------------------------------------------------------------------- clean


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_transactions(Desk(spark, tables_dir).normalized)


def cast_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cast_transactions(Desk(spark, tables_dir).best)


def quarantined_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quarantined_transactions(Desk(spark, tables_dir).best)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(Desk(spark, tables_dir).best)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold rows, computed without writing anything."""
    return Desk(spark, tables_dir).gold


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_event_report(Desk(spark, tables_dir).normalized)


# ----------------------------------------------------------------------------- plan vs actual


def classify_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).classified


def monthly_flash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.monthly_flash(Desk(spark, tables_dir).classified)


def trailing_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.trailing_budget(planning.monthly_flash(Desk(spark, tables_dir).classified))


def variance_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's part in the flagged variances of the plan-versus-actual report."""
    d = Desk(spark, tables_dir)
    return planning.variance_drivers(d.classified, d.flash_report)


def flash_variance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).flash_report


def variance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.variance_summary(Desk(spark, tables_dir).flash_report)


def monthly_vs_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.monthly_vs_plan(Desk(spark, tables_dir).flash_report)


def variance_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.variance_by_class(Desk(spark, tables_dir).flash_report)


def symbol_reference_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Desk(spark, tables_dir)
    return planning.symbol_reference_gaps(d.gold, d.t.asset_classes)


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's volume at its close was off, split into late and corrected trades."""
    d = Desk(spark, tables_dir)
    return restatement.month_close_restatement(d.normalized, d.t.asset_classes)


# ----------------------------------------------------------------------------- tax


def client_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).client_trades


def fifo_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tax.fifo_match(Desk(spark, tables_dir).client_trades)


def realized_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).realized


def flag_wash_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).flagged_lots


def lot_tax_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).lot_detail


def form_1099da_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).staging


def tax_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).tax_summary


def tax_by_holding_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tax.tax_by_holding_period(Desk(spark, tables_dir).staging)


def client_tax_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tax.client_tax_totals(Desk(spark, tables_dir).staging)


def open_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tax.open_lots(Desk(spark, tables_dir).client_trades)


def oversold_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tax.oversold_quantity(Desk(spark, tables_dir).client_trades)


def fifo_hot_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-in-first-out lots of a market maker's feed, where one account has a third of all trades."""
    normalized = extract.normalize_confirmations(Desk(spark, tables_dir).t.maker_confirmation_lines)
    return tax.fifo_match(tax.client_trades(quality.clean_transactions(quality.best_copies(normalized))))


def client_portfolio_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each client's holding has gained so far, and would gain at the latest ledger price."""
    d = Desk(spark, tables_dir)
    return tax.portfolio_profit(d.client_trades, tax.last_prices(d.ledger_gold))


def client_monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each client's holding was worth at every month end, and what it gained or lost in the month."""
    d = Desk(spark, tables_dir)
    return statements.monthly_statements(d.client_trades, d.ledger_gold)


# ----------------------------------------------------------------------------- anomaly stage


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).labelled


def symbol_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).zscores


def trailing_trade_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).trade_counts


def anomaly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).feature_vectors.select("event_id", "features")


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags on the stand-in score |z_qty| + |z_price|, which has an exact SQL statement."""
    return Desk(spark, tables_dir).flags.select("event_id", "anomaly_score", "flagged")


def ranked_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).alerts


def alert_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.alert_metrics(Desk(spark, tables_dir).flags)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(Desk(spark, tables_dir).flags)


def approx_alert_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_alert_threshold(Desk(spark, tables_dir).stand_in_scores)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_roc_auc(Desk(spark, tables_dir).flags)


def monthly_alert_rate_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Desk(spark, tables_dir)
    ledger_classes = planning.classify_assets(d.ledger_gold, d.t.asset_classes)
    return evaluation.monthly_alert_rate_by_class(d.flags, ledger_classes)


# ----------------------------------------------------------------------------- cases


def case_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).case_log


def case_stage_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.case_stage_delays(Desk(spark, tables_dir).t.case_events)


def case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.case_summary(Desk(spark, tables_dir).case_log)


def reviewer_caseload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.reviewer_caseload(Desk(spark, tables_dir).case_log)


def case_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.case_funnel(Desk(spark, tables_dir).t.case_events)


def open_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Desk(spark, tables_dir).opened_cases


def route_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.route_cases(Desk(spark, tables_dir).opened_cases)


def case_outcome_vs_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Desk(spark, tables_dir)
    return cases.case_outcome_vs_label(d.case_log, d.t.ledger_labels)


def reviewer_sla_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.reviewer_sla_performance(Desk(spark, tables_dir).case_log)


# ----------------------------------------------------------------------------- reports


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-metrics record of all stages, on the stand-in anomaly score."""
    d = Desk(spark, tables_dir)
    return reports.run_metrics(
        quality.quality_report(d.best),
        planning.variance_summary(d.flash_report),
        d.tax_summary,
        d.aml_summary,
        cases.case_summary(d.case_log),
    )


def kpi_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_table(run_metrics(spark, tables_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in (
    "DataFrame", "SparkSession", "Desk", "annotations", "cases", "evaluation", "extract",
    "features", "planning", "quality", "reports", "restatement", "statements", "tax")]
