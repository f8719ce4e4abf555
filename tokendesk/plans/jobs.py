"""Whole jobs: each reads the raw tables, writes its stage outputs and returns its main result.

Outputs go to ``job_dir(spark, job, tables_dir)`` inside the cluster's shared folder. Every write
replaces its target, so rerunning a job after a stop, at any point, leaves exactly one complete copy
of each output. Downstream stages read the written tables back, which also cuts the lineage: a lost
executor only recomputes from the last written table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tokendesk.operators import cases, evaluation, extract, features, forest, history, planning, quality, reports, tax
from tokendesk.operators.combine import side_by_side
from tokendesk.plans.desk import Desk
from tokendesk.plans.model import AnomalyModel
from tokendesk.sources import files, sinks
from tokendesk.sources.tables import Tables, job_dir

LOT_REPORT_ORDER = ["client_id", "symbol", "sell_date", "buy_event_id"]


class Outputs:
    """Paths of one run's outputs."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str):
        self.root = job_dir(spark, job, tables_dir)

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _at_once(*stages: Callable[[], None]) -> None:
    """Run stages that do not read each other's outputs side by side, so one fills the cores another leaves idle."""
    with ThreadPoolExecutor(len(stages)) as pool:
        for stage in [pool.submit(stage) for stage in stages]:
            stage.result()


# ----------------------------------------------------------------------------- extract


def run_extract(spark: SparkSession, tables_dir: str, out: Outputs) -> None:
    """Normalize both feeds of the folder's tables."""
    t = Tables(spark, tables_dir)
    extract_feeds(spark, t.ledger_events, t.confirmation_lines, out)


def extract_feeds(spark: SparkSession, ledger: DataFrame, lines: DataFrame, out: Outputs) -> None:
    """Normalize both feeds into the staged table; unmatched lines to the quarantine table.

    Lines are matched once into a staged table that the exceptions, the numbered broker rows and
    the counts all read.
    """
    sinks.write_parquet(extract.extract_confirmations(lines), out.extracted_lines)
    extracted = _read(spark, out.extracted_lines)
    sinks.write_parquet(extract.extraction_exceptions(extracted), out.extraction_exceptions)
    normalized = extract.union_feeds(
        extract.normalize_ledger(ledger), extract.normalize_extracted(extracted)
    )
    sinks.write_parquet(normalized, out.normalized)
    ledger_rows = _read(spark, out.normalized).where(F.col("source") == extract.LEDGER_SOURCE)
    sinks.write_json(extract.extraction_counts(extracted, ledger_rows), out.extraction_report)


def ingest_raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract job: the staged normalized rows of both feeds (exceptions and counts are written)."""
    out = Outputs(spark, tables_dir, "ingest_raw_feeds")
    run_extract(spark, tables_dir, out)
    return _read(spark, out.normalized)


# ----------------------------------------------------------------------------- clean


def run_clean(spark: SparkSession, out: Outputs, *more: DataFrame) -> None:
    """Deduplicate and gate the staged rows, and ``more`` of them; write checked, silver, gold, quarantine and counts."""
    counts = Observation("quality")
    staged = extract.union_feeds(_read(spark, out.normalized), *more)
    best = quality.best_copies(staged).observe(counts, *quality.quality_counts())
    sinks.write_parquet(best, out.checked)  # also counts the rows
    checked = _read(spark, out.checked)
    gold = quality.clean_transactions(checked)
    _at_once(
        lambda: sinks.write_silver(gold, out.silver),
        lambda: sinks.publish_gold(gold, out.gold),
        lambda: sinks.write_parquet(quality.quarantined_transactions(checked), out.quarantine),
    )
    counted = spark.createDataFrame([counts.get], quality.COUNTED)
    sinks.write_json(quality.quality_summary(counted), out.quality_report)


def clean_and_publish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning job over freshly extracted feeds; returns the published gold table."""
    out = Outputs(spark, tables_dir, "clean_and_publish_transactions")
    run_extract(spark, tables_dir, out)
    run_clean(spark, out)
    return _read(spark, out.gold)


def reprocess_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match the exception queue again with wider layouts, and publish what is recovered with all other transactions.

    Returns the recovered transactions. Their ids come from their lines' places, so no published id changes, and a
    second run replaces them. Lines that still match no layout are written as the remaining queue.
    """
    out = Outputs(spark, tables_dir, "reprocess_exceptions")
    run_extract(spark, tables_dir, out)
    queue = _read(spark, out.extraction_exceptions)
    sinks.write_parquet(extract.extract_confirmations(queue, extract.WIDER_TEMPLATES), out.retried_lines)
    retried = _read(spark, out.retried_lines)
    sinks.write_parquet(extract.extraction_exceptions(retried), out.remaining_exceptions)
    files = extract.lines_per_file(_read(spark, out.extracted_lines))
    sinks.write_parquet(extract.recovered_transactions(retried, files), out.recovered)
    run_clean(spark, out, _read(spark, out.recovered))
    return _read(spark, out.recovered)


# ----------------------------------------------------------------------------- plan vs actual


def run_flash(spark: SparkSession, tables_dir: str, out: Outputs, gold: DataFrame) -> None:
    classified = planning.classify_assets(gold, Tables(spark, tables_dir).asset_classes)
    sinks.write_parquet(planning.flash_variance_report(classified), out.flash_variance)
    report = _read(spark, out.flash_variance)
    sinks.write_report_csv(report, out.flash_variance_csv, ["asset_class", "trade_month"])
    sinks.write_json(planning.variance_summary(report), out.variance_summary)


def flash_variance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan-versus-actual job: gold table, flash report against budget, summary counts."""
    out = Outputs(spark, tables_dir, "flash_variance_report")
    run_extract(spark, tables_dir, out)
    run_clean(spark, out)
    run_flash(spark, tables_dir, out, _read(spark, out.gold))
    return _read(spark, out.flash_variance)


def flash_report_from_files(spark: SparkSession, ledger_export: str, feed_files: str, tables_dir: str) -> DataFrame:
    """The plan-versus-actual job on raw files: a ledger export and the broker's text files.

    Only asset classes are read from ``tables_dir``.
    """
    out = Outputs(spark, tables_dir, "flash_report_from_files")
    lines = files.read_confirmation_text(spark, feed_files, line_break="\n")
    extract_feeds(spark, files.read_ledger_export(spark, ledger_export), lines, out)
    run_clean(spark, out)
    run_flash(spark, tables_dir, out, _read(spark, out.gold))
    return _read(spark, out.flash_variance)


# ----------------------------------------------------------------------------- tax


def run_tax(spark: SparkSession, out: Outputs, gold: DataFrame) -> None:
    trades = tax.client_trades(gold)
    sinks.write_parquet(trades, out.client_trades)
    trades = _read(spark, out.client_trades)
    realized = tax.realized_gains(tax.fifo_match(trades))
    lots = tax.lot_tax_estimate(tax.flag_wash_sales(realized, trades))
    sinks.write_parquet(lots, out.lot_detail)
    lots = _read(spark, out.lot_detail)
    sinks.write_report_csv(lots, out.lot_detail_csv, LOT_REPORT_ORDER)
    staging = tax.form_1099da_staging(lots)
    sinks.write_parquet(staging, out.staging)
    staging = _read(spark, out.staging)
    sinks.write_report_csv(staging, out.staging_csv, ["client_id", "symbol", "holding_period"])
    sinks.write_json(tax.tax_summary(lots, staging), out.tax_summary)


def form_1099da_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax job: FIFO lots with wash sales and tax, staged for Form 1099-DA."""
    out = Outputs(spark, tables_dir, "form_1099da_staging")
    run_extract(spark, tables_dir, out)
    run_clean(spark, out)
    run_tax(spark, out, _read(spark, out.gold))
    return _read(spark, out.staging)


# ----------------------------------------------------------------------------- anomaly stage


def model_scores(spark: SparkSession, out: Outputs, ledger_gold: DataFrame) -> DataFrame:
    """Fit the forest on all clean ledger trades and score them; flags at the 1.2% quantile."""
    return evaluation.flag_anomalies(AnomalyModel(spark, out.model).fit(ledger_gold), "raw_score")


def run_aml(spark: SparkSession, tables_dir: str, out: Outputs, gold: DataFrame, use_model: bool = True) -> None:
    """Score and flag the ledger trades, and write them with amounts and labels; alerts and summary read these."""
    ledger_gold = gold.where(F.col("source") == extract.LEDGER_SOURCE)
    labelled = features.attach_labels(ledger_gold, Tables(spark, tables_dir).ledger_labels)
    if use_model:
        scored = model_scores(spark, out, ledger_gold).join(labelled, "event_id")
    else:
        zscores = features.with_zscores(labelled, features.symbol_statistics(ledger_gold))
        sinks.write_parquet(evaluation.stand_in_score(zscores), out.stand_in_scores)
        scored = evaluation.flag_anomalies(_read(spark, out.stand_in_scores))
    sinks.write_parquet(scored, out.scores)
    scored = _read(spark, out.scores)
    sinks.write_parquet(evaluation.ranked_alerts(scored), out.alerts)
    sinks.write_report_csv(_read(spark, out.alerts), out.alerts_csv, ["rank"])
    summary = side_by_side(evaluation.alert_metrics(scored), evaluation.roc_auc(scored))
    sinks.write_json(summary, out.aml_summary)


def score_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation-forest scores of every clean ledger trade, flags and labels."""
    out = Outputs(spark, tables_dir, "score_anomalies")
    run_extract(spark, tables_dir, out)
    run_clean(spark, out)
    run_aml(spark, tables_dir, out, _read(spark, out.gold))
    return _read(spark, out.scores).select("event_id", "anomaly_score", "flagged", "is_anomaly")


def fit_isolation_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted forest's node table (300 trees, seed 42) over all clean ledger trades."""
    return forest.fit_isolation_forest(Desk(spark, tables_dir).feature_vectors)


def aml_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anti-money-laundering job: features, forest, scores, ranked alerts, evaluation."""
    out = Outputs(spark, tables_dir, "aml_alert_job")
    run_extract(spark, tables_dir, out)
    run_clean(spark, out)
    run_aml(spark, tables_dir, out, _read(spark, out.gold))
    return _read(spark, out.alerts)


def run_history(spark: SparkSession, tables_dir: str, out: Outputs) -> DataFrame:
    """Store each day's statistics per symbol; returns the trades' z-scores against earlier days."""
    sinks.write_parquet(Desk(spark, tables_dir).ledger_gold, out.trades)
    trades = _read(spark, out.trades)
    sinks.write_parquet(history.daily_statistics(trades), out.daily_statistics)
    return history.point_in_time_zscores(trades, _read(spark, out.daily_statistics))


def point_in_time_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger trades standardized against what was known the day before."""
    out = Outputs(spark, tables_dir, "point_in_time_zscores")
    return run_history(spark, tables_dir, out)


def rolling_alert_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's alert threshold over the trailing 30 days, from stored sketches of each day's scores."""
    out = Outputs(spark, tables_dir, "rolling_alert_threshold")
    sinks.write_parquet(history.scored(run_history(spark, tables_dir, out)), out.scores)
    scores = _read(spark, out.scores)
    sinks.write_parquet(history.daily_sketches(scores), out.daily_sketches)
    return history.rolling_thresholds(scores, _read(spark, out.daily_sketches))


# ----------------------------------------------------------------------------- cases


def run_case_intake(spark: SparkSession, out: Outputs) -> None:
    """Open one case per written alert, with its reviewer and priority."""
    opened = cases.open_cases(_read(spark, out.alerts))
    sinks.write_parquet(cases.assign_cases(opened), out.opened_cases)


def model_alert_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case intake job: the isolation forest's alerts as new review cases, ready for their reviewers."""
    out = Outputs(spark, tables_dir, "model_alert_cases")
    run_extract(spark, tables_dir, out)
    run_clean(spark, out)
    run_aml(spark, tables_dir, out, _read(spark, out.gold))
    run_case_intake(spark, out)
    return _read(spark, out.opened_cases)


def run_cases(spark: SparkSession, tables_dir: str, out: Outputs) -> None:
    log = cases.case_log(Tables(spark, tables_dir).case_events)
    sinks.write_parquet(log, out.case_log)
    log = _read(spark, out.case_log)
    sinks.write_report_csv(log, out.case_log_csv, ["case_id"])
    sinks.write_json(cases.case_summary(log), out.case_summary)
    sinks.write_parquet(cases.reviewer_caseload(log), out.reviewer_caseload)


def case_workflow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case job: case log from the state history, with summary and caseload written beside it."""
    out = Outputs(spark, tables_dir, "case_workflow_job")
    run_cases(spark, tables_dir, out)
    return _read(spark, out.case_log)


# ----------------------------------------------------------------------------- reports


def _analyses(spark: SparkSession, out: Outputs) -> DataFrame:
    fpna = spark.read.json(out.variance_summary, schema=(
        "months_covered bigint, asset_classes bigint, total_gross_volume_usd double, "
        "months_flagged_over_5pct_variance bigint, pct_month_asset_rows_flagged double"))
    tx = spark.read.json(out.tax_summary, schema=(
        "clients_processed bigint, realized_lots bigint, wash_sale_flagged_lots bigint, "
        "total_net_gain_loss_usd double, total_estimated_tax_liability_usd double, "
        "total_disallowed_wash_sale_loss_usd double"))
    aml = spark.read.json(out.aml_summary, schema=(
        "precision double, recall double, f1 double, n_flagged bigint, "
        "n_ground_truth_anomalies bigint, roc_auc double"))
    return reports.analysis_metrics(fpna, tx, aml)


def _summaries(spark: SparkSession, out: Outputs) -> DataFrame:
    etl = spark.read.json(out.quality_report, schema=(
        "rows_ingested bigint, duplicate_rows_dropped bigint, rows_rejected_quality_gate bigint, "
        "rows_loaded_gold bigint, data_quality_pass_rate double"))
    wf = spark.read.json(out.case_summary, schema=(
        "total_cases_opened bigint, escalated_to_compliance bigint, cleared bigint, open_cases bigint, "
        "sla_breaches bigint, avg_cycle_time_hours double"))
    return reports.with_operations(etl, _analyses(spark, out), wf)


def publish_gold_table(spark: SparkSession, tables_dir: str, table: str) -> None:
    """Extract and clean the raw feeds and publish the clean transactions as the SQL table ``table``."""
    out = Outputs(spark, tables_dir, f"gold_table/{table}")
    run_extract(spark, tables_dir, out)
    run_clean(spark, out)
    sinks.publish_table(_read(spark, out.gold), table, out.published)


def gold_table_reports(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Plan, tax and anomaly reports on the rows that the SQL table ``table`` holds now.

    Only asset classes and labels are read from ``tables_dir``. Returns one row of the structs ``fpna``,
    ``tax`` and ``aml`` (on the stand-in score); the reports behind them are written.
    """
    out, gold = Outputs(spark, tables_dir, f"gold_table_reports/{table}"), spark.table(table)
    _at_once(
        lambda: run_flash(spark, tables_dir, out, gold),
        lambda: run_tax(spark, out, gold),
        lambda: run_aml(spark, tables_dir, out, gold, use_model=False),
    )
    return _analyses(spark, out)


def reports_from_gold_table(spark: SparkSession, tables_dir: str, table: str = "gold_transactions") -> DataFrame:
    """Publish the clean transactions under a name of the caller's choice and report on that table."""
    publish_gold_table(spark, tables_dir, table)
    return gold_table_reports(spark, tables_dir, table)


def nightly_desk_run(spark: SparkSession, tables_dir: str, use_model: bool = False) -> DataFrame:
    """End-to-end run: every stage output, then the run-metrics record (also written as JSON).

    ``use_model`` scores with the isolation forest; by default the anomaly stage uses the stand-in
    score so that the record has an exact reference.
    """
    out = Outputs(spark, tables_dir, "nightly_model" if use_model else "nightly")
    run_extract(spark, tables_dir, out)
    run_clean(spark, out)
    gold = _read(spark, out.gold)

    def alerts_and_cases() -> None:
        run_aml(spark, tables_dir, out, gold, use_model=use_model)
        run_case_intake(spark, out)

    _at_once(
        alerts_and_cases,
        lambda: run_tax(spark, out, gold),
        lambda: run_flash(spark, tables_dir, out, gold),
        lambda: run_cases(spark, tables_dir, out),
    )
    sinks.write_json(_summaries(spark, out), out.run_metrics)
    return spark.read.schema(_summaries(spark, out).schema).json(out.run_metrics)


def nightly_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end run scored by the isolation forest, with cases opened from its alerts."""
    return nightly_desk_run(spark, tables_dir, use_model=True)
