"""The desk's stage graph over one folder of raw tables, built lazily.

Each property is one lazy DataFrame; nothing runs until a result is written or collected, so a query
that needs only the broker feed never scans the ledger, and Catalyst prunes every scan to the
columns the result uses.

Stage inputs follow the data: tax works on broker confirmations only (ledger rows carry no client),
the anomaly stage on ledger rows only; both equal the full gold table restricted to that source,
because deduplication keys include the source.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tokendesk.operators import cases, evaluation, extract, features, planning, quality, tax
from tokendesk.operators.combine import side_by_side
from tokendesk.operators.lineage import materialize
from tokendesk.sources.tables import Tables


class Desk:
    """Lazy stage outputs over the raw tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.t = Tables(spark, tables_dir)

    # -- extract
    @cached_property
    def ledger_normalized(self) -> DataFrame:
        return extract.normalize_ledger(self.t.ledger_events)

    @cached_property
    def confirmations_extracted(self) -> DataFrame:
        return extract.extract_confirmations(self.t.confirmation_lines)

    @cached_property
    def confirmations_normalized(self) -> DataFrame:
        return extract.normalize_confirmations(self.t.confirmation_lines)

    @cached_property
    def normalized(self) -> DataFrame:
        return extract.union_feeds(self.ledger_normalized, self.confirmations_normalized)

    # -- clean
    @cached_property
    def best(self) -> DataFrame:
        return quality.best_copies(self.normalized)

    @cached_property
    def gold(self) -> DataFrame:
        return quality.clean_transactions(self.best)

    @cached_property
    def broker_gold(self) -> DataFrame:
        return quality.clean_transactions(quality.best_copies(self.confirmations_normalized))

    @cached_property
    def ledger_gold(self) -> DataFrame:
        return quality.clean_transactions(quality.best_copies(self.ledger_normalized))

    # -- plan vs actual
    @cached_property
    def classified(self) -> DataFrame:
        return planning.classify_assets(self.gold, self.t.asset_classes)

    @cached_property
    def flash_report(self) -> DataFrame:
        return planning.flash_variance_report(self.classified)

    # -- tax
    @cached_property
    def client_trades(self) -> DataFrame:
        return tax.client_trades(self.broker_gold)

    @cached_property
    def realized(self) -> DataFrame:
        return tax.realized_gains(tax.fifo_match(self.client_trades))

    @cached_property
    def flagged_lots(self) -> DataFrame:
        return tax.flag_wash_sales(self.realized, self.client_trades)

    @cached_property
    def lot_detail(self) -> DataFrame:
        return tax.lot_tax_estimate(self.flagged_lots)

    @cached_property
    def staging(self) -> DataFrame:
        return tax.form_1099da_staging(self.lot_detail)

    @cached_property
    def tax_summary(self) -> DataFrame:
        return tax.tax_summary(self.lot_detail, self.staging)

    # -- anomaly features and stand-in flags
    @cached_property
    def labelled(self) -> DataFrame:
        return features.attach_labels(self.ledger_gold, self.t.ledger_labels)

    @cached_property
    def zscores(self) -> DataFrame:
        return features.symbol_zscores(self.ledger_gold)

    @cached_property
    def trade_counts(self) -> DataFrame:
        return features.trailing_trade_count(self.ledger_gold)

    @cached_property
    def feature_vectors(self) -> DataFrame:
        return features.anomaly_features(self.ledger_gold)

    @cached_property
    def stand_in_scores(self) -> DataFrame:
        """Labelled trades with their score, stored: threshold, flags and reports all read them."""
        scored = features.with_zscores(self.labelled, features.symbol_statistics(self.ledger_gold))
        return materialize(evaluation.stand_in_score(scored))

    @cached_property
    def flags(self) -> DataFrame:
        return evaluation.flag_anomalies(self.stand_in_scores)

    @cached_property
    def alerts(self) -> DataFrame:
        return evaluation.ranked_alerts(self.flags)

    @cached_property
    def aml_summary(self) -> DataFrame:
        return side_by_side(evaluation.alert_metrics(self.flags), evaluation.roc_auc(self.flags))

    # -- cases
    @cached_property
    def case_log(self) -> DataFrame:
        return cases.case_log(self.t.case_events)

    @cached_property
    def opened_cases(self) -> DataFrame:
        return cases.open_cases(self.alerts)
