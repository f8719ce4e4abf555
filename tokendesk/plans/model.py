"""A stored anomaly model: fitted on past trades, applied to later ones without refitting.

The model is three small tables: the forest's nodes, the symbols' statistics for z-scores, and the threshold
that the fitted trades' own scores give. A trade's score depends on these and on the trades before it, so it
stays the same whichever trades are scored with it or arrive after it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokendesk.functions.parsing import zoneless
from tokendesk.operators import cases, evaluation, features, forest
from tokendesk.operators.combine import side_by_side
from tokendesk.plans.desk import Desk
from tokendesk.sources import sinks
from tokendesk.sources.tables import Tables, job_dir

CUTOFF = dt.datetime(2025, 12, 1)


class AnomalyModel:
    """The model stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _store(self, rows: DataFrame, name: str) -> DataFrame:
        sinks.write_parquet(rows, f"{self.root}/{name}")
        return self._stored(name)

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def fit(self, trades: DataFrame) -> DataFrame:
        """Fit on clean ledger trades and store the model; returns the trades' raw scores.

        The threshold is written last. Without trades it is null, and nothing will be flagged.
        """
        symbols = self._store(features.symbol_statistics(trades), "symbols")
        vectors = features.anomaly_features(trades, symbols)
        if not features.has_trade_count(trades):  # counting is the only costly part
            vectors = self._store(vectors, "fitted_features")
        nodes = self._store(forest.fit_isolation_forest(vectors), "forest")
        scores = self._store(forest.score_anomalies(vectors, nodes), "fitted_scores")
        threshold = evaluation.alert_threshold(scores, "raw_score")
        self._store(self.spark.createDataFrame([(threshold,)], "threshold double"), "threshold")
        return scores

    def score(self, trades: DataFrame, since: dt.datetime | None = None) -> DataFrame:
        """``(event_id, timestamp, anomaly_score, flagged)`` of the trades from ``since`` on.

        ``trades`` must include those of the week before, which count for the trailing trade count.
        """
        if since is not None:
            trades = trades.where(F.col("timestamp") > zoneless(since - dt.timedelta(days=features.COUNT_WINDOW_DAYS)))
        vectors = features.anomaly_features(trades, self._stored("symbols"))
        if since is not None:
            vectors = vectors.where(F.col("timestamp") >= zoneless(since))
        scores = forest.score_anomalies(vectors, self._stored("forest"), keep=("timestamp",))
        return evaluation.flag_above(scores, self._stored("threshold").first()["threshold"], "raw_score")


def _ledger_trades(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    sinks.write_parquet(Desk(spark, tables_dir).ledger_gold, f"{root}/trades")
    return spark.read.parquet(f"{root}/trades")


def score_new_trades(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Fit and store the model on trades before ``cutoff``, then score the later ones from the store."""
    root = job_dir(spark, "score_new_trades", tables_dir)
    trades, model = _ledger_trades(spark, tables_dir, root), AnomalyModel(spark, f"{root}/model")
    model.fit(trades.where(F.col("timestamp") < zoneless(cutoff)))
    sinks.write_parquet(model.score(trades, cutoff), f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def review_alerts(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Decided cases whose trade is scored: the decision beside the model's score.

    An escalated case confirms the alert, a cleared one dismisses it.
    """
    decided = log.where(~F.col("is_open")).select("case_id", "event_id", "final_state", (F.col("final_state") == "ESCALATED").alias("confirmed"))
    return decided.join(scores.select("event_id", "anomaly_score", "flagged"), "event_id").select(
        "case_id", "event_id", "final_state", "confirmed", "anomaly_score", "flagged"
    )


def alert_feedback_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the forest's scores of all clean ledger trades with the investigators' decisions.

    Precision, recall and area under the curve against the decisions are written beside the review.
    """
    root = job_dir(spark, "alert_feedback_review", tables_dir)
    model = AnomalyModel(spark, f"{root}/model")
    scores = evaluation.flag_anomalies(model.fit(_ledger_trades(spark, tables_dir, root)), "raw_score")
    sinks.write_parquet(review_alerts(scores, cases.case_log(Tables(spark, tables_dir).case_events)), f"{root}/review")
    review = spark.read.parquet(f"{root}/review")
    decided = review.withColumn("is_anomaly", F.col("confirmed").cast("int"))
    measures = evaluation.alert_metrics(decided).select("precision", "recall")
    sinks.write_json(side_by_side(measures, evaluation.roc_auc(decided)), f"{root}/summary")
    return review


BACKTEST = (
    "trade_month string, trades long, n_ground_truth_anomalies long, n_flagged long, precision double, recall double, f1 double, roc_auc double"
)


# Models are small, so most of a fit is waiting for short jobs; this many run side by side.
FITS_AT_ONCE = 4


def backtest(trades: DataFrame, labels: DataFrame, root: str) -> DataFrame:
    """How well a model fitted on earlier months alone finds each month's labelled anomalies.

    One model is fitted and stored below ``root`` for every month but the first. What no later trade changes,
    the trailing trade counts, is worked out once for all months. Labels are joined to finished scores only.
    ``trades`` are read several times: pass a stored table.
    """
    spark = trades.sparkSession
    months = [row[0] for row in trades.select("trade_month").distinct().orderBy("trade_month").collect()]
    report = spark.createDataFrame([], BACKTEST)
    if len(months) < 2:
        return report
    sinks.write_parquet(features.counted_trades(trades, "trade_month"), f"{root}/counted")
    counted = spark.read.parquet(f"{root}/counted")

    def score(month: str) -> str:
        model = AnomalyModel(spark, f"{root}/models/{month}")
        model.fit(counted.where(F.col("trade_month") < month))
        scores = model.score(counted.where(F.col("trade_month") == month)).drop("timestamp")
        sinks.write_parquet(scores.withColumn("trade_month", F.lit(month)), f"{root}/scores/{month}")
        return f"{root}/scores/{month}"

    def measure(month: str) -> str:
        scored = labelled.where(F.col("trade_month") == month)
        size = scored.agg(F.lit(month).alias("trade_month"), F.count(F.lit(1)).alias("trades"))
        measured = side_by_side(size, evaluation.alert_metrics(scored), evaluation.roc_auc(scored))
        sinks.write_parquet(measured.select(*report.columns), f"{root}/months/{month}")
        return f"{root}/months/{month}"

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        scores = spark.read.parquet(*pool.map(score, months[1:]))
        joined = features.attach_labels(trades, labels).select("event_id", "is_anomaly").join(scores, "event_id")
        sinks.write_parquet(joined, f"{root}/labelled", ["trade_month"])
        labelled = spark.read.schema(joined.schema).parquet(f"{root}/labelled")
        return spark.read.schema(report.schema).parquet(*pool.map(measure, months[1:]))


def model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the anomaly model on every month of clean ledger trades but the first."""
    root = job_dir(spark, "model_backtest", tables_dir)
    return backtest(_ledger_trades(spark, tables_dir, root), Tables(spark, tables_dir).ledger_labels, root)
