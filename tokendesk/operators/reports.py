"""Run-metrics record and the headline KPI table built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokendesk.functions.formatting import money_text, percent_text
from tokendesk.operators.combine import side_by_side


def _as_struct(df: DataFrame, name: str, doubles: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) if c in doubles else F.col(c) for c in df.columns]
    return df.select(F.struct(*cols).alias(name))


def analysis_metrics(fpna: DataFrame, tax: DataFrame, aml: DataFrame) -> DataFrame:
    """One row of three structs, one per analysis of the clean trades; money totals as doubles."""
    fpna = _as_struct(fpna, "fpna", ("total_gross_volume_usd",))
    tax = _as_struct(
        tax, "tax",
        ("total_net_gain_loss_usd", "total_estimated_tax_liability_usd",
         "total_disallowed_wash_sale_loss_usd"),
    )
    aml = aml.select("precision", "recall", "f1", "roc_auc", "n_flagged", "n_ground_truth_anomalies")
    return side_by_side(fpna, tax, _as_struct(aml, "aml"))


def with_operations(etl: DataFrame, analyses: DataFrame, workflow: DataFrame) -> DataFrame:
    """The analyses' structs between those of the cleaning and case summaries."""
    return side_by_side(_as_struct(etl, "etl"), analyses, _as_struct(workflow, "workflow"))


def run_metrics(etl: DataFrame, fpna: DataFrame, tax: DataFrame, aml: DataFrame,
                workflow: DataFrame) -> DataFrame:
    """One row of five structs, one per stage summary; money totals as doubles."""
    return with_operations(etl, analysis_metrics(fpna, tax, aml), workflow)


def kpi_table(metrics: DataFrame) -> DataFrame:
    """Five labelled headline figures as display text, in a fixed order."""
    m = metrics
    rows = [
        ("gross_volume", 1, money_text(F.col("fpna.total_gross_volume_usd"))),
        ("est_tax_liability", 2, money_text(F.col("tax.total_estimated_tax_liability_usd"))),
        ("data_quality_pass_rate", 3, percent_text(F.col("etl.data_quality_pass_rate"), 1)),
        ("alerts_flagged", 4, F.col("aml.n_flagged").cast("string")),
        ("cases_escalated", 5, F.col("workflow.escalated_to_compliance").cast("string")),
    ]
    entries = F.array(
        *[F.struct(F.lit(k).alias("kpi"), F.lit(o).alias("kpi_order"), v.alias("value")) for k, o, v in rows]
    )
    return m.select(F.explode(entries).alias("_k")).select("_k.kpi", "_k.kpi_order", "_k.value")
