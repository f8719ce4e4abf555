"""Case analytics over the review history of anomaly cases.

A case's record is a grouped aggregate over its state changes (min, max and ``max_by`` over ordering
structs), so exact copies of a change cannot alter it and a case with many changes is reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.functions.parsing import epoch_micros

# Review stages in workflow order; CLEARED and ESCALATED are the two closing states.
STAGES = ("DETECTED", "ASSIGNED", "UNDER_REVIEW", "CLEARED", "ESCALATED")
CLOSED_STATES = ("CLEARED", "ESCALATED")
# Stage limits in hours (assignment, review start, decision); a case breaches past their sum.
SLA_HOURS = (1, 4, 24)
REVIEWERS = ("analyst_01", "analyst_02", "analyst_03", "analyst_04", "analyst_05")


def _stage_order(state: Column) -> Column:
    expr = None
    for i, s in enumerate(STAGES, start=1):
        expr = F.when(state == s, i) if expr is None else expr.when(state == s, i)
    return expr


def case_log(events: DataFrame, sla_hours: float = float(sum(SLA_HOURS))) -> DataFrame:
    """One row per case: reviewer, latest state, open flag, span, cycle hours and SLA breach.

    Changes order by (changed_at, stage); the reviewer is that of the latest ASSIGNED change, ties
    going to the smallest reviewer name.
    """
    assigned = F.col("state") == "ASSIGNED"
    # Latest assignment first, then the smallest reviewer: min of (-time, reviewer).
    assignment_order = F.when(
        assigned, F.struct((-epoch_micros(F.col("changed_at"))).alias("t"), F.col("reviewer").alias("r"))
    )
    change_order = F.struct(F.col("changed_at"), F.coalesce(_stage_order(F.col("state")), F.lit(0)))
    agg = events.groupBy("case_id").agg(
        F.min("alert_event_id").alias("event_id"),
        F.min_by("reviewer", assignment_order).alias("reviewer"),
        F.max_by("state", change_order).alias("final_state"),
        F.min("changed_at").alias("opened_at"),
        F.max("changed_at").alias("last_changed_at"),
    )
    hours = (epoch_micros(F.col("last_changed_at")) - epoch_micros(F.col("opened_at"))) / F.lit(3.6e9)
    return agg.select(
        "case_id",
        "event_id",
        "reviewer",
        "final_state",
        (~F.coalesce(F.col("final_state").isin(*CLOSED_STATES), F.lit(False))).alias("is_open"),
        "opened_at",
        "last_changed_at",
        F.bround(hours, 2).alias("cycle_time_hours"),
        (hours > F.lit(sla_hours)).alias("sla_breached"),
    )


def case_stage_delays(events: DataFrame) -> DataFrame:
    """One row per case and state: the hours spent in it over all stays, against that state's limit.

    A stay lasts until the next change, so the time after a case's last change does not count and assigning the
    case anew does not restart the clock. Copies of a change last no time.
    """
    changes = Window.partitionBy("case_id").orderBy("changed_at", F.coalesce(_stage_order(F.col("state")), F.lit(0)), "state")
    until = F.lead("changed_at").over(changes)
    stays = events.select("case_id", "state", "changed_at", until.alias("_until"))
    spent = F.coalesce(epoch_micros(F.col("_until")) - epoch_micros(F.col("changed_at")), F.lit(0))
    totals = stays.groupBy("case_id", "state").agg(F.sum(spent).alias("_spent"), F.bool_or(F.col("_until").isNull()).alias("is_current"))
    limit = F.lit(None).cast("int")
    for state, hours in zip(STAGES, SLA_HOURS):
        limit = F.when(F.col("state") == state, F.lit(hours)).otherwise(limit)
    hours = F.col("_spent") / F.lit(3.6e9)
    return totals.withColumn("limit_hours", limit).select(
        "case_id",
        "state",
        F.bround(hours, 2).alias("hours"),
        "limit_hours",
        F.coalesce(hours > F.col("limit_hours"), F.lit(False)).alias("breached"),
        "is_current",
    )


def case_summary(log: DataFrame) -> DataFrame:
    """One row: cases opened, escalated, cleared, open, SLA breaches and mean rounded cycle time."""
    return log.agg(
        F.count(F.lit(1)).alias("total_cases_opened"),
        F.count_if(F.col("final_state") == "ESCALATED").alias("escalated_to_compliance"),
        F.count_if(F.col("final_state") == "CLEARED").alias("cleared"),
        F.count_if(F.col("is_open")).alias("open_cases"),
        F.count_if(F.col("sla_breached")).alias("sla_breaches"),
        F.bround(F.avg("cycle_time_hours"), 2).alias("avg_cycle_time_hours"),
    )


def reviewer_caseload(log: DataFrame) -> DataFrame:
    """Cases per reviewer, ranked largest first (ties by reviewer); the window is over reviewers."""
    per = log.where(F.col("reviewer").isNotNull()).groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("cases")
    )
    w = Window.orderBy(F.col("cases").desc(), F.col("reviewer"))
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def case_funnel(events: DataFrame) -> DataFrame:
    """Exactly one row per review stage: the number of distinct cases that reached it."""
    spark = events.sparkSession
    stages = spark.createDataFrame(
        [(s, i) for i, s in enumerate(STAGES, start=1)], "stage string, stage_order int"
    )
    reached = (
        events.select(F.col("state").alias("stage"), "case_id")
        .distinct()
        .groupBy("stage").agg(F.count(F.lit(1)).alias("cases"))
    )
    return stages.join(reached, "stage", "left").select(
        "stage", "stage_order", F.coalesce(F.col("cases"), F.lit(0)).cast("long").alias("cases")
    )


def open_cases(alerts: DataFrame) -> DataFrame:
    """One new DETECTED case per ranked alert, numbered by alert rank from 0."""
    return alerts.select(
        F.format_string("CASE-%05d", F.col("rank") - 1).alias("case_id"),
        "event_id",
        "anomaly_score",
        F.col("timestamp").alias("opened_at"),
        F.lit("DETECTED").alias("state"),
    )


def assign_cases(cases: DataFrame, reviewers: tuple[str, ...] = REVIEWERS) -> DataFrame:
    """Cases with a reviewer chosen by a hash of the case id, and priority = min(0.15 + 0.6 x score, 0.9)."""
    names = F.array(*[F.lit(r) for r in reviewers])
    pick = F.pmod(F.xxhash64("case_id"), F.lit(len(reviewers))) + 1
    return cases.select(
        "*",
        F.element_at(names, pick.cast("int")).alias("reviewer"),
        F.least(F.lit(0.15) + F.lit(0.6) * F.col("anomaly_score"), F.lit(0.9)).alias("priority"),
    )


def route_cases(cases: DataFrame, reviewers: tuple[str, ...] = REVIEWERS) -> DataFrame:
    return assign_cases(cases, reviewers).select("case_id", "reviewer", "priority")


def case_outcome_vs_label(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per final state: cases and how many concern a labelled anomaly."""
    lab = labels.select("event_id", F.col("is_anomaly").alias("_label"))
    joined = log.join(lab, "event_id", "left")
    agg = joined.groupBy("final_state").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.coalesce(F.col("_label"), F.lit(0)) == 1).alias("labelled_anomalies"),
    )
    return agg.withColumn(
        "anomaly_share", F.bround(F.col("labelled_anomalies").cast("double") / F.col("cases"), 4)
    )


def reviewer_sla_performance(log: DataFrame) -> DataFrame:
    """Per reviewer: closed cases, breaches, breach share, mean cycle time and open cases."""
    closed = ~F.col("is_open")
    agg = log.where(F.col("reviewer").isNotNull()).groupBy("reviewer").agg(
        F.count_if(closed).alias("closed_cases"),
        F.count_if(closed & F.col("sla_breached")).alias("sla_breaches"),
        F.avg(F.when(closed, F.col("cycle_time_hours"))).alias("_avg"),
        F.count_if(F.col("is_open")).alias("open_cases"),
    )
    return agg.select(
        "reviewer",
        "closed_cases",
        "sla_breaches",
        F.bround(F.try_divide(F.col("sla_breaches").cast("double"), F.col("closed_cases")), 4)
        .alias("breach_share"),
        F.bround("_avg", 2).alias("avg_cycle_time_hours"),
        "open_cases",
    )
