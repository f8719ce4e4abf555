"""Physical plans: no row-at-a-time Python, no pairing joins, pruned scans, one input per stage."""

from __future__ import annotations

import re

import pytest

from tokendesk.plans import queries

PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = (
    "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow",
    "FlatMapCoGroupsInPandas", "FlatMapCoGroupsInArrow", "PythonMapInArrow",
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in queries.__all__])
def test_no_python_and_no_pairing_joins(spark, tiny_dir, name):
    plan = plan_text(getattr(queries, name)(spark, tiny_dir))
    assert not any(op in plan for op in PAIRING), name
    assert not any(op in plan for op in PYTHON), name


def test_tax_reads_only_the_broker_feed(spark, tiny_dir):
    plan = plan_text(queries.form_1099da_staging(spark, tiny_dir))
    assert "confirmation_lines.parquet" in plan and "ledger_events.parquet" not in plan


def test_anomaly_stage_reads_only_the_ledger(spark, tiny_dir):
    plan = plan_text(queries.anomaly_features(spark, tiny_dir))
    assert "ledger_events.parquet" in plan and "confirmation_lines.parquet" not in plan


def test_case_scan_reads_only_needed_columns(spark, tiny_dir):
    plan = plan_text(queries.case_summary(spark, tiny_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("recorded_at" not in s for s in schemas)


def test_deduplication_sorts_by_a_number_first(spark, tiny_dir):
    # Ids and sources begin alike, so comparing them as text is slow.
    sorts = re.findall(r"Sort \[(\S+) [^\]]*event_id#", plan_text(queries.dedupe_transactions(spark, tiny_dir)))
    assert sorts and all(re.search(r"#\d+L$", first) for first in sorts)
