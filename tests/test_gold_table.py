"""Reports that start from a published table of clean transactions."""

from __future__ import annotations

from tests.compare import assert_same_rows, run_reference_sql
from tokendesk.operators import tax
from tokendesk.plans import jobs, queries, sql
from tokendesk.sources import sinks


def test_reports_equal_those_of_the_raw_feeds(spark, tiny_dir):
    got = jobs.reports_from_gold_table(spark, tiny_dir, "desk_gold")
    assert_same_rows(got, *run_reference_sql(tiny_dir, sql.statement("reports_from_gold_table")))
    published = spark.sql("SELECT count(*), count(DISTINCT source, event_id) FROM desk_gold").first()
    assert tuple(published) == (queries.clean_transactions(spark, tiny_dir).count(),) * 2


def test_joins_on_the_event_id_do_not_shuffle_the_table(spark, tiny_dir, tmp_path):
    sinks.publish_table(queries.clean_transactions(spark, tiny_dir), "bucketed_gold", f"file://{tmp_path}/bucketed", 8)
    labels = spark.read.parquet(f"{tiny_dir}/ledger_labels.parquet")
    joined = spark.table("bucketed_gold").join(labels.hint("merge"), "event_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
    assert joined.count() == queries.clean_transactions(spark, tiny_dir).join(labels, "event_id").count()


def test_reports_describe_the_rows_the_table_holds(spark, tiny_dir, tmp_path):
    early = queries.clean_transactions(spark, tiny_dir).where("trade_month <= '2025-09'")
    early.write.option("path", f"file://{tmp_path}/early").saveAsTable("early_gold")
    early = spark.table("early_gold")
    row = jobs.gold_table_reports(spark, tiny_dir, "early_gold").first()
    assert row["fpna"]["months_covered"] == early.select("trade_month").distinct().count()
    lots = tax.fifo_match(tax.client_trades(early)).count()
    assert row["tax"]["realized_lots"] == lots > 0


def test_an_empty_table_gives_empty_reports(spark, tiny_dir, tmp_path):
    nothing = queries.clean_transactions(spark, tiny_dir).where("false")
    nothing.write.option("path", f"file://{tmp_path}/nothing").saveAsTable("empty_gold")
    row = jobs.gold_table_reports(spark, tiny_dir, "empty_gold").first()
    assert row["fpna"]["months_covered"] == row["tax"]["realized_lots"] == row["aml"]["n_flagged"] == 0
