"""Every query with a reference SQL statement returns exactly the statement's rows.

Run over the smallest table folder and over the folder of odd rows (nulls, copies, repeated keys).
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, run_reference_sql
from tokendesk.plans import queries, sql

# Keys that identify a row, where a query has one; other results are compared as sorted rows.
KEYS = {
    "normalize_ledger": None,
    "extract_confirmations": ["feed_file", "line_no"],
    "normalize_confirmations": ["event_id"],
    "dedupe_transactions": ["source", "event_id"],
    "cast_transactions": ["source", "event_id"],
    "quarantined_transactions": ["source", "event_id"],
    "clean_and_publish_transactions": ["source", "event_id"],
    "classify_assets": ["source", "event_id"],
    "fifo_match": ["buy_event_id", "sell_event_id"],
    "realized_gains": ["buy_event_id", "sell_event_id"],
    "flag_wash_sales": ["buy_event_id", "sell_event_id"],
    "lot_tax_estimate": ["buy_event_id", "sell_event_id"],
    "attach_labels": ["event_id"],
    "symbol_zscores": ["event_id"],
    "trailing_trade_count": ["event_id"],
    "anomaly_features": ["event_id"],
    "flag_anomalies": ["event_id"],
    "ranked_alerts": ["event_id"],
    "case_log": ["case_id"],
    "open_cases": ["case_id"],
    "case_stage_delays": ["case_id", "state"],
    "client_monthly_statements": ["client_id", "symbol", "trade_month"],
    "month_close_restatement": ["trade_month", "asset_class"],
}

# Whole jobs whose rows equal a read-only query's rows.
SAME_ROWS_AS = {
    "clean_and_publish_transactions": "clean_transactions",
    "ingest_raw_feeds": "normalized_feeds",
}


def _query(name):
    return getattr(queries, SAME_ROWS_AS.get(name, name))


CHECKED = [n for n in sql.available() if hasattr(queries, SAME_ROWS_AS.get(n, n))]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    cols, rows = run_reference_sql(tables_dir, sql.statement(name))
    assert_same_rows(_query(name)(spark, tables_dir), cols, rows, KEYS.get(name))
