"""Declared schemas of the raw input tables and of the normalized transaction table.

Inputs are always read with these schemas instead of inferring types, so a dirty file cannot change a
column's type and every job sees the same columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LEDGER_EVENTS = _schema(
    ("event_id", StringType()),
    ("timestamp", StringType()),
    ("symbol", StringType()),
    ("asset_class", StringType()),
    ("direction", StringType()),
    ("quantity", StringType()),
    ("price_usd", StringType()),
    ("memo_json", StringType()),
    ("ingested_at", TimestampNTZType()),
)

LEDGER_LABELS = _schema(
    ("event_id", StringType()),
    ("is_anomaly", IntegerType()),
)

CONFIRMATION_LINES = _schema(
    ("feed_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("received_at", TimestampNTZType()),
)

CASE_EVENTS = _schema(
    ("case_id", StringType()),
    ("alert_event_id", StringType()),
    ("state", StringType()),
    ("changed_at", TimestampNTZType()),
    ("reviewer", StringType()),
    ("recorded_at", TimestampNTZType()),
)

ASSET_CLASSES = _schema(
    ("symbol", StringType()),
    ("asset_class", StringType()),
)

TABLE_SCHEMAS = {
    "ledger_events": LEDGER_EVENTS,
    "ledger_labels": LEDGER_LABELS,
    "confirmation_lines": CONFIRMATION_LINES,
    "late_confirmation_lines": CONFIRMATION_LINES,
    "maker_confirmation_lines": CONFIRMATION_LINES,
    "case_events": CASE_EVENTS,
    "asset_classes": ASSET_CLASSES,
}

# The one schema every feed is normalized to before cleaning; all values are still raw text.
NORMALIZED = _schema(
    ("source", StringType()),
    ("event_id", StringType()),
    ("timestamp", StringType()),
    ("symbol", StringType()),
    ("side", StringType()),
    ("quantity", StringType()),
    ("price_usd", StringType()),
    ("client_id", StringType()),
    ("counterparty", StringType()),
    ("chain_or_broker", StringType()),
    ("settlement_ref", StringType()),
    ("extraction_confidence", DoubleType()),
    ("received_at", TimestampNTZType()),
)

NORMALIZED_COLUMNS = [f.name for f in NORMALIZED.fields]

# Gold rows add the exact notional and the trade date and month to the typed columns.
GOLD_COLUMNS = NORMALIZED_COLUMNS + ["notional_usd", "trade_date", "trade_month"]

__all__ = [
    "ASSET_CLASSES",
    "CASE_EVENTS",
    "CONFIRMATION_LINES",
    "GOLD_COLUMNS",
    "LEDGER_EVENTS",
    "LEDGER_LABELS",
    "NORMALIZED",
    "NORMALIZED_COLUMNS",
    "TABLE_SCHEMAS",
]
