"""Exact limits of text parsing and money text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.test_operators import LAYOUT_1, lines_df
from tokendesk.functions import formatting, parsing
from tokendesk.operators import extract
from tokendesk.sources.schemas import LEDGER_EVENTS


def test_a_line_break_makes_text_invalid(spark):
    rows = spark.createDataFrame([("5", "2025-03-09"), ("5\n", "2025-03-09\n")], "number string, time string")
    got = rows.select(parsing.parse_decimal("number").isNotNull(), parsing.parse_timestamp("time").isNotNull()).collect()
    assert [tuple(row) for row in got] == [(True, True), (False, False)]


def test_brokers_hold_letters_digits_underscores_and_spaces_only(spark):
    names = ["Juniper_9 Röw", "Junipe\u0301r", "Juniper\u203fRow"]
    lines = [LAYOUT_1.replace("Juniper Row", name) for name in names]
    assert [row.matched for row in extract.extract_confirmations(lines_df(spark, lines)).orderBy("line_no").collect()] == [True, False, False]


def test_money_is_rounded_once(spark):
    amounts = ["1349999.60", "1250000.40", "1250000", "2500", "2500.01", "999.5"]
    rows = spark.createDataFrame([(Decimal(a),) for a in amounts], "x decimal(38,6)")
    got = [row[0] for row in rows.select(formatting.money_text(F.col("x"))).collect()]
    assert got == ["$1.3M", "$1.3M", "$1.2M", "$2K", "$3K", "$1,000"]


def test_text_after_a_memo_makes_it_unparseable(spark):
    # Made-up memos: whole ones first, then ones with something before or after the object.
    whole = '{"wallet_from": "w1", "wallet_to": "w2", "chain": "c", "settlement_ref": "r", "note": {"a": [1]}}'
    memos = [whole, f" {whole}\n", f"{whole} xx", f"{whole}}}", f"{whole}]", f"{whole}, 1", f'{whole}, "b": 1', f"[{whole}]", "", "5"]
    rows = spark.createDataFrame(list(enumerate(memos)), "at int, memo string")
    got = [row[0] for row in rows.orderBy("at").select(extract.is_whole_object(F.col("memo"))).collect()]
    assert got == [True, True] + [False] * 8


def test_wallets_come_only_from_whole_memos(spark):
    # Made-up memos: whole ones first, with braces in texts and inner objects, then broken ones.
    whole = ['{"chain": "a"}', '{"chain": "a"} ', '{"x": "}", "chain": "a"}', '{"x": {"y": 1}, "chain": "a"}']
    broken = ['{"chain": "a"', '{"chain": "a", "x": "}', '{"chain": "a"} {}', '{"chain": "a"}, {"b": 1}', '{"chain": "a", }', '[{"chain": "a"}]', "}"]
    rows = [(str(i), "2025-01-06", "S", "c", "BUY", "1", "1", memo, None) for i, memo in enumerate(whole + broken)]
    found = extract.normalize_ledger(spark.createDataFrame(rows, LEDGER_EVENTS)).collect()
    assert [r.chain_or_broker for r in sorted(found, key=lambda r: int(r.event_id))] == ["a"] * len(whole) + [None] * len(broken)
