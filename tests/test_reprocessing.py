"""Exceptions matched again with wider layouts, against plain regular expressions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tokendesk.operators import extract
from tokendesk.plans import jobs, queries
from tokendesk.sources.tables import job_dir

PLAIN = (
    r"CONFIRM (?P<broker>[\w\s&]+): client (?P<client>CL-\d+) (?P<side>buy|sell) (?P<qty>[\d.]+) units (?P<symbol>[\w-]+) @ (?P<px>[\d.]+) USD settle (?P<day>[\d-]+) ref#(?P<ref>[\w-]+)",
    r"(?P<broker>[\w\s&]+) TRADE CONF - (?P<symbol>[\w-]+) (?P<side>buy|sell) qty=(?P<qty>[\d.]+) px=(?P<px>[\d.]+) settlement_date=(?P<day>[\d-]+) client_id=(?P<client>CL-\d+) ref=(?P<ref>[\w-]+)",
    r"Trade advice: (?P<side>buy|sell) order for (?P<client>CL-\d+), (?P<symbol>[\w-]+), quantity (?P<qty>[\d.]+), price (?P<px>[\d.]+), broker (?P<broker>[\w\s&]+), ref (?P<ref>[\w-]+), settles (?P<day>[\d-]+)",
)


def plain_match(line: str):
    for pattern in PLAIN:
        found = re.match(pattern.replace("buy|sell", "[Bb][Uu][Yy]|[Ss][Ee][Ll][Ll]"), line.strip())
        if found:
            return tuple(found[name].strip() if name != "side" else found[name].upper() for name in ("side", "client", "symbol", "qty", "px", "broker", "ref", "day"))
    return None


def test_recovered_lines_keep_their_places(spark):
    # Confirmation lines made up for this test.
    lines = [
        ("b.txt", 1, "CONFIRM Ash & Oak: client CL-1 bUy 2 units TEQ-A @ 3 USD settle 2025-01-05 ref#r1"),
        ("a.txt", 1, "CONFIRM Ash: client CL-1 BUY 2 units TEQ-A @ 3 USD settle 2025-01-05 ref#r1"),
        ("a.txt", 2, "Trade advice: sell order for CL-2, TEQ-B, quantity 4, price 5, broker Elm, ref r2, settles 2025-01-06"),
        ("a.txt", 3, "Trade advice: \u017fell order for CL-2, TEQ-B, quantity 4, price 5, broker Elm, ref r2, settles 2025-01-06"),
        ("b.txt", 2, "CONFIRM Ash & Oak: client CL-1 bUy 2 units TEQ-A @ 3 USD settle 2025-01-05 ref#r1"),
    ]
    table = spark.createDataFrame(lines, "feed_file string, line_no int, line string").withColumn("received_at", F.lit("2025-01-07").cast("timestamp_ntz"))
    queue = extract.extraction_exceptions(extract.extract_confirmations(table))
    retried = extract.extract_confirmations(queue, extract.WIDER_TEMPLATES)
    found = extract.recovered_transactions(retried, extract.lines_per_file(table)).orderBy("event_id").collect()
    assert [(row["event_id"], row["side"], row["chain_or_broker"]) for row in found] == [
        ("BRK00000002", "SELL", "Elm"), ("BRK00000004", "BUY", "Ash & Oak"), ("BRK00000005", "BUY", "Ash & Oak")
    ]
    assert [row["line_no"] for row in extract.extraction_exceptions(retried).collect()] == [3]


def test_queue_is_split_and_recovered_trades_are_published_once(spark, tiny_dir):
    fields = ("side", "client_id", "symbol", "quantity", "price_usd", "chain_or_broker", "settlement_ref", "timestamp")
    queue = [row["line"] for row in queries.extraction_exceptions(spark, tiny_dir).collect()]
    expected = sorted(filter(None, map(plain_match, queue)))
    for _ in range(2):
        recovered = jobs.reprocess_exceptions(spark, tiny_dir)
        assert sorted(tuple(row[name] for name in fields) for row in recovered.collect()) == expected
    out = job_dir(spark, "reprocess_exceptions", tiny_dir)
    assert spark.read.parquet(f"{out}/remaining_exceptions").count() == len(queue) - len(expected)
    published = queries.normalize_confirmations(spark, tiny_dir).select("event_id")
    assert recovered.join(published, "event_id").count() == 0
    checked = spark.read.parquet(f"{out}/gold").select("source", "event_id").unionByName(spark.read.parquet(f"{out}/quarantine").select("source", "event_id"))
    assert recovered.join(checked, ["source", "event_id"]).count() == len(expected)
