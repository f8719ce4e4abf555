"""Feed files that arrive late, in parts, in any order, or twice. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_reference_sql
from tokendesk.operators import extract
from tokendesk.operators.ordering import preceding_total
from tokendesk.plans import feeds, queries, sql
from tokendesk.sources.schemas import CONFIRMATION_LINES
from tokendesk.streaming import jobs as streams

TIME = dt.datetime(2025, 5, 1)


def feed(name: str, n: int) -> list[tuple]:
    """Every third line is junk, every fifth blank."""
    good = "CONFIRM A B: client CL-{} BUY {} units X @ 1 USD settle 2025-01-02 ref#R1"
    return [(name, at, "" if at % 5 == 4 else "junk" if at % 3 == 2 else good.format(at, n), TIME) for at in range(n)]


def test_running_totals_over_many_ranges(spark):
    rows = [(f"{n % 7}", n, n * n % 11) for n in range(500)]
    got = preceding_total(spark.createDataFrame(rows, "a string, b long, v long").repartition(9), ["a", "b"], "v", "before")
    before = itertools.accumulate((v for *_, v in sorted(rows)), initial=0)
    assert sorted(map(tuple, got.collect())) == [(*row, total) for row, total in zip(sorted(rows), before, strict=False)]
    assert preceding_total(spark.createDataFrame([], "a string, v long"), ["a"], "v", "before").count() == 0


def test_late_files_in_any_order_and_twice(spark, tmp_path):
    regular = feed("b", 7) + feed("d", 12) + feed("f", 3)
    late = {name: feed(name, n) for name, n in (("a", 4), ("d", 6), ("e", 9))}
    files = [("a", 1, late["a"]), ("b", 0, regular[:7]), ("d", 0, regular[7:19]), ("d", 1, late["d"]), ("e", 1, late["e"]), ("f", 0, regular[19:])]
    want, number, previous = set(), 0, 0
    for name, is_late, rows in files:
        for at, (_, line_no, line, _) in enumerate(rows):
            if line.startswith("CONFIRM"):
                want.add((name, line_no, None if is_late else f"BRK{previous + at:08d}", f"BRK{number + at:08d}"))
        number, previous = number + len(rows), previous + len(rows) * (not is_late)
    junk = sorted((name, row[1]) for name, _, rows in files for row in rows if row[2] == "junk")
    for n, order in enumerate((["a", "d", "e"], ["e", "a", "d", "a"])):
        store = feeds.FeedStore(spark, f"{tmp_path}/{n}")
        store.add(spark.createDataFrame(regular, CONFIRMATION_LINES), "regular")
        for name in order:
            published = feeds.publish(store, spark.createDataFrame(late[name], CONFIRMATION_LINES))
        got = [(r["feed_file"], r["line_no"], r["previous_event_id"], r["event_id"]) for r in published.collect()]
        assert len(got) == len(want) and set(got) == want
        kept = spark.read.parquet(f"{store.root}/exceptions").collect()
        assert sorted((r["feed_file"], r["line_no"]) for r in kept) == junk


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_late_files_of_the_tables(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = feeds.broker_feed_late_file(spark, tables_dir)
    assert_same_rows(got, *run_reference_sql(tables_dir, sql.statement("broker_feed_late_file")), key=["event_id"])


def test_stream_of_part_files_in_any_order(spark, tmp_path):
    """Part files hold pieces of several feed files, and later names arrive first."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lines = spark.read.parquet(f"{source}/confirmation_lines.parquet")
    lines.repartition(4, F.hash("line_no")).write.parquet(f"{tmp_path}/first/confirmation_lines.parquet")
    want = queries.normalize_confirmations(spark, source)
    rows = [tuple(row) for row in want.collect()]
    assert_same_rows(streams.stream_confirmation_feeds(spark, str(tmp_path)), want.columns, rows, key=["event_id"])
    early = spark.createDataFrame(feed("a-first", 10), CONFIRMATION_LINES)
    early.coalesce(1).write.parquet(f"{tmp_path}/second/confirmation_lines.parquet")
    want = extract.normalize_confirmations(lines.unionByName(early))
    rows = [tuple(row) for row in want.collect()]
    assert_same_rows(streams.stream_confirmation_feeds(spark, str(tmp_path)), want.columns, rows, key=["event_id"])


def test_trailing_count_stream_before_any_valid_trade(spark, tiny_dir, tmp_path):
    ledger = spark.read.parquet(f"{tiny_dir}/ledger_events.parquet").limit(5).withColumn("quantity", F.lit("none"))
    ledger.coalesce(1).write.parquet(f"{tmp_path}/ledger_events.parquet")
    assert streams.stream_trailing_trade_count(spark, str(tmp_path)).count() == 0
