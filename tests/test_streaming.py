"""Streams fed in several deliveries, with restarts in between, end equal to the batch results.

Each test splits a real table into arrivals (by arrival time, or by whole feed files), runs the
stream after each arrival as a fresh start from its checkpoint, and compares the final table with
the batch query over the whole table.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tokendesk.plans import queries
from tokendesk.streaming import jobs as streams


def _deliveries(src_dir: str, table: str, order_col: str, parts: int, by_group: str | None = None):
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).to_pandas()
    if by_group:
        groups = sorted(data[by_group].unique())
        cuts = [groups[len(groups) * i // parts:len(groups) * (i + 1) // parts] for i in range(parts)]
        chunks = [data[data[by_group].isin(c)] for c in cuts]
    else:
        data = data.sort_values(order_col, kind="stable")
        n = len(data)
        chunks = [data.iloc[n * i // parts:n * (i + 1) // parts] for i in range(parts)]
    return [c for c in chunks if len(c)]


def _landing(src_dir: str) -> str:
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(src_dir, "asset_classes.parquet"), landing)
    return landing


def _feed(landing: str, table: str, chunk, i: int) -> None:
    folder = os.path.join(landing, f"arrival_{i:03d}")
    os.makedirs(folder, exist_ok=True)
    chunk.to_parquet(os.path.join(folder, f"{table}.parquet"), index=False)


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def ledger_landing(tiny_dir):
    return tiny_dir, _deliveries(tiny_dir, "ledger_events", "ingested_at", 3)


def _run_in_deliveries(spark, tiny_dir, chunks, table, fn):
    landing = _landing(tiny_dir)
    result = None
    for i, chunk in enumerate(chunks):
        _feed(landing, table, chunk, i)
        result = fn(spark, landing)
        result.count()
    return result


def test_ledger_ingest_matches_batch(spark, ledger_landing):
    tiny_dir, chunks = ledger_landing
    got = _run_in_deliveries(spark, tiny_dir, chunks, "ledger_events", streams.stream_ledger_ingest)
    assert_same_rows(got, *_rows(queries.normalize_ledger(spark, tiny_dir)))


def test_clean_stream_matches_batch(spark, ledger_landing):
    tiny_dir, chunks = ledger_landing
    got = _run_in_deliveries(spark, tiny_dir, chunks, "ledger_events", streams.stream_clean_transactions)
    want = queries.clean_transactions(spark, tiny_dir).where(F.col("source") == "blockchain_ledger")
    assert_same_rows(got, *_rows(want), key=["source", "event_id"])


def test_intraday_flash_matches_batch(spark, ledger_landing):
    tiny_dir, chunks = ledger_landing
    got = _run_in_deliveries(spark, tiny_dir, chunks, "ledger_events", streams.intraday_flash_stream)
    gold = queries.clean_transactions(spark, tiny_dir).where(F.col("source") == "blockchain_ledger")
    classes = spark.read.parquet(os.path.join(tiny_dir, "asset_classes.parquet"))
    want = (
        gold.join(classes.withColumnRenamed("asset_class", "_c"), "symbol", "left")
        .groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour_start"),
                 F.coalesce("_c", F.lit("unclassified")).alias("asset_class"))
        .agg(F.sum("notional_usd").alias("gross_volume_usd"), F.count(F.lit(1)).alias("trade_count"))
    )
    assert_same_rows(got, *_rows(want), key=["hour_start", "asset_class"])


def test_trailing_count_stream_matches_batch(spark, ledger_landing):
    tiny_dir, chunks = ledger_landing
    got = _run_in_deliveries(spark, tiny_dir, chunks, "ledger_events", streams.stream_trailing_trade_count)
    assert_same_rows(got, *_rows(queries.trailing_trade_count(spark, tiny_dir)), key=["event_id"])


def test_sla_monitor_matches_batch(spark, tiny_dir):
    chunks = _deliveries(tiny_dir, "case_events", "recorded_at", 3)
    got = _run_in_deliveries(spark, tiny_dir, chunks, "case_events", streams.sla_breach_monitor)
    want = queries.case_log(spark, tiny_dir).where("sla_breached").select(
        "case_id", "final_state", "opened_at", "last_changed_at", "cycle_time_hours"
    )
    assert_same_rows(got, *_rows(want), key=["case_id"])


def test_confirmation_feed_stream_matches_batch(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    chunks = _deliveries(src, "confirmation_lines", "received_at", 3, by_group="feed_file")
    got = _run_in_deliveries(spark, src, chunks, "confirmation_lines", streams.stream_confirmation_feeds)
    assert_same_rows(got, *_rows(queries.normalize_confirmations(spark, src)), key=["event_id"])


def test_rerun_without_new_input_changes_nothing(spark, ledger_landing):
    tiny_dir, chunks = ledger_landing
    landing = _landing(tiny_dir)
    for i, chunk in enumerate(chunks):
        _feed(landing, "ledger_events", chunk, i)
    first = streams.stream_ledger_ingest(spark, landing).count()
    again = streams.stream_ledger_ingest(spark, landing).count()
    assert first == again == sum(len(c) for c in chunks)


def test_trailing_count_stream_on_odd_rows_in_five_deliveries(spark, odd_dir):
    chunks = _deliveries(odd_dir, "ledger_events", "ingested_at", 5)
    got = _run_in_deliveries(spark, odd_dir, chunks, "ledger_events", streams.stream_trailing_trade_count)
    assert_same_rows(got, *_rows(queries.trailing_trade_count(spark, odd_dir)), key=["event_id"])


def test_stream_reads_a_table_stored_as_part_files(spark, tiny_dir):
    landing = _landing(tiny_dir)
    ledger = spark.read.parquet(f"{tiny_dir}/ledger_events.parquet")
    ledger.repartition(3).write.parquet(f"{landing}/ledger_events.parquet")
    got = streams.stream_ledger_ingest(spark, landing)
    assert_same_rows(got, *_rows(queries.normalize_ledger(spark, tiny_dir)))


def test_stream_reads_deliveries_in_nested_folders(spark, tiny_dir, tmp_path):
    for hour in ("2024-05-01/09", "2024-05-01/late/10"):
        os.makedirs(tmp_path / hour)
        shutil.copy(os.path.join(tiny_dir, "case_events.parquet"), tmp_path / hour)
    query = (
        streams.read_stream(spark, str(tmp_path), "case_events").writeStream.format("memory").queryName("nested_deliveries")
        .option("checkpointLocation", str(tmp_path.parent / "nested-state")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    once = spark.read.parquet(os.path.join(tiny_dir, "case_events.parquet")).count()
    assert spark.table("nested_deliveries").count() == 2 * once


def _batches(spark, source_dir, tmp_path, table, name, **options):
    """The rows of each micro-batch of a table that is stored as four part files."""
    spark.read.parquet(f"{source_dir}/{table}.parquet").repartition(4).write.mode("ignore").parquet(f"{tmp_path}/{table}.parquet")
    sizes = []
    rows = streams.read_stream(spark, str(tmp_path), table, **options)
    writer = rows.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    writer.option("checkpointLocation", f"{tmp_path}-{name}").trigger(availableNow=True).start().awaitTermination()
    return sizes


@pytest.mark.parametrize("table", ["ledger_events", "case_events", "confirmation_lines"])
def test_batches_are_bounded_by_bytes_not_by_files(spark, tiny_dir, tmp_path, table):
    total = spark.read.parquet(f"{tiny_dir}/{table}.parquet").count()
    assert _batches(spark, tiny_dir, tmp_path, table, "whole") == [total]
    parts = _batches(spark, tiny_dir, tmp_path, table, "parts", bytes_per_batch=1)
    assert len(parts) == 4 and sum(parts) == total


def test_state_is_written_without_counting_its_rows(spark, tiny_dir, tmp_path):
    """Counting would look every key up once more. The session's own settings stay as they are."""
    setting, seen = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", []
    before = spark.conf.get(setting, None)
    counts = streams.read_stream(spark, tiny_dir, "case_events").groupBy("case_id").count()
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, _: seen.append((batch.sparkSession.conf.get(setting, None), batch.count())))
    streams._run(spark, writer, str(tmp_path / "progress"))
    assert seen and all(value == "false" and rows for value, rows in seen)
    assert spark.conf.get(setting, None) == before
