"""Zoneless times mean the same in every session time zone, also around a lost or repeated hour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tokendesk.functions.parsing import epoch_micros, hour_start, zoneless
from tokendesk.operators import cases, features, quality, tax
from tokendesk.sources.schemas import CASE_EVENTS, NORMALIZED


@pytest.fixture(params=["UTC", "America/New_York", "America/Santiago"])
def zone(spark, request):
    """New York skips 02:00-03:00 on 2025-03-09, Santiago 00:00-01:00 on 2025-09-07."""
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_micros_hours_and_literals(spark, zone):
    times = [dt.datetime(2025, 3, 9, 2, 30, 59, 999999), dt.datetime(2025, 9, 7, 0, 15), dt.datetime(1969, 12, 31, 23, 59, 59)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    epoch = dt.datetime(1970, 1, 1)
    got = rows.select("t", epoch_micros("t").alias("micros"), hour_start(F.col("t")).alias("hour")).collect()
    for row in got:
        assert row["micros"] == (row["t"] - epoch) // dt.timedelta(microseconds=1)
        assert row["hour"] == row["t"].replace(minute=0, second=0, microsecond=0)
    assert rows.where(F.col("t") == zoneless(times[0])).count() == 1


def test_holding_days(spark, zone):
    bought, sold = dt.datetime(2024, 9, 6, 0, 30), dt.datetime(2025, 9, 7, 0, 30)
    lot = spark.createDataFrame(
        [("CL-1", "X", "b", "s", bought, sold, 1, 2, 3)],
        "client_id string, symbol string, buy_event_id string, sell_event_id string, buy_date timestamp_ntz, "
        "sell_date timestamp_ntz, quantity int, buy_price_usd int, sell_price_usd int",
    )
    row = tax.realized_gains(lot).first()
    assert (row["holding_days"], row["holding_period"]) == (366, "long_term")


def test_latest_copy(spark, zone):
    """The later copy arrives within the hour that New York skips."""
    def copy(quantity, received):
        return ("ledger", "e", "2025-03-01", "X", "BUY", quantity, "1", None, None, None, None, 1.0, received)

    rows = [copy("1", dt.datetime(2025, 3, 9, 2, 40)), copy("2", dt.datetime(2025, 3, 9, 2, 50)), copy("3", dt.datetime(2025, 3, 9, 1, 55))]
    assert quality.dedupe_transactions(spark.createDataFrame(rows, NORMALIZED)).first()["quantity"] == "2"


def test_trailing_count_and_case_hours(spark, zone):
    times = [dt.datetime(2025, 3, 9, 2, 45), dt.datetime(2025, 3, 9, 3, 15)]
    trades = spark.createDataFrame([("b", "P", times[0]), ("a", "P", times[1])], "event_id string, counterparty string, timestamp timestamp_ntz")
    counts = {row["event_id"]: row["client_trade_count_7d"] for row in features.trailing_trade_count(trades).collect()}
    assert counts == {"b": 1, "a": 2}
    start = dt.datetime(2025, 3, 9, 1, 0)
    events = [("c", "e", "DETECTED", start, None, start), ("c", "e", "CLEARED", start + dt.timedelta(hours=4, minutes=30), None, start)]
    assert cases.case_log(spark.createDataFrame(events, CASE_EVENTS)).first()["cycle_time_hours"] == 4.5
