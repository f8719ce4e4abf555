"""Continuous versions of the intake, cleaning and monitoring jobs (Structured Streaming).

Sources are the raw tables read as file streams. Every query keeps its progress and state in a
checkpoint inside the shared folder, so a stopped query restarts where it left off.

Tables that change by key are kept as changelogs (:mod:`tokendesk.streaming.changelog`); the current
table is the latest version of each key. Per-key state (the best copy of each event, the record of
each case) lives in Spark's state store through streaming aggregations, which run JVM-side. The store
is RocksDB, so state may outgrow the executors' heap.

Each function runs its stream until all available input is processed (``availableNow``) and returns
the resulting table; calling it again after new input arrives processes only the new input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokendesk.functions.parsing import hour_start
from tokendesk.operators import cases, extract, features, planning, quality
from tokendesk.plans.feeds import FeedStore
from tokendesk.sources.schemas import NORMALIZED, TABLE_SCHEMAS
from tokendesk.sources.tables import job_dir, read_table
from tokendesk.streaming.changelog import ChangeLog, Progress, newest

KEY = list(quality.KEY)

# Version of the streaming plans. A checkpoint only resumes the plan that wrote it, so a change to
# a plan's stateful part takes a new version and with it fresh checkpoints and sinks.
PLAN_VERSION = "v7"

# Used by streams whose session names no state store of its own.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting looks every key up before it is written
}


class StreamPaths:
    def __init__(self, spark: SparkSession, tables_dir: str, job: str):
        self.root = job_dir(spark, f"{job}-{PLAN_VERSION}", tables_dir)

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def _places(spark: SparkSession, tables_dir: str, table: str) -> str:
    """A path pattern for the table in the folder and in sub-folders as deep as there are any now."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(tables_dir).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    places, below = [f"{table}.parquet", f"*/{table}.parquet"], "*/*"
    while files.globStatus(path(f"{tables_dir}/{below}")):
        places.append(f"{below}/{table}.parquet")
        below += "/*"
    return f"{tables_dir}/{{{','.join(places)}}}"


# A micro-batch has a fixed cost (state commits, log entries, short jobs), so its size is bounded by data, not by files.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, tables_dir: str, table: str, bytes_per_batch: int | None = None) -> DataFrame:
    """A raw table as a stream: ``<table>.parquet`` in ``tables_dir`` and in its sub-folders at any depth.

    Each may be a single file or a folder of part files. A delivery lands in a sub-folder of its own or
    as new part files. Files form micro-batches in order of arrival, of at most ``bytes_per_batch`` (by default
    ``BATCH_BYTES``) unless a single file is larger.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", bytes_per_batch or BATCH_BYTES)
        .parquet(_places(spark, tables_dir, table))
    )


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process all available input. A query takes the session's settings as they are when it starts."""
    provider = next(iter(STATE_STORE))
    heap_store = "HDFSBackedStateStoreProvider"  # Spark's default
    chosen = {} if heap_store not in spark.conf.get(provider, heap_store) else STATE_STORE
    before = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Changelogs of keyed rows are also split by a hash bucket of the key, so a batch that needs the
# earlier versions of its keys reads only the buckets those keys fall in.
KEY_BUCKETS = 64


def _key_bucket(*cols: str) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(KEY_BUCKETS)).cast("int")


def _earlier_versions(log: ChangeLog, batch: DataFrame, batch_id: int) -> DataFrame:
    """The latest version before ``batch_id`` of every key in ``batch``, reading only its buckets."""
    buckets = [r[0] for r in batch.select("key_bucket").distinct().collect()]
    earlier = log.before(batch_id).where(F.col("key_bucket").isin(buckets))
    return newest(earlier.join(batch.select(*KEY), KEY, "left_semi"), KEY)


# ----------------------------------------------------------------------------- intake


def stream_ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows normalized as they arrive into an append-only Parquet sink (exactly once)."""
    paths = StreamPaths(spark, tables_dir, "stream_ledger_ingest")
    rows = extract.normalize_ledger(read_stream(spark, tables_dir, "ledger_events"))
    _run(spark, rows.writeStream.format("parquet").outputMode("append").option("path", paths.sink), paths.checkpoint)
    return spark.read.schema(NORMALIZED).parquet(paths.sink)


def stream_confirmation_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker feed files taken in as they arrive, in any order and also in parts.

    Each micro-batch goes to the feed store as a delivery of its own, so a replayed batch replaces itself. Ids
    are numbered across all files that have arrived when the transactions are read.
    """
    store = FeedStore(spark, StreamPaths(spark, tables_dir, "stream_confirmation_feeds").store)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # lines and index are written from the same rows
        try:
            store.add(batch, str(batch_id))
        finally:
            batch.unpersist()

    lines = read_stream(spark, tables_dir, "confirmation_lines")
    _run(spark, lines.writeStream.foreachBatch(process), f"{store.root}-progress")
    return store.transactions()


# ----------------------------------------------------------------------------- cleaning


def _best_copy_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming best copy per (source, event_id) of ledger rows, kept in the state store."""
    rows = extract.normalize_ledger(read_stream(spark, tables_dir, "ledger_events"))
    return quality.best_copies(rows)


def _run_clean_stream(spark: SparkSession, tables_dir: str, paths: StreamPaths, after_batch=None) -> tuple[ChangeLog, int]:
    """Keep the best copies current; returns their changelog and the number of batches so far.

    ``after_batch(log, batch, batch_id)`` gets the changelog and what the batch changed in it.
    """
    best = _best_copy_stream(spark, tables_dir).withColumn("key_bucket", _key_bucket(*KEY))
    log = ChangeLog(spark, paths.changes, best.schema, lambda rows: newest(rows, KEY), "key_bucket")
    rejected = quality.quarantined_transactions(best)
    quarantine = ChangeLog(spark, paths.quarantine, rejected.schema, lambda rows: newest(rows, KEY))
    progress = Progress(spark, paths.progress)

    def process(batch: DataFrame, batch_id: int) -> None:
        written = log.add(batch, batch_id)
        quarantine.add(quality.quarantined_transactions(written), batch_id)
        if after_batch is not None:
            after_batch(log, written, batch_id)
        progress.complete(batch_id)

    _run(spark, best.writeStream.outputMode("update").foreachBatch(process), paths.checkpoint)
    return log, progress.batches()


def stream_clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold ledger transactions kept current as rows stream in; later valid copies win."""
    log, batches = _run_clean_stream(spark, tables_dir, StreamPaths(spark, tables_dir, "stream_clean_transactions"))
    return quality.clean_transactions(newest(log.before(batches), KEY))


def _hourly(gold: DataFrame, asset_classes: DataFrame, sign: int) -> DataFrame:
    classified = gold.join(asset_classes.select("symbol", F.col("asset_class").alias("_c")), "symbol", "left")
    return classified.groupBy(
        hour_start(F.col("timestamp")).alias("hour_start"),
        F.coalesce(F.col("_c"), F.lit(planning.UNCLASSIFIED)).alias("asset_class"),
    ).agg(
        (F.sum("notional_usd") if sign > 0 else -F.sum("notional_usd")).alias("gross_volume_usd"),
        (F.count(F.lit(1)) * F.lit(sign)).alias("trade_count"),
    )


HOURLY = "hour_start timestamp_ntz, asset_class string, gross_volume_usd decimal(38,12), trade_count long"


def _summed(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("hour_start", "asset_class").agg(
        F.sum("gross_volume_usd").cast("decimal(38,12)").alias("gross_volume_usd"),
        F.sum("trade_count").cast("long").alias("trade_count"),
        F.max("batch_id").alias("batch_id"),
    )


def intraday_flash_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly gross volume and trade count per asset class, kept current as ledger rows stream in.

    Each micro-batch adds the hourly totals of the keys' new gold versions and subtracts those of
    the versions they replace; the result is the sum of these deltas per (hour, class).
    """
    paths = StreamPaths(spark, tables_dir, "intraday_flash_stream")
    classes = read_table(spark, tables_dir, "asset_classes")
    log = ChangeLog(spark, paths.deltas, HOURLY, _summed)

    def deltas(changes: ChangeLog, batch: DataFrame, batch_id: int) -> None:
        new_gold = quality.clean_transactions(batch)
        old_gold = quality.clean_transactions(_earlier_versions(changes, batch, batch_id))
        log.add(_hourly(new_gold, classes, 1).unionByName(_hourly(old_gold, classes, -1)), batch_id)

    _, batches = _run_clean_stream(spark, tables_dir, paths, deltas)
    return _summed(log.before(batches)).drop("batch_id").where(F.col("trade_count") > 0)


def _party_bucket() -> Column:
    return F.pmod(F.xxhash64(F.col("counterparty")), F.lit(KEY_BUCKETS)).cast("int")


PARTY_ENTRY = "event_id string, counterparty string, timestamp timestamp_ntz, live boolean, party_bucket int"
PARTY_COUNT = "event_id string, counterparty string, timestamp timestamp_ntz, client_trade_count_7d long"


def stream_trailing_trade_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day trade counts per counterparty, recomputed where a micro-batch changes them.

    A new or replaced trade changes the counts of its counterparty's trades up to seven days after
    it. Beside the keyed changelog, each batch writes a *party log* split by a hash bucket of the
    counterparty: the trades' new versions, plus a tombstone at the old counterparty and time of
    every version they replace. A batch then reads only the party buckets and the time span it
    touches, takes the newest entry per trade (a tombstone hides a replaced version), recounts
    those spans and writes the counts to a changelog keyed by event id.
    """
    paths = StreamPaths(spark, tables_dir, "stream_trailing_trade_count")
    window = F.expr(f"INTERVAL {features.COUNT_WINDOW_DAYS} DAYS")
    entry_cols = ["event_id", "counterparty", "timestamp"]
    # An entry replaces earlier ones at its own place only: a batch reads no other places of the trade.
    order = F.struct("batch_id", "live")
    parties = ChangeLog(spark, paths.parties, PARTY_ENTRY, lambda rows: newest(rows, [*entry_cols, "party_bucket"], order), "party_bucket",
                        sort_by=("timestamp",))
    counted = ChangeLog(spark, paths.counts, PARTY_COUNT, lambda rows: newest(rows, ["event_id"]))

    def recount(changes: ChangeLog, batch: DataFrame, batch_id: int) -> None:
        old = quality.clean_transactions(_earlier_versions(changes, batch, batch_id))
        new = quality.clean_transactions(batch)
        entries = new.select(*entry_cols, F.lit(True).alias("live")).unionByName(
            old.select(*entry_cols, F.lit(False).alias("live"))
        ).withColumn("party_bucket", _party_bucket())
        moved = parties.add(entries, batch_id)
        spans = moved.groupBy("counterparty").agg(
            F.min("timestamp").alias("_from"), F.max("timestamp").alias("_to")
        )
        bounds = spans.agg(F.min("_from"), F.max("_to")).first()
        buckets = [r[0] for r in moved.select("party_bucket").distinct().collect()]
        if bounds[0] is None:
            counted.add(spark.createDataFrame([], PARTY_COUNT), batch_id)
            return
        logged = parties.before(batch_id + 1).where(
            F.col("party_bucket").isin(buckets)
            & (F.col("timestamp") > F.lit(str(bounds[0])).cast("timestamp_ntz") - window)
            & (F.col("timestamp") <= F.lit(str(bounds[1])).cast("timestamp_ntz") + window)
        )
        newest = logged.groupBy("event_id").agg(
            F.max_by(F.struct("counterparty", "timestamp", "live"), order).alias("_v")
        )
        current = newest.where("_v.live").select(
            "event_id", F.col("_v.counterparty").alias("counterparty"), F.col("_v.timestamp").alias("timestamp")
        )
        keyed = current.join(spans, current["counterparty"].eqNullSafe(spans["counterparty"]), "inner").drop(
            spans["counterparty"]
        )
        context = keyed.where(
            (F.col("timestamp") > F.col("_from") - window) & (F.col("timestamp") <= F.col("_to") + window)
        )
        counts = features.trailing_trade_count(context, carry=("_from", "_to"))
        affected = counts.where((F.col("timestamp") >= F.col("_from")) & (F.col("timestamp") <= F.col("_to") + window))
        counted.add(affected, batch_id)

    log, batches = _run_clean_stream(spark, tables_dir, paths, recount)
    counts = newest(counted.before(batches), ["event_id"])
    # Whether a trade is still valid needs none of its other columns.
    gold = newest(log.before(batches).select(*KEY, "valid", "batch_id"), KEY).where("valid")
    return counts.join(gold.select("event_id"), "event_id", "left_semi").drop("batch_id")


# ----------------------------------------------------------------------------- cases


def sla_breach_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose review took longer than the limit, kept current as case history streams in."""
    paths = StreamPaths(spark, tables_dir, "sla_breach_monitor")
    log = cases.case_log(read_stream(spark, tables_dir, "case_events"))

    changes = ChangeLog(spark, paths.changes, log.schema, lambda rows: newest(rows, ["case_id"]))
    progress = Progress(spark, paths.progress)

    def process(batch: DataFrame, batch_id: int) -> None:
        changes.add(batch, batch_id)
        progress.complete(batch_id)

    _run(spark, log.writeStream.outputMode("update").foreachBatch(process), paths.checkpoint)
    current = newest(changes.before(progress.batches()), ["case_id"])
    return current.where("sla_breached").select(
        "case_id", "final_state", "opened_at", "last_changed_at", "cycle_time_hours"
    )
