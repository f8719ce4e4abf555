"""Incremental maintenance of the gold table and the lot detail by key, instead of full rebuilds.

The gold table is stored hash-partitioned into key buckets (``key_bucket``). A merge recomputes only the
buckets that new input touches and replaces exactly those partitions (dynamic partition overwrite), after
staging the new contents under the batch's own name. Re-applying the same batch puts the same rows in place,
so a rerun after a stop changes nothing. The lot detail is kept in a store of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokendesk.operators import extract, quality, tax
from tokendesk.functions.parsing import epoch_micros, zoneless
from tokendesk.plans.lots import LotStore
from tokendesk.sources.tables import Tables, job_dir, read_or_empty

BUCKETS = 64


def key_bucket(*cols: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def _replace_buckets(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", F.col("key_bucket")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("key_bucket").parquet(path))


def _state(spark: SparkSession, staging: str) -> str | None:
    """How far the merge got that was staged here last: ``started``, ``staged`` or ``applied``."""
    row = read_or_empty(spark, f"{staging}/state", "state string").first()
    return row and row["state"]


def _set_state(spark: SparkSession, staging: str, state: str) -> None:
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").parquet(f"{staging}/state")


def _stage(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def median_arrival(df: DataFrame, col: str) -> dt.datetime:
    """A cutoff that splits ``df`` roughly in half by arrival time (one approximate aggregate)."""
    micros = df.agg(F.percentile_approx(epoch_micros(F.col(col)), 0.5, 1000)).first()[0]
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(micros))


# ----------------------------------------------------------------------------- gold upsert


def merge_gold(spark: SparkSession, gold_path: str, new_rows: DataFrame, staging: str) -> None:
    """Merge normalized rows received after the stored gold into it, by (source, event_id).

    A key's best new copy replaces the stored row only when it passes the gate; new keys that pass
    are inserted; a failing new copy never replaces a stored row.

    The merged buckets are staged first. If a merge stops while it replaces buckets of the gold table, the same
    merge again finds them complete in ``staging`` and puts them in place, without reading the damaged table.
    """
    if _state(spark, staging) != "staged":
        _stage_merge(spark, gold_path, new_rows, staging)
        _set_state(spark, staging, "staged")
    _replace_buckets(spark.read.parquet(f"{staging}/merged"), gold_path)
    _set_state(spark, staging, "applied")


def _stage_merge(spark: SparkSession, gold_path: str, new_rows: DataFrame, staging: str) -> None:
    best_new = quality.best_copies(new_rows).where("valid")
    incoming = quality.clean_transactions(best_new).withColumn("key_bucket", key_bucket("source", "event_id"))
    incoming = _stage(spark, incoming, f"{staging}/incoming")
    touched = incoming.select("key_bucket").distinct()
    stored = spark.read.schema(incoming.schema).parquet(gold_path).join(touched, "key_bucket", "left_semi")
    kept = stored.join(incoming.select(*quality.KEY), list(quality.KEY), "left_anti")
    _stage(spark, kept.unionByName(incoming), f"{staging}/merged")


def upsert_gold_transactions(spark: SparkSession, tables_dir: str,
                             cutoff: dt.datetime | None = None) -> DataFrame:
    """Gold built from rows received up to ``cutoff``, then merged with the rows received later.

    Without a cutoff the median arrival time is used. The result equals a full rebuild.
    """
    t = Tables(spark, tables_dir)
    normalized = extract.union_feeds(
        extract.normalize_ledger(t.ledger_events), extract.normalize_confirmations(t.confirmation_lines)
    )
    cutoff = cutoff or median_arrival(normalized, "received_at")
    root = job_dir(spark, "upsert_gold_transactions", tables_dir)
    gold_path = f"{root}/gold"
    early = normalized.where(F.col("received_at") <= zoneless(cutoff))
    base = quality.clean_transactions(quality.best_copies(early))
    base = base.withColumn("key_bucket", key_bucket("source", "event_id"))
    base.write.mode("overwrite") \
        .partitionBy("key_bucket").parquet(gold_path)
    late = normalized.where(F.col("received_at") > zoneless(cutoff))
    staging = f"{root}/staging/{cutoff:%Y%m%dT%H%M%S%f}"
    _set_state(spark, staging, "started")  # the gold table is new: nothing that was staged for it counts
    merge_gold(spark, gold_path, late, staging)
    return spark.read.schema(base.schema).parquet(gold_path).drop("key_bucket")


# ----------------------------------------------------------------------------- lot refresh


def incremental_tax_refresh(spark: SparkSession, tables_dir: str,
                            cutoff: dt.datetime | None = None) -> DataFrame:
    """Lot detail from lines received up to ``cutoff``, refreshed with the lines received later."""
    lines = Tables(spark, tables_dir).confirmation_lines
    cutoff = cutoff or median_arrival(lines, "received_at")
    store = LotStore(spark, job_dir(spark, "incremental_tax_refresh", tables_dir))
    for arrived in (lines.where(F.col("received_at") <= zoneless(cutoff)), lines):
        normalized = extract.normalize_confirmations(arrived)
        store.refresh(tax.client_trades(quality.clean_transactions(quality.best_copies(normalized))))
    return store.lots()
