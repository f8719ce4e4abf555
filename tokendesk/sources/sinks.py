"""Writers for the stage outputs: staged and silver Parquet, the gold table, reports and metrics.

Every writer replaces its target (``mode("overwrite")``): Spark's file committer only makes the new
files visible once the write job succeeds, so a rerun after a failure leaves one complete copy rather
than a doubled or half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_silver(df: DataFrame, path: str) -> None:
    """Clean rows partitioned by trade month, one set of files per month, replacing earlier output.

    Rebalancing on the partition column first makes each month's rows land in few files, and splits a
    large month over several tasks.
    """
    (
        df.hint("rebalance", F.col("trade_month"))
        .sortWithinPartitions("symbol", "timestamp")
        .write.mode("overwrite")
        .partitionBy("trade_month")
        .parquet(path)
    )


def publish_gold(df: DataFrame, path: str) -> None:
    """The gold transaction table, sorted by symbol within files so row groups skip on symbol."""
    df.sortWithinPartitions("symbol").write.mode("overwrite").parquet(path)


def publish_table(df: DataFrame, table: str, path: str, buckets: int | None = None) -> None:
    """Publish rows as a table that SQL reads by name, with its files at ``path``; replaces what it held.

    Rows are bucketed by event id, in as many buckets as a shuffle has partitions unless told otherwise, so
    joins on the id need not shuffle the table. Rows of one bucket meet first and share few files.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(buckets, "event_id").sortWithinPartitions("event_id")
    dealt.write.mode("overwrite").bucketBy(buckets, "event_id").sortBy("event_id").option("path", path).saveAsTable(table)


def write_report_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """A headed CSV report. The sort is global, so part files concatenate in report order."""
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """A small document such as the run metrics, as one JSON file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
