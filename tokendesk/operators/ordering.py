"""Running totals over a total order of all rows, without a window that runs in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokendesk.operators.lineage import materialize


def preceding_total(df: DataFrame, order: list[str], value: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that sort before, 0 for the first.

    ``order`` must tell the rows apart. They are cut into ranges of that order, which are checkpointed so that
    they stay as they are; a row's total is that of the earlier ranges and of the earlier rows of its own. There
    are as many ranges as a shuffle has partitions unless ``ranges`` says otherwise.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    cut = materialize(dealt.withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")
    )
    own = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = cut.withColumn("_within", F.coalesce(F.sum(value).over(own), F.lit(0)))
    # One row for each range.
    summed = rows.join(F.broadcast(totals), "_range").withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
    return summed.select(*df.columns, name)
