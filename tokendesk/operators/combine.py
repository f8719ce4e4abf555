"""Combining one-row summaries into a single record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """The columns of several one-row aggregates, in one row.

    Each frame is widened to all columns (nulls elsewhere) and the union is reduced by a global
    aggregate that keeps each column's one non-null value: no join, and no pairing of rows.
    """
    fields = [(f.name, f.dataType) for df in frames for f in df.schema.fields]
    names = [n for n, _ in fields]
    if len(set(names)) != len(names):
        raise ValueError("summaries to combine must have distinct column names")
    widened = None
    for df in frames:
        own = set(df.columns)
        part = df.select(
            *[F.col(n) if n in own else F.lit(None).cast(t).alias(n) for n, t in fields]
        )
        widened = part if widened is None else widened.unionByName(part)
    return widened.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
