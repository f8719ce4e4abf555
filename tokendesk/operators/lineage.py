"""Cutting lineage with a reliable checkpoint in the session's checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from its checkpoint files.

    The rows are persisted while the checkpoint is written, so the checkpoint job reads them from
    the cache instead of computing them a second time; the cache is released afterwards. Later
    reads, and recomputation after a lost executor, start from the checkpoint files.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
