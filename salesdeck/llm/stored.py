"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from salesdeck.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    The rows survive lost executors and cut the lineage. The short-lived cache
    only spares the second computation that a plain checkpoint costs.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.DISK_ONLY)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
