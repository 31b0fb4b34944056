"""Top-k and paging with a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-partition group limit
    before the shuffle, so each map task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def page(df: DataFrame, order: Sequence[Column], page_number: int, size: int,
         position_col: str = "position") -> DataFrame:
    """One page (1-based) of ``df`` sorted by ``order``, with 1-based positions.

    Only the first ``page_number * size`` rows are taken (a distributed
    top-k), and positions are numbered within that bounded set.
    """
    last = page_number * size
    head = df.orderBy(*order).limit(last)
    w = Window.orderBy(*order)
    return (head.withColumn(position_col, F.row_number().over(w).cast("int"))
                .where(F.col(position_col) > last - size))
