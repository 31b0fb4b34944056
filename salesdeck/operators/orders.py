"""Order history: landed copies, decoded dates, joins and sales totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.calendar import epoch_days


def once_per_row(df: DataFrame, key: str = "row_id", order_col: str = "ingest_ts",
                 keep_order_col: bool = False) -> DataFrame:
    """One row per ``key``: the copy landed first (smallest ``order_col``).

    Each column is taken with ``min_by`` from the earliest copy, so the pick
    is deterministic even when a late copy differs, and columns a job never
    reads are pruned from the scan. The group-by combines copies map-side
    before the shuffle, so a row landed very many times never concentrates
    in one task.
    """
    if order_col not in df.columns:
        return df.dropDuplicates([key])
    cols = [c for c in df.columns if c not in (key, order_col)]
    aggs = [F.min_by(c, order_col).alias(c) for c in cols]
    if keep_order_col:
        aggs.append(F.min(order_col).alias(order_col))
    return df.groupBy(key).agg(*aggs)


def decode_orders(headers: DataFrame) -> DataFrame:
    """Epoch-day ``order_date`` and ``ship_date`` as calendar dates (UTC, no shift)."""
    return headers.withColumns({
        "order_date": epoch_days("order_date"),
        "ship_date": epoch_days("ship_date"),
    })


def totals() -> list[Column]:
    """Sums of quantity, sales and profit under their serving-table names (nulls skipped)."""
    return [
        F.sum("quantity").alias("quantity_total"),
        F.sum("sales").alias("overall_sales"),
        F.sum("profit").alias("overall_profit"),
    ]


def complete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no null and no NaN in any column."""
    return df.dropna(how="any")
