"""Row positions and dense ids at scale.

Rows are numbered by an explicit order without a window over one unbounded
partition: they are cut into ranges, counted per range, and each range is
numbered separately with its cumulative offset added. A hot key or a single
global order therefore never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.session import checkpoint_dir

DEFAULT_BUCKET_WIDTH = 1_000_000


def position_in_group(df: DataFrame, keys: Sequence[str], order_col: str,
                      out_col: str = "position", bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """1-based position of each row among the rows of its ``keys`` group,
    ordered by ``order_col`` (an integer column; ties are not expected)."""
    keys = list(keys)
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    return (bucketed.join(offsets.drop("_n"), [*keys, "_bucket"], "inner")
            .withColumn(out_col, (F.row_number().over(within) + F.col("_offset")).cast("int"))
            .drop("_bucket", "_offset"))


def dense_ids(df: DataFrame, order_col: str, out_col: str = "id", start: int = 0) -> DataFrame:
    """Consecutive ids ``start, start + 1, ...`` in ascending ``order_col``,
    however far apart its values lie."""
    return ordered_positions(df, [order_col], out_col).withColumn(out_col, F.col(out_col) + F.lit(start - 1))


def ordered_positions(df: DataFrame, order_cols: Sequence[str], out_col: str = "position") -> DataFrame:
    """1-based positions of all rows under one total order of ``order_cols``
    (ascending, nulls first), without a single-task window.

    Rows are range-partitioned on the order (equal keys share a partition)
    and checkpointed to the session's checkpoint folder, which fixes the
    partition boundaries; each partition is then counted, the counts are
    turned into offsets (one row per partition), and rows are numbered inside
    their partition plus its offset.
    """
    checkpoint_dir(df.sparkSession)
    cols = [F.asc_nulls_first(c) for c in order_cols]
    ranged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*cols)
    return (ranged.join(offsets, "_part", "inner")
            .withColumn(out_col, (F.row_number().over(within) + F.col("_offset")).cast("bigint"))
            .drop("_part", "_offset"))
