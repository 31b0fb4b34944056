"""Profiling of a flat table: cardinalities, frequencies, duplicates,
dependencies and hierarchy counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.positions import position_in_group


def _as_text_pairs(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (column_name, value) with values as text.

    Text is an exact, injective rendering for the profiled types (strings,
    integers, fixed-scale decimals, ISO dates)."""
    typed = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return typed.unpivot(list(ids), list(cols), "column_name", "value")


def cardinalities(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Row count and distinct non-null values per column.

    One unpivot and two aggregations: (column, value) pairs are combined
    map-side, so the shuffle carries distinct pairs rather than every cell.
    """
    cols = list(cols or df.columns)
    per_value = _as_text_pairs(df, cols).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    counted = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.count("value").alias("distinct_values"))
    # Columns of an empty table have no values to group, but still a row each.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return names.join(counted, "column_name", "left").select("column_name", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "distinct_values")])


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column (values as text, dates ISO)."""
    pairs = _as_text_pairs(df, cols).where(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring on two or more rows, with their number of rows."""
    return (df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def duplicate_conflicts(df: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """For each repeated key and each other column, its distinct non-null values."""
    keys = list(keys)
    dup = duplicate_keys(df, keys).select(*keys)
    rows = df.join(dup, keys, "left_semi")
    cols = [c for c in df.columns if c not in keys and c not in exclude]
    pairs = _as_text_pairs(rows, cols, keys)
    return pairs.groupBy(*keys, "column_name").agg(F.count_distinct("value").alias("distinct_values"))


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The row with the smallest ``order_col`` of each key.

    The per-key minimum is a partially aggregated group-by, and the rows are
    then selected by semi join on that (unique) order value.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return df.join(firsts.select(order_col), order_col, "left_semi")


def repeated_rows(df: DataFrame, keys: Sequence[str], order_col: str,
                  out_col: str = "occurrence") -> DataFrame:
    """Every row after its key's first, with its 1-based position in the key.
    Only rows with a repeated key are numbered."""
    rows = df.join(duplicate_keys(df, keys).select(*keys), list(keys), "left_semi")
    return position_in_group(rows, keys, order_col, out_col).where(F.col(out_col) > 1)


def dependency_violations(df: DataFrame, check: str, key: str, dependent: str,
                          more_than: int = 1) -> DataFrame:
    """Values of ``key`` with more than ``more_than`` distinct non-null ``dependent`` values."""
    return (df.groupBy(key).agg(F.count_distinct(dependent).alias("distinct_values"))
            .where(F.col("distinct_values") > more_than)
            .select(F.lit(check).alias("check"), F.col(key).alias("key_value"), "distinct_values"))


def hierarchy_counts(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Row counts at every prefix of ``levels`` (a rollup without the grand total).

    ``level`` is the number of hierarchy columns grouped; columns below the
    level are null, while nulls in the data form their own groups.
    """
    n = len(levels)
    rolled = df.rollup(*levels).agg(F.count("*").alias("rows"), F.grouping_id().alias("_gid"))
    level = F.lit(n) - F.bit_count("_gid")
    return (rolled.withColumn("level", level.cast("int")).where(F.col("level") >= 1)
            .select("level", *levels, "rows"))
