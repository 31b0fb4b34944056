"""Pearson correlations of several pairs of columns in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _correlation(a: str, b: str) -> Column:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
    # A measure with one value for all rows correlates with nothing.
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
    return F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.count(x).alias("n"),
                    F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``measure_a``, ``measure_b``, ``n`` (rows where both are known) and
    ``correlation`` of each pair; null if fewer than two values differ."""
    return df.agg(F.array(*[_correlation(a, b) for a, b in pairs]).alias("found")).select(F.inline("found"))
