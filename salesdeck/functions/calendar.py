"""Calendar columns and dashboard periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPES = ("all", "year", "quarter", "month")


def epoch_days(col: str | Column) -> Column:
    """Epoch day n as the date 1970-01-01 + n days, with no time-zone shift."""
    return F.date_from_unix_date(F.col(col) if isinstance(col, str) else col)


def epoch_millis_date(col: str | Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(86_400_000)).cast("int"))


def with_calendar(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add integer year, quarter, month and day (day of the year) of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofyear(d).cast("int"),
    })


def period_condition(scope: str, as_of: _dt.date | str) -> Column:
    """Rows of the whole calendar year, quarter or month holding ``as_of``.

    ``all`` keeps every row. The frame must carry ``year``, ``quarter`` and
    ``month`` columns (see :func:`with_calendar`).
    """
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    q = (as_of.month - 1) // 3 + 1
    if scope == "all":
        return F.lit(True)
    if scope == "year":
        return F.col("year") == as_of.year
    if scope == "quarter":
        return (F.col("year") == as_of.year) & (F.col("quarter") == q)
    if scope == "month":
        return (F.col("year") == as_of.year) & (F.col("month") == as_of.month)
    raise ValueError(f"unknown scope {scope!r}; expected one of {SCOPES}")


def with_scopes(df: DataFrame, as_of: _dt.date | str, scopes=SCOPES) -> DataFrame:
    """Tag each row with every dashboard scope it falls in (one row per scope).

    A row of the current month belongs to all four scopes; the expansion is a
    narrow ``explode`` so a single pass serves every scope.
    """
    tags = F.array(*[F.when(period_condition(s, as_of), F.lit(s)) for s in scopes])
    return (df.withColumn("scope", F.explode(tags))
              .where(F.col("scope").isNotNull()))
