"""Numbers parsed from scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token_number(text: str | Column, dtype: str = "double", drop_commas: bool = False) -> Column:
    """The first space-separated token as a number (``4.5 out of 5 stars`` -> 4.5)."""
    token = F.split(_col(text), " ", -1).getItem(0)
    if drop_commas:
        token = F.replace(token, F.lit(","), F.lit(""))
    return token.try_cast(dtype)


def scraped_price(text: str | Column, missing: float = -1.0) -> Column:
    """Price text without its currency sign and thousands commas; ``missing``
    when null or empty (``$1,299.00`` -> 1299.0)."""
    t = _col(text)
    value = F.replace(F.substr(t, F.lit(2)), F.lit(","), F.lit("")).try_cast("double")
    return F.when(t.isNull() | (t == ""), F.lit(missing)).otherwise(value)


def social_counter(text: str | Column, unknown: int = -1) -> Column:
    """Counter text to an integer: commas removed; a trailing ``K`` multiplies by
    1,000 and ``M`` by 1,000,000 exactly (decimal arithmetic), truncated toward
    zero; ``None`` gives ``unknown``; anything else that is no number is null."""
    t = F.replace(_col(text), F.lit(","), F.lit(""))
    mantissa = F.substr(t, F.lit(1), F.length(t) - 1).try_cast("decimal(30,6)")
    return (F.when(t == "None", F.lit(unknown).cast("bigint"))
            .when(t.rlike("^[0-9]*[.]?[0-9]+K$"), (mantissa * F.lit(1000)).cast("bigint"))
            .when(t.rlike("^[0-9]*[.]?[0-9]+M$"), (mantissa * F.lit(1000000)).cast("bigint"))
            .otherwise(t.try_cast("decimal(30,6)").cast("bigint")))
