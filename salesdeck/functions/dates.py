"""Scraped date text resolved against an as-of date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-name layouts accepted for "Mar 5, 2021" / "March 5, 2021" (and without the year).
_FULL_DATE = ("MMM d, yyyy", "MMMM d, yyyy")
_MONTH_DAY = ("MMM d yyyy", "MMMM d yyyy")


def _first_date(text: Column, patterns) -> Column:
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])


def resolve_dates(text: str | Column, as_of: _dt.date | str) -> Column:
    """Relative and partial date text to a date, first matching rule wins.

    1. ends in ``s``, ``m`` or ``h`` (``5h``, ``30m``): ``as_of``;
    2. no comma and a numeric last token (``Mar 5``): that month and day in
       ``as_of``'s year;
    3. any other text without a comma (``yesterday``): ``as_of``;
    4. otherwise ``Month d, yyyy`` with a full or three-letter month name.
    Impossible dates and unparseable text give null; null stays null.
    """
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    t = F.col(text) if isinstance(text, str) else text
    today = F.lit(as_of)
    has_comma = F.instr(t, ",") > 0
    last_token = F.element_at(F.split(t, " ", -1), -1)
    with_year = F.concat(t, F.lit(f" {as_of.year}"))
    return (F.when(t.isNull(), F.lit(None).cast("date"))
            .when(t.rlike("[smh]$"), today)
            .when(~has_comma & last_token.rlike("^[0-9]+$"), _first_date(with_year, _MONTH_DAY))
            .when(~has_comma, today)
            .otherwise(_first_date(t, _FULL_DATE)))
