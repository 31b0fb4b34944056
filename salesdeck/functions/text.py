"""Text expressions: tokens, symbol stripping, tag removal, normalisation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters trimmed from both ends before tokenising: space, tab, CR, LF.
EDGE_SPACE = " \t\r\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Trim spaces, tabs and line breaks, lower-case, split at every single space.

    Double spaces give empty tokens, and punctuation stays inside tokens.
    """
    return F.split(F.lower(F.btrim(_col(text), F.lit(EDGE_SPACE))), " ", -1)


def keep_ascii_words(text: str | Column) -> Column:
    """Delete every character that is not an ASCII letter, digit or white space.

    White space is any Unicode white space (``(?U)\\s``), matching Python's
    ``\\s`` in text patterns.
    """
    return F.regexp_replace(_col(text), r"(?U)[^A-Za-z0-9\s]", "")


def strip_tags(html: str | Column) -> Column:
    """Replace each tag, from ``<`` to the next ``>``, with a single space."""
    return F.regexp_replace(_col(html), r"<[^>]*>", " ")


def squeeze_space(text: str | Column) -> Column:
    """Runs of two or more white-space characters become one space; then trim."""
    squeezed = F.regexp_replace(_col(text), r"(?U)\s{2,}", " ")
    return F.regexp_replace(squeezed, r"(?U)^\s+|\s+$", "")


@pandas_udf(StringType())
def nfkd(text: pd.Series) -> pd.Series:
    """Unicode NFKD normalisation (full-width letters to ASCII, accents split off).

    Spark has no built-in Unicode normaliser; this Arrow-batched helper is the
    only Python evaluated per value, and it is a single vectorised call.
    """
    return text.str.normalize("NFKD")
