"""Shaping a result to its published columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns named in ``ddl`` (``"a bigint, b string"``), in that
    order and cast to those types; a column whose type already matches is
    passed through untouched."""
    schema = DataType.fromDDL(ddl)
    assert isinstance(schema, StructType)
    current = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if current.get(field.name) != field.dataType.simpleString():
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)
