"""Relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               partitions: int | None = None) -> None:
    """Empty ``table`` and insert every row of ``df`` once.

    ``truncate`` keeps the table definition and empties it, so a rerun
    leaves the same contents rather than twice the rows. ``partitions``
    bounds the number of concurrent database connections.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties or {}))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower: int = 0, upper: int = 0,
               partitions: int = 1) -> DataFrame:
    """Read a table, split on ``partition_column`` ranges when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
