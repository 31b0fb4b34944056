"""Landed input tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesdeck import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``<root>/<name>.parquet`` with its declared schema.

    Declaring the schema skips footer inference and fails fast when a landed
    file drifts from what the jobs expect; Catalyst still prunes columns and
    pushes filters into the Parquet scan.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
