"""Writers for serving tables, warehouse marts and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesdeck.session import output_dir


def serving_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of a serving table: ``<serving>/<source>/<name>``, the source
    naming the input the table was built from (see
    :func:`salesdeck.sources.feed.source_id`)."""
    base = output_dir(spark, "serving")
    return f"{base}/{source}/{name}" if source else f"{base}/{name}"


def write_serving(df: DataFrame, name: str, path: str | None = None,
                  source: str | None = None) -> DataFrame:
    """Replace a serving table with ``df`` and return the table as written.

    The table is rewritten whole on each run (truncate and reload), as Parquet
    at ``path`` or :func:`serving_path`. Reading the written files back cuts
    the lineage, so later reports over the table do not recompute the job.
    """
    spark = df.sparkSession
    target = path or serving_path(spark, name, source)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def write_mart(df: DataFrame, database: str, table: str,
               partition_by: Sequence[str] = (), sort_within: Sequence[str] = (),
               location: str | None = None) -> DataFrame:
    """Replace a warehouse table in ``database`` (created when absent).

    Dynamic partitioning by ``partition_by``: rows are first gathered by these
    columns, so that not every task writes to every folder, and adaptive
    execution splits the large ones. ``sort_within`` orders rows
    inside each written file (a cheap per-partition sort, no global sort).
    The table is external, at ``location`` or under the ``warehouse`` output
    folder, so a rerun in a fresh session replaces it in place.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    target = location or f"{output_dir(spark, 'warehouse')}/{database}.db/{table}"
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite").format("parquet").option("path", target)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def row_counts(spark: SparkSession, database: str, tables: Sequence[str]) -> DataFrame:
    """One row per written table: database, table_name, row_count.

    The counts are taken now, right after the tables were written, so the
    report describes this run even if the tables are replaced later.
    """
    counts = [(database, t, spark.table(f"{database}.{t}").count()) for t in tables]
    return spark.createDataFrame(counts, "database string, table_name string, row_count bigint")


def read_serving(spark: SparkSession, name: str, path: str | None = None,
                 source: str | None = None) -> DataFrame:
    """A whole serving table as the dashboards read it."""
    return spark.read.parquet(path or serving_path(spark, name, source))
