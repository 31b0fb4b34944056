"""The lake: append-only landed data by topic and arrival day.

Increments are captured by id mark. Every landing run tags its rows with a
run id and records ``(run, mark)`` in a marks table only after its append
has committed; readers see only the rows of recorded runs. A run that dies
mid-append is therefore invisible, its rows are captured again by the next
run, and no row is ever seen twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.json import ANY_LENGTH


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def committed_mark(spark: SparkSession, marks_path: str) -> int:
    """The greatest id landed by a committed run, 0 before the first run."""
    if not _exists(spark, marks_path):
        return 0
    row = spark.read.parquet(marks_path).agg(F.max("mark").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def read_landed(spark: SparkSession, path: str, marks_path: str, schema: str) -> DataFrame:
    """Rows of committed runs only (the run tag is dropped); none before the first."""
    if not _exists(spark, marks_path):
        return spark.createDataFrame([], schema)
    runs = spark.read.parquet(marks_path).select("capture_run")
    return spark.read.parquet(path).join(runs, "capture_run", "left_semi").drop("capture_run")


def land_increment(increment: DataFrame, path: str, marks_path: str, key: str = "row_id",
                   partition_by: str = "ingest_date") -> int:
    """Append ``increment`` under ``path`` partitioned by ``partition_by``,
    then record the run's mark (its greatest ``key``). Returns the new mark.

    The mark is observed on the rows as they are written, so it takes no second
    scan of the source or the lake.
    """
    spark = increment.sparkSession
    run = uuid.uuid4().hex
    seen = Observation()
    # Range-partitioning on (day, id) gives each task a contiguous slice: a
    # small day lands as one file, a large day splits across tasks, and no
    # task opens a writer per day.
    (increment.withColumn("capture_run", F.lit(run)).repartitionByRange(partition_by, key)
     .observe(seen, F.max(key).alias("mark"))
     .write.mode("append").partitionBy(partition_by).parquet(path))
    written = seen.get.get("mark")
    if written is None:
        return committed_mark(spark, marks_path)
    (spark.createDataFrame([(run, int(written))], "capture_run string, mark bigint")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(marks_path))
    return int(written)


def land_text(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``line`` text files under ``partition_by`` folders, replacing only
    the partitions present in ``df`` (a re-run lands the same files)."""
    # The line's hash splits a folder that would be too much for one task.
    (df.repartitionByRange(*partition_by, F.xxhash64("line"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).text(path))


def land_records(df: DataFrame, root: str, topic: str, key: str) -> None:
    """Append rows as JSON lines to ``<root>/<topic>/ingest_date=<day>/``.

    Ranges of (day, key) give a small day one file and split a large day."""
    (df.repartitionByRange("ingest_date", key)
     .write.mode("append").partitionBy("ingest_date").json(f"{root.rstrip('/')}/{topic}"))


def read_lake(spark: SparkSession, root: str, topic: str, schema, fmt: str = "json",
              first_day=None, last_day=None) -> DataFrame:
    """Landed records of one topic, ``<root>/<topic>/ingest_date=<day>/``, with
    a declared schema; an optional day range prunes partitions at listing time."""
    options = ANY_LENGTH if fmt == "json" else {}
    df = spark.read.schema(schema).format(fmt).options(**options).load(f"{root.rstrip('/')}/{topic}")
    if first_day is not None:
        df = df.where(F.col("ingest_date") >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col("ingest_date") <= F.lit(last_day))
    return df


def read_change_log(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Landed change-event text lines of one topic as ``topic, ingest_date, line``."""
    lines = spark.read.text(f"{root.rstrip('/')}/topic={topic}")
    return lines.select(F.lit(topic).alias("topic"), "ingest_date", F.col("value").alias("line"))
