"""A lake topic of text lines by arrival day, whose small files can be compacted.

Each landing writes folders of its own, ``run=<id>/ingest_date=<day>``, and the
topic's newest version lists the folders that readers see. Compaction writes a
day's lines to few large files, publishes a version with those in place of the old
ones, and removes these afterwards. A stop at any moment leaves every landed line
readable exactly once: what no version lists does not exist for readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdeck.sources.versions import child_names, current_version, file_system, publish_version

MERGE_BELOW = 128 << 20  # bytes: no day keeps two files that hold less together
LINES = "value string, run string, ingest_date date"
# Tasks move their files themselves: no reader sees them before the version does.
COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class LakeTopic:
    """The topic at ``path``. Writers of one topic must take turns."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = f"{self.path}/_versions"
        self.landed: set[str] = set()  # folders that this object wrote
        self.replaced: list[str] = []

    def _folders(self) -> list[str]:
        return current_version(self.spark, self.log)[1].get("folders", [])

    def _write(self, lines: DataFrame, keep: list[str]) -> None:
        """Write ``lines``, already dealt to tasks, and publish them with the folders of ``keep``."""
        version, _ = current_version(self.spark, self.log)
        run = f"run={uuid.uuid4().hex}"
        (lines.select("ingest_date", "value").write.partitionBy("ingest_date").options(**COMMIT)
         .text(f"{self.path}/{run}"))
        new = [f"{run}/{day}" for day in child_names(self.spark, f"{self.path}/{run}") if day.startswith("ingest_date=")]
        publish_version(self.spark, self.log, version + 1, {"folders": keep + new})
        self.landed.update(new)

    def land(self, lines: DataFrame) -> None:
        """Add ``value`` lines by ``ingest_date``. A small day lands as one file."""
        self._write(lines.repartitionByRange("ingest_date", F.xxhash64("value")), self._folders())

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], LINES)
        return self.spark.read.schema(LINES).option("basePath", self.path).text([f"{self.path}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """All lines: ``ingest_date`` and ``value``."""
        return self._read(self._folders()).select("ingest_date", "value")

    def files(self) -> DataFrame:
        """``ingest_date``, ``path`` and ``length`` of the data files that readers see."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], "ingest_date date, path string, length bigint")
        listed = self.spark.read.format("binaryFile").load([f"{self.path}/{f}" for f in folders])
        day = F.regexp_extract("path", r".*/ingest_date=([^/]+)/", 1).cast("date")
        return listed.select(day.alias("ingest_date"), "path", "length")

    def compact(self) -> int:
        """Rewrite the days that hold two small files; returns their number."""
        by_size = Window.partitionBy("ingest_date").orderBy("length")
        small = F.sum(F.when(F.col("place") <= 2, F.col("length")))
        # One row for each day of the calendar, however much it holds.
        days = {str(r.ingest_date): r.slices for r in self.files().withColumn("place", F.row_number().over(by_size))
                .groupBy("ingest_date").agg(F.count("*").alias("n"), small.alias("two"), F.sum("length").alias("bytes"))
                .where((F.col("n") > 1) & (F.col("two") < MERGE_BELOW))
                .select("ingest_date", F.expr(f"CAST(greatest(1, bytes div {2 * MERGE_BELOW}) AS INT) AS slices")).collect()}
        if not days:
            return 0
        folders = self._folders()
        old = [f for f in folders if f.rpartition("=")[2] in days]
        slices = self.spark.createDataFrame(list(days.items()), "day string, slices int").select(
            F.col("day").cast("date").alias("ingest_date"), "slices")
        # A large day is dealt evenly to as many tasks as it gets files.
        lines = self._read(old).withColumn("row", F.monotonically_increasing_id()).join(F.broadcast(slices), "ingest_date")
        self._write(lines.repartition("ingest_date", F.col("row") % F.col("slices")), [f for f in folders if f not in set(old)])
        self.replaced += old
        return len(days)

    def remove_replaced(self) -> None:
        """Remove the replaced folders that this object wrote itself, once no reader
        is left that opened the topic before the switch."""
        for folder in self.replaced:
            if folder in self.landed:
                fs, path = file_system(self.spark, f"{self.path}/{folder}")
                fs.delete(path, True)
        self.replaced = []
