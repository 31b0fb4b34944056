"""Landing increments, empty ones too, and writing marts in partitions."""

import os

from pyspark.sql import functions as F

from salesdeck.sources import lake
from salesdeck.sources.sinks import write_mart

SCHEMA = "row_id bigint, ingest_date date"


def test_increments_land_once_with_their_mark(spark, tmp_path):
    path, marks = str(tmp_path / "rows"), str(tmp_path / "marks")
    rows = spark.range(1, 101).select(F.col("id").alias("row_id"), F.make_date(F.lit(2023), F.lit(1), F.col("id") % 3 + 1)
                                      .alias("ingest_date"))
    assert lake.land_increment(rows.limit(0), path, marks) == 0
    assert lake.read_landed(spark, path, marks, SCHEMA).collect() == []
    assert lake.land_increment(rows.where("row_id <= 60"), path, marks) == 60
    assert lake.land_increment(rows.where("row_id > 60"), path, marks) == 100
    assert lake.land_increment(spark.createDataFrame([], SCHEMA), path, marks) == 100
    landed = lake.read_landed(spark, path, marks, SCHEMA)
    assert sorted(r.row_id for r in landed.collect()) == list(range(1, 101))


def test_mart_partitions_hold_few_files(spark, tmp_path):
    rows = spark.range(0, 2000, 1, 8).select("id", (F.col("id") % 5).alias("month"))
    written = write_mart(rows, "landing_test", "by_month", partition_by=["month"], location=str(tmp_path / "mart"))
    assert written.count() == 2000
    for month in range(5):
        files = [f for f in os.listdir(tmp_path / "mart" / f"month={month}") if f.endswith(".parquet")]
        assert len(files) == 1
