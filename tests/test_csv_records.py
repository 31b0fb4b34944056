"""CSV files cut anywhere give the rows of a reader that takes them whole."""

import random

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from salesdeck.sources.files import read_csv, write_csv

SCHEMA = StructType([StructField("id", IntegerType()), StructField("a", StringType()), StructField("b", StringType())])


def _rows(seed, n):
    draw = random.Random(seed)
    # Made up for the test: fields full of quotes, line breaks and separators.
    text = lambda: draw.choice([None, "", " x ", "plain", '"', '""', "a,b", "\n", 'say "hi"\nand\n\ngo', "é’ ", "x\ny" * 30, ',"\n",'])
    return [(i, text(), text()) for i in range(n)]


@pytest.mark.parametrize("encoding", ["UTF-8", "windows-1252", "UTF-16"])
@pytest.mark.parametrize("block", ["64", "1000", "128m"])
def test_quoted_line_breaks_across_blocks(spark, scratch_dir, encoding, block):
    rows = _rows(len(block), 300)
    path = f"{scratch_dir}/csv"
    write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(2), path, encoding)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        read = read_csv(spark, path, SCHEMA, encoding)
        assert sorted(map(tuple, read.collect())) == sorted(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_carriage_returns_and_a_record_over_many_blocks(spark, scratch_dir):
    long = "line\n" * 500
    with open(f"{scratch_dir}/x.csv", "w", newline="") as out:
        out.write(f'id,a,b\r\n1,"{long}",x\r\n\r\n2,y,"z\r\n"\r\n3,,last')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_csv(spark, f"{scratch_dir}/x.csv", SCHEMA).orderBy("id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert list(map(tuple, rows)) == [(1, long, "x"), (2, "y", "z\r\n"), (3, None, "last")]
