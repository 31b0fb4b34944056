"""File formats at the edges: headed CSV (any Java charset) and Avro."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesdeck.sources.csv_records import csv_records

# Spark's Avro support ships as a built-in module addressed by its class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Keep every character of text fields as written: no trimming, and an empty
# quoted field stays an empty string while an empty unquoted field is null.
_CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "\"\"",
    "dateFormat": "yyyy-MM-dd",
    "escape": "\"",
}

# What the parser calls an empty field without quotes: a code point that no text uses.
UNQUOTED_EMPTY = "\ufdd0"

_STANDARD_CHARSETS = ("UTF-8", "UTF8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE",
                      "UTF-16LE", "UTF-32")


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    """Non-UTF charsets such as ``windows-1252`` need the session to allow the
    full Java charset list (``spark.sql.legacy.javaCharsets``)."""
    if encoding.upper().replace("_", "-") not in _STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Replace ``path`` with a headed CSV folder of ``df``."""
    _allow_charset(df.sparkSession, encoding)
    writer = df.write.mode("overwrite").options(**_CSV_TEXT_OPTIONS).option("encoding", encoding)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read a headed CSV with a declared schema and a Java charset name.

    Several tasks share a large file, although its quoted fields may hold line
    breaks; only files in UTF-16 or UTF-32 are read whole."""
    _allow_charset(spark, encoding)
    opts = {**_CSV_TEXT_OPTIONS, "nullValue": UNQUOTED_EMPTY, "emptyValue": "", "encoding": encoding, "mode": "FAILFAST", "multiLine": "true"}
    if encoding.upper().startswith(("UTF-16", "UTF-32")):
        return spark.read.schema(schema).options(**opts).csv(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    rows = csv_records(spark, path, encoding).select(
        F.explode_outer(F.array(F.from_csv("text", columns, {**opts, "header": "false"}))).alias("row"))
    return rows.select("row.*")


def write_avro(df: DataFrame, path: str) -> None:
    """Replace ``path`` with Avro files of ``df``."""
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
