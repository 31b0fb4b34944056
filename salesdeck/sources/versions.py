"""Numbered versions of a table's state, which readers switch to at once.

A version is one small JSON file, written aside and renamed into place. A writer
that stops earlier leaves the last version as it was. One writer at a time:
publishing a version that exists already fails.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, folder = file_system(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def current_version(spark: SparkSession, log: str) -> tuple[int, dict]:
    """The newest version and its state; 0 and an empty state before the first."""
    numbers = [name for name in child_names(spark, log) if name.isdigit()]
    if not numbers:
        return 0, {}
    fs, path = file_system(spark, f"{log}/{numbers[-1]}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(numbers[-1]), json.loads(text)


def publish_version(spark: SparkSession, log: str, version: int, state: dict) -> None:
    fs, aside = file_system(spark, f"{log}/_{uuid.uuid4().hex}")
    stream = fs.create(aside, False)
    try:
        stream.write(bytearray(json.dumps(state).encode()))
    finally:
        stream.close()
    _, place = file_system(spark, f"{log}/{version:012d}")
    if fs.exists(place) or not fs.rename(aside, place):
        raise RuntimeError(f"version {version} of {log} was published by another writer")
