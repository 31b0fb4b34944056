"""The order feed: a broker topic of JSON order messages, read as a batch
replay or as a stream. Both give ``msg_offset, topic, msg_key, value,
broker_ts``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck import schemas


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"), "topic", F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_ts"))


def read_feed(spark: SparkSession, source: str, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> DataFrame:
    """Bounded replay of the topic: a landed copy (``fmt`` files at ``source``)
    or, with ``fmt="kafka"``, the broker itself (``options`` name the servers
    and topic; offsets default to the whole retention)."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **(options or {})}
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    return spark.read.schema(schemas.ORDER_FEED).format(fmt).options(**(options or {})).load(source)


def read_feed_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Unbounded read of the topic with a declared message schema.

    ``source`` is a folder or glob of landed files; with ``fmt="kafka"`` the
    broker is read and ``options`` name servers and topic.
    """
    if fmt == "kafka":
        return _from_kafka(spark.readStream.format("kafka").options(**(options or {})).load())
    return (spark.readStream.schema(schemas.ORDER_FEED).format(fmt)
            .options(**(options or {})).load(source))


def table_files(root: str, name: str) -> str:
    """A glob matching a landed table stored as ``<name>.parquet`` (one file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def source_id(root: str) -> str:
    """A short stable name for an input folder, used to keep the outputs and
    checkpoints of different sources apart."""
    tail = root.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:8]
    return f"{tail}-{digest}"
