"""Streaming jobs over the order feed: the keyed serving table of order
lines, raw landing of the topic, and watermarked period totals.

Every job checkpoints its offsets under the session's checkpoint folder and
writes idempotently, so a restart after a lost executor or driver neither
loses nor repeats messages.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesdeck.functions.calendar import with_calendar
from salesdeck.operators.decode import explode_feed
from salesdeck.session import checkpoint_dir
from salesdeck.sources.versions import current_version, file_system, publish_version

SERVING_KEY = ["order_id", "product", "category", "sub_category", "year", "quarter", "month", "day"]
MEASURES = ["sales", "quantity", "profit"]
# Columns stored per micro-batch in the keyed table.
KEYED_COLUMNS = [*SERVING_KEY, *MEASURES, "msg_offset"]


def order_lines_of(messages: DataFrame, products: DataFrame, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """Serving rows of feed messages: one per line whose product id is an
    integer product row id, with product name, category, calendar and the
    message's columns in ``keep``.

    Shared by the stream and by the batch replay, so both give the same rows.
    """
    lines = explode_feed(messages, keep=keep)
    prods = products.select(F.col("row_id").alias("_pid"), F.col("product_name").alias("product"),
                            "category", "sub_category")
    joined = lines.join(prods, F.col("product_id").try_cast("bigint") == F.col("_pid"), "inner")
    return with_calendar(joined).select(*keep, "order_date", *SERVING_KEY, *MEASURES)


def _winner() -> Column:
    """Per key: the line of the greatest offset, then greatest sales, profit, quantity."""
    return F.max_by(F.struct(*MEASURES),
                    F.struct("msg_offset", "sales", "profit", "quantity")).alias("w")


def latest_per_key(lines: DataFrame) -> DataFrame:
    """One row per serving key with the winning line and its offset."""
    return (lines.groupBy(*SERVING_KEY)
            .agg(_winner(), F.max("msg_offset").alias("msg_offset"))
            .select(*SERVING_KEY, "w.*", "msg_offset"))


def _keyed_rows(spark: SparkSession, path: str, lines_schema: StructType | None = None,
                through: int | None = None) -> DataFrame:
    """The rows readers merge: those of the newest compaction and of the
    micro-batches after it, up to ``through``."""
    _, state = current_version(spark, f"{path}/_versions")
    reader = spark.read
    if lines_schema is not None:
        stored = StructType([f for f in lines_schema.fields if f.name in KEYED_COLUMNS]
                            + [StructField("batch_id", LongType())])
        reader = reader.schema(stored)
    rows = reader.parquet(path)
    if through is not None:
        rows = rows.where(F.col("batch_id") <= through)
    if not state:
        return rows.select(*KEYED_COLUMNS)
    later = rows.where(F.col("batch_id") > state["through"]).select(*KEYED_COLUMNS)
    return spark.read.schema(later.schema).parquet(f"{path}/{state['folder']}").unionByName(later)


def read_keyed_table(spark: SparkSession, path: str, lines_schema=None) -> DataFrame:
    """The keyed serving table as readers see it: the compacted rows and those of
    each later micro-batch merged by key, the greatest offset (then measures) winning.

    ``lines_schema`` (the schema of the streamed lines) lets a table that
    no micro-batch has written yet read as empty.
    """
    return latest_per_key(_keyed_rows(spark, path, lines_schema)).select(*SERVING_KEY, "sales", "quantity", "profit")


def compact_keyed_table(spark: SparkSession, path: str, through: int) -> None:
    """Merge all micro-batches up to ``through``, which must be complete, into one
    folder that readers switch to at once. The old folders stay, for readers that
    opened the table before."""
    version, state = current_version(spark, f"{path}/_versions")
    if through <= state.get("through", -1):
        return
    folder = f"_compacted/{uuid.uuid4().hex}"
    latest_per_key(_keyed_rows(spark, path, through=through)).write.parquet(f"{path}/{folder}")
    publish_version(spark, f"{path}/_versions", version + 1, {"folder": folder, "through": through})


def start_keyed_upsert(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = 100):
    """Stream ``lines`` into the keyed table at ``table_path``.

    Each micro-batch is reduced per key and written to its own
    ``batch_id=<n>`` folder, replacing that folder if the batch is replayed
    after a failure, so the write is idempotent; offsets are committed to
    ``checkpoint`` only after the batch is written. After ``compact_every``
    micro-batches their folders are merged into one. Of the merged folders, those
    that this stream has written since it started go at the next compaction.
    """
    spark = lines.sparkSession
    written: list[int] = []
    merged: list[int] = []

    def compact(through: int) -> None:
        compact_keyed_table(spark, table_path, through)
        for batch_id in merged:
            fs, old = file_system(spark, f"{table_path}/batch_id={batch_id}")
            fs.delete(old, True)
        merged[:] = written
        written.clear()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batches before this one are committed, so no replay changes them.
        state = current_version(spark, f"{table_path}/_versions")[1]
        if batch_id - state.get("through", -1) > compact_every:
            compact(batch_id - 1)
        latest_per_key(batch).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        written.append(batch_id)

    writer = (lines.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="30 seconds"))
    return writer.start()


def start_raw_landing(messages: DataFrame, lake_path: str, checkpoint: str, available_now: bool = True):
    """Append every message as a JSON text line ``{msg_offset, value}`` under
    ``ingest_date=<UTC day of broker_ts>``.

    The file sink records committed files in its metadata log, so readers of
    ``lake_path`` see each offset exactly once across restarts.
    """
    rows = messages.select("msg_offset", "value",
                           F.to_date(F.col("broker_ts")).alias("ingest_date"))
    writer = (rows.writeStream.format("json").partitionBy("ingest_date")
              .option("path", lake_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


GRAIN_COLUMNS = {
    "day": ["year", "quarter", "month", "day"],
    "month": ["year", "quarter", "month"],
    "quarter": ["year", "quarter"],
    "year": ["year"],
}


def period_totals(lines: DataFrame, grain: str = "day", delay: str = "30 days") -> DataFrame:
    """Sums of sales, quantity and profit per order, product, category,
    sub-category, the calendar parts down to ``grain`` and event time.

    Event time is midnight (UTC) of the order date; lines older than the
    watermark (``delay`` behind the greatest event time seen) are dropped,
    and a group is emitted once the watermark passes it.
    """
    timed = lines.withColumn("event_time", F.col("order_date").cast("timestamp"))
    return (timed.withWatermark("event_time", delay)
            .groupBy("order_id", "product", "category", "sub_category", *GRAIN_COLUMNS[grain],
                     "event_time")
            .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
                 F.sum("profit").alias("profit")))


def at_grains(daily: DataFrame) -> DataFrame:
    """Daily totals once for each ``grain``, with the calendar parts below it null.

    A group keeps its event time at every grain, so its sums are the same: one
    stream of daily totals serves them all."""
    rows = daily.withColumn("grain", F.explode(F.array(*[F.lit(g) for g in GRAIN_COLUMNS])))
    return rows.withColumns({
        part: F.when(F.col("grain").isin(*[g for g, parts in GRAIN_COLUMNS.items() if part in parts]), F.col(part))
        for part in GRAIN_COLUMNS["day"]})


def start_period_totals(totals: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append emitted period totals as Parquet at ``path``."""
    writer = (totals.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_current_totals(totals: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Write period totals as they stand after each micro-batch, those of open
    periods included, for ``read_current_totals``. A batch that is replayed
    replaces its own ``batch_id=<n>`` folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = totals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_totals(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The latest total of every group. ``schema`` is that of the totals, so a
    table that no micro-batch has written yet reads as empty."""
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)
    group = [c for c in schema.names if c not in MEASURES]
    return rows.groupBy(*group).agg(F.max_by(F.struct(*MEASURES), "batch_id").alias("latest")).select(*group, "latest.*")


def total_drift(streamed: DataFrame, messages: DataFrame, products: DataFrame) -> DataFrame:
    """For each order day, why ``streamed`` period totals differ from the orders sent.

    ``sales`` and ``quantity`` count each message once. Of both, ``repeated_`` is what
    further deliveries of a message add, ``late_`` what the watermark dropped, and
    ``streamed_`` what the totals hold: once + repeated - late. Equal values are
    deliveries of one message. Lines without a day share one row; missing amounts are 0.
    """
    measures = ["sales", "quantity"]
    once = messages.groupBy("value").agg(F.count("*").alias("times"))
    sent = order_lines_of(once, products, keep=["times"]).groupBy("order_date").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures],
        *[F.coalesce(F.sum(F.col(m) * (F.col("times") - 1)), F.lit(0)).alias(f"repeated_{m}") for m in measures])
    held = streamed.groupBy(F.to_date("event_time").alias("day")).agg(*[F.sum(m).alias(f"held_{m}") for m in measures])
    rows = sent.join(held, F.col("order_date").eqNullSafe(F.col("day")), "left")

    def amounts(m: str) -> list[Column]:
        kind = "decimal(38,4)" if m == "sales" else "bigint"
        streamed_m = F.coalesce(F.col(f"held_{m}"), F.lit(0))
        late = F.col(m) + F.col(f"repeated_{m}") - streamed_m
        return [c.cast(kind).alias(name) for c, name in (
            (F.col(m), m), (F.col(f"repeated_{m}"), f"repeated_{m}"), (late, f"late_{m}"), (streamed_m, f"streamed_{m}"))]

    return rows.select("order_date", *amounts("sales"), *amounts("quantity"))


def stream_checkpoint(spark: SparkSession, job: str, sink: str) -> str:
    """Checkpoint folder of one streaming job writing to ``sink``.

    The folder is keyed by the sink's location, so a checkpoint is only ever
    resumed against the output it was written with; a new output starts from
    the beginning of the topic instead of skipping what an old output holds.
    """
    key = hashlib.sha1(sink.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/streams/{job}/{key}"
