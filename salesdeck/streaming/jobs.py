"""Streaming jobs as runnable units: each takes ``(spark, root)``, runs its
stream over everything available in the source (``availableNow``) and
returns the resulting table. Run on a schedule, or with a processing-time
trigger for a continuous deployment; checkpoints make reruns resume."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.json import ANY_LENGTH
from salesdeck.functions.columns import conform
from salesdeck.plans import inputs
from salesdeck.session import ensure_utc, output_dir
from salesdeck.sources.feed import read_feed, read_feed_stream, source_id, table_files
from salesdeck.sources.sinks import serving_path
from salesdeck.streaming import feed as sf

SALES_FEED = ("order_id string, product string, category string, sub_category string, year int, "
              "quarter int, month int, day int, sales decimal(18,4), quantity int, "
              "profit decimal(18,4)")


def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    inputs.table(spark, root, "order_feed")  # session settings, and a clear error if absent
    return read_feed_stream(spark, table_files(root, "order_feed"))


def sales_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream order messages into the keyed serving table and return the table."""
    src = source_id(root)
    table = serving_path(spark, "sales_feed_stream", src)
    lines = sf.order_lines_of(_feed_stream(spark, root), inputs.products(spark, root))
    query = sf.start_keyed_upsert(lines, table, sf.stream_checkpoint(spark, "sales_feed_stream", table))
    query.awaitTermination()
    return conform(sf.read_keyed_table(spark, table, lines.schema), SALES_FEED)


def land_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed message as raw text by arrival day and return the landed rows."""
    src = source_id(root)
    lake = f"{output_dir(spark, 'lake')}/{src}/order_feed"
    query = sf.start_raw_landing(_feed_stream(spark, root), lake,
                                 sf.stream_checkpoint(spark, "land_feed_stream", lake))
    query.awaitTermination()
    landed = spark.read.schema("msg_offset bigint, value string, ingest_date date").options(**ANY_LENGTH).json(lake)
    return conform(landed, "msg_offset bigint, value string, ingest_date date")


def stream_period_totals(spark: SparkSession, root: str, delay: str = "30 days") -> DataFrame:
    """Watermarked streaming sums per order, product and day, month, quarter or
    year: ``grain`` names the variant and calendar parts below it are null.
    Returns the totals so far, also of groups that later data may still change."""
    path = serving_path(spark, "stream_current_totals", source_id(root))
    lines = sf.order_lines_of(_feed_stream(spark, root), inputs.products(spark, root))
    totals = sf.period_totals(lines, "day", delay)
    query = sf.start_current_totals(totals, path, sf.stream_checkpoint(spark, "stream_current_totals", path))
    query.awaitTermination()
    return sf.at_grains(sf.read_current_totals(spark, path, totals.schema)).select(
        "grain", "order_id", "product", "category", "sub_category", *sf.GRAIN_COLUMNS["day"], "event_time",
        "sales", "quantity", "profit")


def feed_total_drift(spark: SparkSession, files: str, products: DataFrame, delay: str = "30 days") -> DataFrame:
    """Stream the feed files in the folder ``files`` into period totals, one file at a
    time in order of arrival, and explain for each order day how the totals differ
    from the orders sent: by late lines that the watermark dropped and by messages
    delivered again. Shows whether ``delay`` is long enough."""
    ensure_utc(spark)
    path = serving_path(spark, "feed_total_drift", source_id(files))
    messages = read_feed_stream(spark, files, options={"maxFilesPerTrigger": "1"})
    totals = sf.period_totals(sf.order_lines_of(messages, products), "day", delay)
    sf.start_current_totals(totals, path, sf.stream_checkpoint(spark, "feed_total_drift", path)).awaitTermination()
    return sf.total_drift(sf.read_current_totals(spark, path, totals.schema), read_feed(spark, files), products)


def merged_orders(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """The reconciled order table as readers see it: the batch table plus the
    stream's rows whose key the batch table lacks (batch wins)."""
    keys = sf.SERVING_KEY
    seen = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [stream[k].eqNullSafe(seen[f"_b_{k}"]) for k in keys])
    only_stream = stream.join(seen, cond, "left_anti")
    return batch.unionByName(only_stream.select(*batch.columns))


def reconciled_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order table the dashboards read: the batch reconciliation of
    history and feed, plus the streamed lines whose key it lacks.

    Runs (or resumes) both producers, then merges on read with the batch
    table winning, so a stream catching up between batch runs is visible at
    once and a batch run corrects it later.
    """
    from salesdeck.plans.serving import timely_orders
    return merged_orders(timely_orders(spark, root), sales_feed_stream(spark, root))
