"""Ingestion jobs: capture order lines into the lake by id mark, land
document snapshots and change events, and file-format round trips."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesdeck import schemas
from salesdeck.functions.json import with_json
from salesdeck.functions.columns import conform
from salesdeck.operators.decode import current_reviews as latest_reviews
from salesdeck.operators.decode import unwrap_json_string
from salesdeck.operators.orders import decode_orders, once_per_row
from salesdeck.plans import inputs
from salesdeck.plans.decoding import REVIEWS
from salesdeck.session import output_dir
from salesdeck.sources import lake
from salesdeck.sources.feed import source_id
from salesdeck.sources.files import read_avro, write_avro

CAPTURED_LINES = ("row_id bigint, order_id string, product_bought bigint, location_bought bigint, "
                  "sales decimal(18,4), quantity int, discount double, profit decimal(18,4), "
                  "ingest_date date")
LINE_COLUMNS = ["order_id", "product_bought", "location_bought", "sales", "quantity", "discount",
                "profit"]


def capture_increment(lines: DataFrame, after: int) -> DataFrame:
    """Order lines with ``row_id`` above ``after``, once per row id (the
    first-landed copy), with the UTC day of that arrival as ``ingest_date``."""
    fresh = lines.where(F.col("row_id") > F.lit(after)).select("row_id", *LINE_COLUMNS, "ingest_ts")
    return (once_per_row(fresh, keep_order_col=True)
            .select("row_id", *LINE_COLUMNS, F.to_date("ingest_ts").alias("ingest_date")))


def capture_order_increment(spark: SparkSession, root: str, after: int = 0) -> DataFrame:
    """Land the order lines beyond the last committed mark, then return the
    landed lines with ``row_id`` above ``after``."""
    base = f"{output_dir(spark, 'lake')}/{source_id(root)}"
    path, marks = f"{base}/order_lines", f"{base}/_marks/order_lines"
    mark = lake.committed_mark(spark, marks)
    increment = capture_increment(inputs.table(spark, root, "order_lines"), mark)
    lake.land_increment(increment, path, marks)
    landed = lake.read_landed(spark, path, marks, CAPTURED_LINES).where(F.col("row_id") > F.lit(after))
    return conform(landed, CAPTURED_LINES)


# Arrival day given to a collection's existing documents when it is first landed.
SNAPSHOT_AS_OF = _dt.date(2022, 1, 1)
_ID = StructType([StructField("_id", StructType([StructField("$oid", StringType())]))])
_RAW_EVENT = StructType([StructField("fullDocument", _ID), StructField("documentKey", _ID)])


def document_landing(doc_log: DataFrame, as_of: _dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Lines to land for each topic: the documents existing before ``as_of``
    (the event with their latest version, arriving on ``as_of``), then every
    change event from ``as_of`` on, on its own arrival day. Lines stay as they
    are; documents deleted before ``as_of`` are left out."""
    start = F.lit(as_of).cast("timestamp_ntz")
    events = with_json(doc_log.select("topic", "ingest_ts", "line"), unwrap_json_string("line"), _RAW_EVENT, "event")
    doc_id = F.coalesce("event.documentKey._id.$oid", "event.fullDocument._id.$oid")
    latest = F.max_by(F.struct("line", F.col("event.fullDocument").isNotNull().alias("exists")),
                      F.struct("ingest_ts", "line"))
    snapshot = (events.where((F.col("ingest_ts") < start) & doc_id.isNotNull())
                .groupBy("topic", doc_id.alias("doc_id")).agg(latest.alias("last")).where("last.exists")
                .select("topic", F.lit(as_of).alias("ingest_date"), "last.line"))
    changes = (events.where(F.col("ingest_ts") >= start)
               .select("topic", F.to_date("ingest_ts").alias("ingest_date"), "line"))
    return snapshot.unionByName(changes)


def land_document_changes(spark: SparkSession, root: str) -> DataFrame:
    """Land review and tweet documents and their change events as text lines
    by topic and arrival day; returns the landed lines."""
    path = f"{output_dir(spark, 'lake')}/{source_id(root)}/documents"
    lake.land_text(document_landing(inputs.table(spark, root, "doc_log")), path,
                   ["topic", "ingest_date"])
    return spark.read.text(path).select("topic", "ingest_date", F.col("value").alias("line"))


def _new_landing(spark: SparkSession, root: str) -> str:
    """A folder of the lake for the records of one run."""
    return f"{output_dir(spark, 'lake')}/{source_id(root)}/runs/{uuid.uuid4().hex}"


def current_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Land the change events of reviews by arrival day, then rebuild the current
    review collection from the landed lines."""
    lake_root = _new_landing(spark, root)
    events = inputs.table(spark, root, "doc_changes").where(F.col("topic") == "reviews")
    lake.land_records(events.select("event_no", "line", F.to_date("ingest_ts").alias("ingest_date")),
                      lake_root, "reviews", "event_no")
    landed = lake.read_lake(spark, lake_root, "reviews", "event_no bigint, line string")
    return conform(latest_reviews(landed), REVIEWS)


OPERATIONAL_TABLES = ("order_lines", "order_headers", "customers", "products", "locations")
SALES_ROWS = ("row_id bigint, order_id string, order_date date, ship_date date, ship_mode string, "
              "customer_id string, customer_name string, segment string, country string, city string, "
              "state string, postal_code string, region string, product_id string, category string, "
              "sub_category string, product_name string, sales decimal(18,4), quantity int, "
              "discount double, profit decimal(18,4)")


def land_operational_table(spark: SparkSession, root: str, name: str, lake_root: str) -> DataFrame:
    """Land a table once per row id, each row by its arrival day (today, where
    the table keeps no arrival time), and read all days back."""
    rows = inputs.table(spark, root, name)
    arrives = "ingest_ts" in rows.columns
    once = once_per_row(rows, keep_order_col=arrives)
    day = F.to_date("ingest_ts") if arrives else F.current_date()
    lake.land_records(once.withColumn("ingest_date", day).drop("ingest_ts"), lake_root, name, "row_id")
    kept = StructType([f for f in schemas.TABLES[name] if f.name != "ingest_ts"])
    return lake.read_lake(spark, lake_root, name, kept)


def _first_of(rows: DataFrame, key: str, *cols: str) -> DataFrame:
    """``cols`` of the row with the smallest ``row_id`` for each ``key``."""
    return rows.groupBy(key).agg(F.min_by(F.struct(*cols), "row_id").alias("r")).select(key, "r.*")


def lake_sales_extract(spark: SparkSession, root: str) -> DataFrame:
    """Land the operational tables, then join what the lake holds into one flat
    row per order line; columns of a missing header, customer, product or branch
    are null."""
    lake_root = _new_landing(spark, root)
    lines, heads, customers, products, locations = (
        land_operational_table(spark, root, name, lake_root) for name in OPERATIONAL_TABLES)
    heads = _first_of(decode_orders(heads).withColumnRenamed("customer", "customer_id"), "order_id",
                      "order_date", "ship_date", "ship_mode", "customer_id")
    people = _first_of(customers, "customer_id", "customer_name", "segment")
    goods = products.select(F.col("row_id").alias("product_bought"), F.col("product_code").alias("product_id"),
                            "category", "sub_category", "product_name")
    branches = locations.select(F.col("row_id").alias("location_bought"), "country", "city", "state",
                                "postal_code", "region")
    flat = (lines.drop("ingest_date").join(heads, "order_id", "left").join(people, "customer_id", "left")
            .join(goods, "product_bought", "left").join(branches, "location_bought", "left"))
    return conform(flat, SALES_ROWS)


def avro_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the order feed as Avro files and read them back."""
    path = f"{output_dir(spark, 'exports')}/{source_id(root)}/order_feed_avro"
    write_avro(inputs.table(spark, root, "order_feed"), path)
    return read_avro(spark, path, schemas.ORDER_FEED)
