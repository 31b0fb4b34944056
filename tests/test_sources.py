"""Readers and writers at the edges."""

import os
import tempfile

from pyspark.sql import functions as F

from salesdeck import schemas
from salesdeck.plans import ingest, inputs
from salesdeck.sources import lake
from salesdeck.sources.feed import read_feed, source_id
from salesdeck.sources.sinks import read_serving, write_serving
from tests.conftest import tables_dir


def test_feed_replay_reads_every_offset(spark):
    root = tables_dir("sf0.001")
    feed = read_feed(spark, f"{root}/order_feed.parquet")
    assert feed.count() == inputs.table(spark, root, "order_feed").count()
    assert feed.columns == [f.name for f in schemas.ORDER_FEED.fields]


def test_serving_table_round_trip(spark):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    written = write_serving(df, "probe", source="tests")
    assert written.collect() == read_serving(spark, "probe", source="tests").collect() == df.collect()


def test_lake_json_and_change_log_readers(spark):
    base = tempfile.mkdtemp(prefix="lake-")
    rows = spark.createDataFrame([(1, "x", "2023-01-01"), (2, "y", "2023-01-02")],
                                 "id bigint, v string, ingest_date string") \
        .withColumn("ingest_date", F.to_date("ingest_date"))
    rows.write.partitionBy("ingest_date").json(os.path.join(base, "orders"))
    got = lake.read_lake(spark, base, "orders", "id bigint, v string, ingest_date date",
                         first_day="2023-01-02")
    assert [r.id for r in got.collect()] == [2]
    docs = os.path.join(base, "documents")
    lake.land_text(ingest.document_landing(inputs.table(spark, tables_dir("sf0.001"), "doc_log")),
                   docs, ["topic", "ingest_date"])
    log = lake.read_change_log(spark, docs, "reviews")
    assert log.count() > 0 and set(log.columns) == {"topic", "ingest_date", "line"}


def test_source_ids_differ_per_folder():
    assert source_id("/a/sf0.01") != source_id("/b/sf0.01")
    assert source_id("/a/sf0.01").startswith("sf0.01-")
