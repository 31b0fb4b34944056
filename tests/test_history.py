"""Laws of the jobs that follow data over time."""

import datetime as dt
import json

from pyspark.sql import functions as F

from salesdeck.operators.decode import decode_reviews
from salesdeck.plans import history, ingest, inputs
from salesdeck.sources import lake
from tests.conftest import tables_dir
from tests.tables import TS, change_line, epoch_day, money, review_doc, write_tables


def test_versions_of_a_review(spark):
    # Made-up reviews: repeated, changed, deleted twice and inserted again events, then a broken line.
    a, b = review_doc("r", "Lamp", "fine"), review_doc("r", "Lamp", "bad")
    lines = [change_line(a), change_line(a), change_line(dict(a, amazon_product_name="x")), change_line(b), change_line(b, "delete"),
             change_line(b, "delete"), change_line(b), '"{"', json.dumps(json.dumps({"fullDocument": a}))]
    events = spark.createDataFrame([(i, TS + dt.timedelta(hours=i), line) for i, line in enumerate(lines)],
                                   "event_no bigint, ingest_ts timestamp_ntz, line string")
    rows = history.review_versions(events).orderBy("version").collect()
    hours = [(r.version, r.review_text, (r.valid_from - TS).seconds // 3600, r.valid_to and (r.valid_to - TS).seconds // 3600) for r in rows]
    assert hours == [(1, "fine", 0, 3), (2, "bad", 3, 4), (3, "bad", 6, None)]


def test_open_versions_are_the_current_reviews(spark):
    root = tables_dir("odd")
    open_ones = history.review_version_history(spark, root).where("valid_to IS NULL").select("doc_id")
    current = ingest.current_reviews(spark, root).select("doc_id")
    assert open_ones.count() == current.count() > 0 and open_ones.exceptAll(current).count() == 0


def test_landed_lines_decode_like_the_log(spark, scratch_dir):
    log = inputs.table(spark, tables_dir("odd"), "doc_log")
    lake.land_text(log.select("topic", F.to_date("ingest_ts").alias("ingest_date"), "line"), scratch_dir, ["topic", "ingest_date"])
    landed = lake.read_change_log(spark, scratch_dir, "reviews")
    # The day alone decides between versions here, so compare reviews that arrived once.
    once = decode_reviews(log).select("doc_id", "review_text")
    again = decode_reviews(landed.withColumnRenamed("ingest_date", "ingest_ts")).select("doc_id", "review_text")
    assert once.count() == again.count() and once.select("doc_id").exceptAll(again.select("doc_id")).count() == 0


def test_reconciliation_misses_what_no_table_can_hold(spark):
    day = epoch_day(dt.date(2023, 1, 1))
    tables = {
        "products": [(1, "Lamp", "P-1", "Furniture", "Lamps", money(5))],
        "locations": [(1, "C", "City", "State", "1", "R")],
        "customers": [(1, "CU-1", "Ann", "Consumer", "e", "p", "u")],
        "order_headers": [(1, "O-1", day, day, "First", "CU-1", TS)],
        "order_lines": [(1, "O-1", 1, 1, money(10), 2, 0.0, money(1), TS), (1, "O-1", 1, 1, money(99), 2, 0.0, money(1), TS + dt.timedelta(days=1)),
                        (2, "O-9", 9, 9, money(7), 3, 0.0, money(1), TS)]}
    rows = {r.table_name: r for r in history.warehouse_reconciliation(spark, write_tables(spark, tables)).collect()}
    assert set(rows) == set(history.RECONCILED)
    assert {r.source_sales for r in rows.values()} == {money(17)} and {r.source_quantity for r in rows.values()} == {5}
    assert (rows["branch_sales"].table_sales, rows["branch_sales"].missing_sales) == (money(10), money(7))
    assert rows["product_performance"].table_sales == 0
    empty = history.warehouse_reconciliation(spark, write_tables(spark, {})).collect()
    assert len(empty) == 6 and all((r.source_sales, r.missing_sales, r.sales_share) == (0, 0, None) for r in empty)
