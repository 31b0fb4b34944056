"""Streaming jobs: restarts, replays and the watermark."""

import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from salesdeck import schemas
from salesdeck.sources.feed import read_feed_stream
from salesdeck.streaming import feed as sf
from salesdeck.streaming.jobs import feed_total_drift
from tests.tables import TS, money


def _message(order_id, date, product_id="1", sales="10.0"):
    return json.dumps({"order_id": order_id, "order_date": date, "ship_date": None,
                       "ship_mode": "First", "customer_id": "C-1", "order_details": [
                           {"order_detail_id": "1", "order_id": order_id, "product_id": product_id,
                            "location_id": "1", "sales": sales, "quantity": "1", "discount": "0",
                            "profit": "1"}]})


def _append_file(spark, folder, rows):
    """One landed file per call, so each becomes its own micro-batch."""
    df = spark.createDataFrame(rows, schemas.ORDER_FEED).coalesce(1)
    tmp = tempfile.mkdtemp(prefix="feed-part-")
    df.write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    time.sleep(0.05)
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"part-{len(os.listdir(folder)):05d}.parquet"))


def _products(spark):
    return spark.createDataFrame([(1, "Lamp", "P-1", "Furniture", "Lamps", money(5))], schemas.PRODUCTS)


def _batch_rule(spark, folder, products):
    lines = sf.order_lines_of(spark.read.schema(schemas.ORDER_FEED).parquet(folder), products)
    return sf.latest_per_key(lines).select(*sf.SERVING_KEY, "sales", "quantity", "profit")


def test_keyed_upsert_survives_restart_and_replay(spark):
    folder, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="serving-")
    table, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    products = _products(spark)
    # Offset 1 is a made-up truncated message for the test.
    _append_file(spark, folder, [(0, "orders", "O1", _message("O1", "2023-01-10"), TS),
                                 (1, "orders", "O2", "{truncated", TS)])
    _append_file(spark, folder, [(2, "orders", "O1", _message("O1", "2023-01-10", sales="12.5"), TS)])

    def run(checkpoint):
        stream = read_feed_stream(spark, folder, options={"maxFilesPerTrigger": "1"})
        sf.start_keyed_upsert(sf.order_lines_of(stream, products), table, checkpoint).awaitTermination()
        return sf.read_keyed_table(spark, table)

    first = run(ckpt)
    assert [r.sales for r in first.collect()] == [money(12.5)]
    _append_file(spark, folder, [(3, "orders", "O3", _message("O3", "2023-02-01"), TS)])
    resumed = run(ckpt)
    expected = _batch_rule(spark, folder, products)
    assert resumed.exceptAll(expected).count() == 0 and expected.exceptAll(resumed).count() == 0
    replayed = run(os.path.join(out, "fresh-ckpt"))
    assert replayed.exceptAll(expected).count() == 0 and replayed.count() == expected.count()


def test_compaction_keeps_the_table(spark):
    folder, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="serving-")
    table, ckpt, products = os.path.join(out, "table"), os.path.join(out, "ckpt"), _products(spark)

    def run(offsets, compact_every):
        for i in offsets:  # made-up orders, each sent three times with other sales
            _append_file(spark, folder, [(i, "orders", "O", _message(f"O{i % 4}", "2023-01-10", sales=str(i)), TS)])
        stream = read_feed_stream(spark, folder, options={"maxFilesPerTrigger": "1"})
        sf.start_keyed_upsert(sf.order_lines_of(stream, products), table, ckpt, compact_every=compact_every).awaitTermination()
        return sorted(map(tuple, sf.read_keyed_table(spark, table).collect()))

    def expected():
        return sorted(map(tuple, _batch_rule(spark, folder, products).collect()))

    assert run(range(5), 100) == expected()
    opened, before = sf.read_keyed_table(spark, table), expected()
    sf.compact_keyed_table(spark, table, 4)
    after = sf.read_keyed_table(spark, table)
    assert sorted(map(tuple, opened.collect())) == sorted(map(tuple, after.collect())) == before
    assert run(range(5, 12), 2) == expected()  # a restart that compacts several times
    folders = [f for f in os.listdir(table) if f.startswith("batch_id=")]
    assert {f"batch_id={i}" for i in range(5)} <= set(folders) and len(folders) < 12
    # A batch that is replayed after it was merged changes nothing.
    sf.latest_per_key(sf.order_lines_of(spark.read.schema(schemas.ORDER_FEED).parquet(folder), products).where(
        "msg_offset = 0")).write.mode("overwrite").parquet(f"{table}/batch_id=0")
    assert sorted(map(tuple, sf.read_keyed_table(spark, table).collect())) == expected()


def test_one_stream_serves_all_grains(spark):
    lines = sf.order_lines_of(spark.createDataFrame(
        [(i, "orders", "O", _message("O1", day, sales="2"), TS) for i, day in enumerate(["2023-01-10", "2023-01-10", "2023-05-02"])],
        schemas.ORDER_FEED), _products(spark))
    found = sf.at_grains(sf.period_totals(lines, "day"))
    for grain, parts in sf.GRAIN_COLUMNS.items():
        columns = ["order_id", "product", *parts, "event_time", "sales", "quantity", "profit"]
        ours, alone = found.where(F.col("grain") == grain), sf.period_totals(lines, grain)
        assert sorted(map(tuple, ours.select(*columns).collect())) == sorted(map(tuple, alone.select(*columns).collect()))
        below = [p for p in sf.GRAIN_COLUMNS["day"] if p not in parts]
        assert all(row[p] is None for row in ours.collect() for p in below)


def test_watermark_emits_and_drops(spark):
    folder, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="totals-")
    for i, day in enumerate(["2023-01-10", "2023-01-20", "2023-01-21", "2020-01-01"]):
        _append_file(spark, folder, [(i, "orders", f"O{i}", _message(f"O{i}", day), TS)])
    stream = read_feed_stream(spark, folder, options={"maxFilesPerTrigger": "1"})
    totals = sf.period_totals(sf.order_lines_of(stream, _products(spark)), "day", "1 minute")
    sf.start_period_totals(totals, os.path.join(out, "t"), os.path.join(out, "c")).awaitTermination()
    emitted = sorted(r.order_id for r in spark.read.parquet(os.path.join(out, "t")).collect())
    assert emitted == ["O0", "O1"]


def test_current_totals_include_open_periods(spark):
    folder, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="totals-")
    sent = [("O0", "2023-01-10", "10"), ("O1", "2023-01-20", "5"), ("O1", "2023-01-20", "7.5"), ("O2", "2020-01-01", "1")]
    for i, (order, day, sales) in enumerate(sent):  # made-up messages; the last one is too late
        _append_file(spark, folder, [(i, "orders", order, _message(order, day, sales=sales), TS)])
    stream = read_feed_stream(spark, folder, options={"maxFilesPerTrigger": "1"})
    totals = sf.period_totals(sf.order_lines_of(stream, _products(spark)), "day", "30 days")
    sf.start_current_totals(totals, os.path.join(out, "t"), os.path.join(out, "c")).awaitTermination()
    found = sf.read_current_totals(spark, os.path.join(out, "t"), totals.schema).collect()
    assert sorted((r.order_id, r.sales) for r in found) == [("O0", money(10)), ("O1", money(12.5))]


def test_raw_landing_is_exactly_once(spark):
    folder, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="lake-")
    odd_value = "café \"quoted\" \\ back\nslash {not json"  # made-up malformed message for the test
    _append_file(spark, folder, [(0, "orders", None, odd_value, TS), (1, "orders", "k", _message("O1", "2023-01-10"), TS)])
    lake, ckpt = os.path.join(out, "lake"), os.path.join(out, "ckpt")
    for _ in range(2):
        sf.start_raw_landing(read_feed_stream(spark, folder), lake, ckpt).awaitTermination()
    landed = spark.read.schema("msg_offset bigint, value string, ingest_date date").json(lake)
    assert landed.count() == 2
    assert landed.where(F.col("msg_offset") == 0).first().value == odd_value


def test_merge_prefers_batch_rows(spark):
    from salesdeck.streaming.jobs import merged_orders
    cols = ("order_id string, product string, category string, sub_category string, year int, "
            "quarter int, month int, day int, profit decimal(18,4), quantity int, sales decimal(18,4)")
    batch = spark.createDataFrame(
        [("O1", "Lamp", None, "Lamps", 2023, 1, 1, 10, money(1), 1, money(10))], cols)
    stream = spark.createDataFrame(
        [("O1", "Lamp", None, "Lamps", 2023, 1, 1, 10, money(9), 9, money(99)),
         ("O2", "Lamp", "Furniture", "Lamps", 2023, 1, 1, 11, money(2), 2, money(20))], cols)
    merged = sorted((r.order_id, r.sales) for r in merged_orders(batch, stream).collect())
    assert merged == [("O1", money(10)), ("O2", money(20))]


def test_drift_of_totals_is_explained(spark):
    folder, products = tempfile.mkdtemp(prefix="feed-"), _products(spark)
    # Made-up messages: one is delivered twice, one comes after the watermark, one has no date, one does not parse.
    sent = [("O0", "2023-01-10", "10"), ("O1", "2023-03-20", "5"), ("O1", "2023-03-20", "5"), ("O2", "2023-03-21", "2"),
            ("O3", "2023-01-10", "1.5"), ("O4", None, "4"), ("O5", "2023-03-01", "7")]
    for i, (order, day, sales) in enumerate(sent):
        _append_file(spark, folder, [(i, "orders", order, _message(order, day, sales=sales), TS)])
    _append_file(spark, folder, [(9, "orders", "O9", "{cut", TS)])
    drift = feed_total_drift(spark, folder, products, "30 days")
    found = {str(r.order_date): [str(r[c].normalize()) if r[c] else "0" for c in
                                 ("sales", "repeated_sales", "late_sales", "streamed_sales")] for r in drift.collect()}
    assert found.pop("None")[:2] == ["4", "0"]
    assert found == {"2023-01-10": ["11.5", "0", "1.5", "1E+1"], "2023-03-20": ["5", "5", "0", "1E+1"],
                     "2023-03-21": ["2", "0", "0", "2"], "2023-03-01": ["7", "0", "0", "7"]}
    again = feed_total_drift(spark, folder, products, "30 days")  # resumes, with nothing new to read
    assert sorted(map(str, again.collect())) == sorted(map(str, drift.collect()))
