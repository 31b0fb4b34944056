"""Laws the jobs must keep on the landed tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesdeck.operators import profiling
from salesdeck.operators.modeling import LOCATION_COLUMNS, PRODUCT_COLUMNS, normalize
from salesdeck.plans import ingest, inputs, profiling as profiling_jobs, reports, serving
from tests.conftest import tables_dir
from tests.tables import TS, money, write_tables

ROOT = "sf0.01"


def _sums(df, *cols):
    return df.agg(*[F.sum(c) for c in cols]).first()


def test_branch_sales_totals_equal_joined_lines(spark):
    root = tables_dir(ROOT)
    bs = serving.branch_sales_table(spark, root)
    lines = inputs.sold_lines(spark, root, "order_date").join(
        inputs.locations(spark, root).select(F.col("row_id").alias("location_bought")),
        "location_bought", "left_semi")
    assert tuple(_sums(bs, "quantity_total", "overall_sales", "overall_profit")) == \
        tuple(_sums(lines, "quantity", "sales", "profit"))


def test_grain_totals_agree(spark):
    grains = reports.order_history_by_grain(spark, tables_dir(ROOT))
    per_grain = {r.grain: (r.s, r.q, r.p) for r in grains.groupBy("grain").agg(
        F.sum("sales").alias("s"), F.sum("quantity").alias("q"), F.sum("profit").alias("p")).collect()}
    assert len(per_grain) == 4 and len(set(per_grain.values())) == 1


def test_first_and_repeated_rows_partition_the_extract(spark):
    root = tables_dir(ROOT)
    flat = inputs.table(spark, root, "sales_extract")
    first = profiling_jobs.keep_first_rows(spark, root)
    repeated = profiling_jobs.repeated_rows(spark, root).drop("occurrence")
    both = first.unionByName(repeated)
    assert both.count() == flat.count()
    assert both.exceptAll(flat).count() == 0 and flat.exceptAll(both).count() == 0
    assert first.groupBy("order_id", "product_id").count().where("count > 1").count() == 0


def test_positions_do_not_depend_on_bucket_width(spark):
    flat = inputs.table(spark, tables_dir(ROOT), "sales_extract")
    narrow = profiling.repeated_rows(flat, ["order_id", "product_id"], "row_id")
    from salesdeck.operators.positions import position_in_group
    wide = position_in_group(flat, ["order_id", "product_id"], "row_id", "occurrence",
                             bucket_width=7).where("occurrence > 1")
    assert narrow.exceptAll(wide).count() == 0 and wide.exceptAll(narrow).count() == 0


def test_normalized_tables_restore_the_extract(spark):
    flat = inputs.table(spark, tables_dir(ROOT), "sales_extract")
    t = normalize(flat)
    ids = [r.product_key for r in t["products"].collect()]
    assert sorted(ids) == list(range(len(ids)))
    restored = (t["lines"]
                .join(t["products"], "product_key").join(t["locations"], "location_key")
                .select("row_id", *PRODUCT_COLUMNS, *LOCATION_COLUMNS))
    original = flat.select("row_id", *PRODUCT_COLUMNS, *LOCATION_COLUMNS)
    # Null-safe: rows with null address parts must come back too.
    assert restored.count() == original.count()
    assert original.exceptAll(restored).count() == 0


def test_hierarchy_levels_add_up(spark):
    counts = profiling_jobs.location_hierarchy_counts(spark, tables_dir(ROOT))
    n = inputs.table(spark, tables_dir(ROOT), "sales_extract").count()
    per_level = {r.level: r.total for r in counts.groupBy("level").agg(F.sum("rows").alias("total")).collect()}
    assert per_level == {1: n, 2: n, 3: n, 4: n, 5: n}


def test_results_do_not_depend_on_partition_count(spark):
    root = tables_dir(ROOT)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = serving.customer_preference_sales_table(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = serving.customer_preference_sales_table(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_capture_increments_split_at_any_mark(spark):
    lines = [(i, f"O-{i}", 1, 1, money(i), 1, 0.0, None, TS + dt.timedelta(days=i)) for i in range(1, 9)]
    lines.append((3, "O-3", 1, 1, money(3), 1, 0.0, None, TS + dt.timedelta(days=30)))
    df = spark.createDataFrame(lines, "row_id bigint, order_id string, product_bought bigint, "
                                      "location_bought bigint, sales decimal(18,4), quantity int, "
                                      "discount double, profit decimal(18,4), ingest_ts timestamp_ntz")
    whole = ingest.capture_increment(df, 0)
    split = ingest.capture_increment(df, 0).where("row_id <= 5").unionByName(ingest.capture_increment(df, 5))
    assert whole.count() == 8 and whole.exceptAll(split).count() == 0
    assert whole.where("row_id = 3").first().ingest_date == (TS + dt.timedelta(days=3)).date()
    assert ingest.capture_increment(df, 8).count() == 0


def test_capture_job_lands_each_row_once(spark):
    root = write_tables(spark, {"order_lines": [
        (1, "O-1", 1, 1, money(1), 1, 0.0, Decimal("1.0000"), TS),
        (1, "O-1", 1, 1, money(1), 1, 0.0, Decimal("1.0000"), TS + dt.timedelta(days=2)),
        (2, "O-2", 9, 9, money(-1), 3, None, None, TS)]})
    first = ingest.capture_order_increment(spark, root)
    again = ingest.capture_order_increment(spark, root)
    assert first.count() == 2 and again.count() == 2
    assert first.where("row_id = 1").first().ingest_date == TS.date()


def test_document_landing_snapshot_then_changes(spark):
    import json as _json
    from tests.tables import change_line, review_doc
    early, late = dt.datetime(2021, 5, 1), dt.datetime(2022, 3, 2, 8, 0)
    old = review_doc("r1", "Lamp", "fine")
    newer = dict(old, review_text="better")
    log = spark.createDataFrame(
        [("reviews", early, change_line(old)), ("reviews", early + dt.timedelta(days=1), change_line(newer, "replace")),
         ("reviews", late, change_line(review_doc("r2", "Desk", "ok"))),
         ("reviews", late, change_line({"_id": {"$oid": "r1"}}, "delete"))],
        "topic string, ingest_ts timestamp_ntz, line string")
    landed = ingest.document_landing(log, dt.date(2022, 1, 1)).collect()
    snapshot = [r for r in landed if r.ingest_date == dt.date(2022, 1, 1)]
    event = _json.loads(_json.loads(snapshot[0].line))
    assert len(snapshot) == 1 and event["fullDocument"]["review_text"] == "better"
    changes = [r for r in landed if r.ingest_date == late.date()]
    assert len(changes) == 2 and len(landed) == 3


def test_document_landing_job_is_rerunnable(spark):
    root = tables_dir("sf0.001")
    first = ingest.land_document_changes(spark, root).count()
    assert ingest.land_document_changes(spark, root).count() == first > 0


def test_streamed_lines_are_part_of_the_reconciled_table(spark):
    from salesdeck.streaming import jobs as streams
    root = tables_dir(ROOT)
    batch = serving.timely_orders_table(spark, root)
    stream = streams.sales_feed_stream(spark, root).select(*batch.columns)
    assert stream.count() > 0 and stream.exceptAll(batch).count() == 0


def test_ordered_positions_match_a_global_numbering(spark):
    from pyspark.sql import Window
    from salesdeck.operators.positions import dense_ids, ordered_positions
    flat = inputs.table(spark, tables_dir(ROOT), "sales_extract")
    keys = ["country", "state", "postal_code", "city"]
    addresses = flat.select(*keys).distinct().repartition(7)
    ours = ordered_positions(addresses, keys, "pos")
    reference = addresses.withColumn(
        "pos", F.row_number().over(Window.orderBy(*[F.asc_nulls_first(c) for c in keys])).cast("bigint"))
    assert ours.count() == reference.count()
    assert ours.exceptAll(reference).count() == 0
    ids = dense_ids(flat.select("row_id"), "row_id", "id").orderBy("row_id").collect()
    assert [r.id for r in ids] == list(range(len(ids)))
    far_apart = spark.range(500).select((F.col("id") * 9_000_000_000_000_000 - 2**61).alias("key"))
    ids = dense_ids(far_apart, "key", "id", start=7).orderBy("key").collect()
    assert [r.id for r in ids] == list(range(7, 507))
