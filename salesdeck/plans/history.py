"""Jobs that follow data over time: versions of reviews, late sales, returning
customers, and what the warehouse keeps of the landed sales."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck import schemas
from salesdeck.functions.columns import conform
from salesdeck.functions.json import with_json
from salesdeck.operators.decode import unwrap_json_string
from salesdeck.operators.orders import once_per_row
from salesdeck.plans import inputs, marts, serving
from salesdeck.session import output_dir
from salesdeck.sources import lake
from salesdeck.sources.feed import source_id

REVIEW_VERSIONS = ("doc_id string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, product string, "
                   "price double, rating double, availability string, review_count bigint, review_score double, "
                   "review_text string")
REVISIONS = ("order_month date, months_late int, lines bigint, sales decimal(28,4), sales_to_date decimal(28,4), "
             "share_to_date double")
RETENTION = ("cohort_month date, months_since int, cohort_customers bigint, active_customers bigint, retention double, "
             "orders bigint, sales decimal(28,4)")
RECONCILIATION = ("table_name string, source_sales decimal(28,4), source_quantity bigint, table_sales decimal(28,4), "
                  "table_quantity bigint, missing_sales decimal(28,4), sales_share double")
VERSIONED = ["product", "price", "rating", "availability", "review_count", "review_score", "review_text"]


def review_versions(events: DataFrame) -> DataFrame:
    """Every version of each review in ``events`` (``event_no``, ``ingest_ts``, ``line``).

    An event whose document differs from the current version starts a new one; an
    event without a document deletes the review. Lines that do not parse or name
    no document are ignored.
    """
    parsed = with_json(events, unwrap_json_string("line"), schemas.change_event(schemas.REVIEW_DOCUMENT), "e")
    document = F.col("e.fullDocument")
    state = F.when(document.isNotNull(), F.struct(*[document[c].alias(c) for c in VERSIONED]))
    rows = parsed.select(F.col("e.documentKey._id.$oid").alias("doc_id"), "event_no", "ingest_ts", state.alias("state"))
    in_order = "OVER (PARTITION BY doc_id ORDER BY event_no)"
    # An event that repeats the state before it changes nothing, and neither does
    # deleting what does not exist.
    changes = (rows.where("doc_id IS NOT NULL").withColumn("before", F.expr(f"lag(state) {in_order}"))
               .where(~F.col("state").eqNullSafe(F.col("before"))))
    ended = changes.selectExpr("*", f"lead(ingest_ts) {in_order} AS valid_to").where("state IS NOT NULL")
    return ended.selectExpr("doc_id", f"row_number() {in_order} AS version", "ingest_ts AS valid_from", "valid_to", "state.*")


def review_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Land the change events of reviews as text by topic and arrival day, read
    them back and rebuild every version of each review with its time of validity."""
    events = inputs.table(spark, root, "doc_changes").where(F.col("topic") == "reviews")
    record = F.to_json(F.struct("event_no", F.unix_micros(F.col("ingest_ts").cast("timestamp")).alias("micros"), "line"))
    path = f"{output_dir(spark, 'lake')}/{source_id(root)}/runs/{uuid.uuid4().hex}/changes"
    lake.land_text(events.select("topic", F.to_date("ingest_ts").alias("ingest_date"), record.alias("line")),
                   path, ["topic", "ingest_date"])
    landed = with_json(lake.read_change_log(spark, path, "reviews"), "line", "event_no bigint, micros bigint, line string", "r")
    return conform(review_versions(landed.select(
        "r.event_no", F.timestamp_micros("r.micros").cast("timestamp_ntz").alias("ingest_ts"), "r.line")), REVIEW_VERSIONS)


def _month(day: str) -> Column:
    return F.trunc(day, "month")


def _months(later: str, earlier: str) -> Column:
    """Whole calendar months from one first day of a month to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def sales_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each order month by how many months late they could be reported:
    a line counts once it and its order have both landed."""
    lines = once_per_row(inputs.table(spark, root, "order_lines").select("row_id", "order_id", "sales", "ingest_ts"),
                         keep_order_col=True)
    orders = inputs.orders_by_id(spark, root, "order_date", "ingest_ts").withColumnRenamed("ingest_ts", "order_ts")
    landed = lines.join(orders, "order_id").select(
        _month("order_date").alias("order_month"), F.trunc(F.greatest("ingest_ts", "order_ts"), "month").alias("known"), "sales")
    late = (landed.groupBy("order_month", "known").agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
            .withColumn("months_late", _months("known", "order_month")))
    return conform(late.selectExpr(
        "*", "sum(sales) OVER (PARTITION BY order_month ORDER BY months_late) AS sales_to_date",
        "sum(sales) OVER (PARTITION BY order_month) AS whole").withColumn(
        "share_to_date", F.col("sales_to_date").cast("double") / F.nullif(F.col("whole"), F.lit(0)).cast("double")), REVISIONS)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the month of their first order: how many order again in each
    later month, and for how much."""
    lines = once_per_row(inputs.table(spark, root, "order_lines").select("row_id", "order_id", "sales", "ingest_ts"))
    orders = inputs.orders_by_id(spark, root, "customer", "order_date").where("customer IS NOT NULL")
    sold = orders.join(lines.groupBy("order_id").agg(F.sum("sales").alias("sales")), "order_id", "left")
    # A customer has at most one row for each month from here on.
    active = sold.groupBy("customer", _month("order_date").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("sales").alias("sales"))
    cohorts = active.withColumn("cohort_month", F.expr("min(month) OVER (PARTITION BY customer)")).groupBy(
        "cohort_month", "month").agg(F.count("*").alias("active_customers"), F.sum("orders").alias("orders"),
                                     F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    return conform(cohorts.withColumn("months_since", _months("month", "cohort_month")).withColumn(
        "cohort_customers", F.expr("first(active_customers) OVER (PARTITION BY cohort_month ORDER BY month)")).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_customers")), RETENTION)


RECONCILED = {
    "branch_sales": serving.branch_sales_table, "customer_preference_sales": serving.customer_preference_sales_table,
    "product_performance": serving.product_performance_table, "product_info": marts.product_info,
    "product_aggregates": marts.product_aggregates, "order_fact": marts.order_fact,
}


def warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Sales and quantity of all landed order lines against those of each sales
    table, whose joins and rules on complete rows leave lines out."""
    source = inputs.order_lines(spark, root).agg(F.sum("sales").alias("source_sales"), F.sum("quantity").alias("source_quantity"))
    sums = None
    for name, table in RECONCILED.items():
        row = table(spark, root).agg(F.sum("overall_sales").alias("table_sales"), F.sum("quantity_total").alias("table_quantity"))
        row = row.withColumn("table_name", F.lit(name))
        sums = row if sums is None else sums.unionByName(row)
    # One row joins six.
    both = sums.withColumn("one", F.lit(1)).join(F.broadcast(source.withColumn("one", F.lit(1))), "one")
    filled = both.select("table_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in (
        "source_sales", "source_quantity", "table_sales", "table_quantity")])
    return conform(filled.withColumn("missing_sales", F.col("source_sales") - F.col("table_sales")).withColumn(
        "sales_share", F.col("table_sales").cast("double") / F.nullif(F.col("source_sales"), F.lit(0)).cast("double")),
        RECONCILIATION)
