"""Modelling jobs: normalised tables and star schema from the extract, derived
prices, sampling weights, new branches, repricing and line validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.columns import conform
from salesdeck.operators import modeling as mdl
from salesdeck.operators.decode import explode_feed
from salesdeck.plans import inputs
from salesdeck.session import output_dir
from salesdeck.sources.feed import source_id
from salesdeck.sources.files import write_csv

LINES = ("row_id bigint, order_id string, product_key bigint, location_key bigint, "
         "sales decimal(18,4), quantity int, discount double, profit decimal(18,4)")
STAR_FACT = ("sale_id bigint, order_id string, customer_id string, order_date date, "
             "product_key bigint, location_key bigint, sales decimal(18,4), quantity int, "
             "discount double, profit decimal(18,4)")


def normalize_extract(spark: SparkSession, root: str) -> DataFrame:
    """Split the extract into five related tables, export each as headed CSV,
    and return the lines table."""
    tables = mdl.normalize(inputs.table(spark, root, "sales_extract"))
    base = f"{output_dir(spark, 'exports')}/{source_id(root)}/normalized"
    for name, df in tables.items():
        write_csv(df, f"{base}/{name}")
    return conform(tables["lines"], LINES)


def star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The extract as a star: the sales fact with customer, product and location keys."""
    return conform(mdl.star_schema(inputs.table(spark, root, "sales_extract"))["sales"], STAR_FACT)


def derive_product_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue product's mean unit price over its order lines."""
    out = mdl.derive_prices(inputs.products(spark, root), inputs.order_lines(spark, root))
    return conform(out, "row_id bigint, product_name string, product_price decimal(18,4), "
                        "derived_price double")


def value_weights(spark: SparkSession, root: str) -> DataFrame:
    """Sampling weights of order quantities (1000 slots) and customer segments (10 slots)."""
    out = (mdl.value_weights(inputs.order_lines(spark, root), "order_lines.quantity", "quantity", 1000)
           .unionByName(mdl.value_weights(inputs.customers(spark, root), "customers.segment",
                                          "segment", 10)))
    return conform(out, "source string, value string, rows bigint, slots bigint")


def register_new_locations(spark: SparkSession, root: str) -> DataFrame:
    """Extract addresses missing from the branch table, as new branch rows."""
    out = mdl.register_locations(inputs.table(spark, root, "sales_extract"),
                                 inputs.locations(spark, root))
    return conform(out, "row_id bigint, country string, city string, state string, "
                        "postal_code string, region string")


def price_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines repriced against the catalogue price."""
    out = mdl.price_lines(inputs.order_lines(spark, root), inputs.products(spark, root))
    return conform(out, "row_id bigint, expected_sales decimal(28,4), discount double, "
                        "profit decimal(28,4)")


def order_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check every landed line and write all in one pass: passing lines under
    ``outcome=clean``, the rest, with the first failed rule, under
    ``outcome=quarantine``."""
    lines = inputs.order_lines(spark, root)
    heads = inputs.orders(spark, root)
    checked = mdl.validate_lines(lines, heads.select("order_id"),
                                 inputs.products(spark, root).select("row_id"),
                                 inputs.locations(spark, root).select("row_id"))
    path = f"{output_dir(spark, 'lake')}/{source_id(root)}/order_lines_checked"
    outcome = F.when(F.col("status") == "ok", "clean").otherwise("quarantine")
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = spark.read.schema(checked.schema).parquet(path)
    return conform(written, "row_id bigint, order_id string, status string")


def audit_feed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Replay the order topic and tell for each order whether the history holds
    the same lines (``equal``), others (``different``) or none (``missing``).
    Messages of equal text are redeliveries and count once."""
    def per_order(lines: DataFrame, side: str) -> DataFrame:
        return lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
            F.count("*").alias(f"{side}_lines"), F.sum("quantity").alias(f"{side}_quantity"),
            F.sum("sales").alias(f"{side}_sales"))

    fed = per_order(explode_feed(inputs.feed(spark, root).select("value").distinct()), "feed")
    joined = fed.join(per_order(inputs.order_lines(spark, root), "history"), "order_id", "left")
    agree = [F.col(f"feed_{c}").eqNullSafe(F.col(f"history_{c}")) for c in ("lines", "quantity", "sales")]
    status = (F.when(F.col("history_lines").isNull(), "missing")
              .when(agree[0] & agree[1] & agree[2], "equal").otherwise("different"))
    out = joined.withColumn("status", status).fillna(0, ["history_lines"])
    return conform(out, "order_id string, feed_lines bigint, feed_quantity bigint, "
                        "feed_sales decimal(28,4), history_lines bigint, history_quantity bigint, "
                        "history_sales decimal(28,4), status string")
