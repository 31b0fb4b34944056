"""Jobs that look ahead: how much of each product to restock, and what to offer
to each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.columns import conform
from salesdeck.operators.demand import demand_history, month_number, predict_demand
from salesdeck.operators.orders import once_per_row
from salesdeck.operators.recommend import recommend
from salesdeck.plans import inputs
from salesdeck.session import checkpoint_dir
from salesdeck.sources.sinks import write_mart

DEMAND_FORECAST = "row_id bigint, month date, actual_quantity bigint, predicted_quantity double"
RECOMMENDATIONS = "customer_id string, rank int, product bigint"


def product_demand_forecast(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Units of each catalogue product in the last ``months`` months, as sold and as
    forecast from the months before, and the forecast of the next month.

    Replaces the training set, ``training_set`` in the warehouse database
    ``product_demand``. Lines without an order or a catalogue product do not count.
    """
    checkpoint_dir(spark)
    products = inputs.products(spark, root).select("row_id")
    lines = once_per_row(inputs.table(spark, root, "order_lines").select(
        "row_id", "order_id", "product_bought", "quantity", "ingest_ts"))
    # One row for each product and month with sales, which later steps read often.
    units = (lines.join(inputs.orders_by_id(spark, root, "order_date"), "order_id")
             .groupBy(F.col("product_bought").alias("row_id"), month_number("order_date").alias("month_number"))
             .agg(F.sum("quantity").alias("quantity"))
             .where("month_number IS NOT NULL").join(products, "row_id", "left_semi").checkpoint())
    history = write_mart(demand_history(units, products, months), "product_demand", "training_set")
    return conform(predict_demand(history, months).withColumnsRenamed(
        {"quantity": "actual_quantity", "predicted": "predicted_quantity"}), DEMAND_FORECAST)


def recommend_products(spark: SparkSession, root: str, as_of: dt.date = dt.date(2023, 1, 1), k: int = 5) -> DataFrame:
    """For each customer with a purchase before ``as_of``, the ``k`` catalogue products
    that suit them best among those they had not bought by then."""
    before = inputs.sold_lines(spark, root, "order_date", "customer").where(
        (F.col("order_date") < F.lit(as_of)) & F.col("customer").isNotNull())
    catalogue = inputs.products(spark, root).select(F.col("row_id").alias("product"), F.col("sub_category").alias("kind"))
    return conform(recommend(before.select("customer", F.col("product_bought").alias("product")), catalogue, k)
                   .withColumnRenamed("customer", "customer_id"), RECOMMENDATIONS)
