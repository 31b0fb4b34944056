"""Market-basket analysis: products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with how often they do.

    A basket is the set of products of one ``order_id``. Pairs come from joining
    the baskets with themselves on the order, so both sides reuse one shuffle, and
    are counted map-side. ``lift`` compares the shared orders with those that
    chance would give.
    """
    baskets = (lines.where(F.col("order_id").isNotNull() & F.col("product_bought").isNotNull())
               .select("order_id", F.col("product_bought").alias("product")).distinct())
    pairs = (baskets.withColumnRenamed("product", "product_a")
             .join(baskets.withColumnRenamed("product", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    # One row for each product, so the joins below are small against the pairs.
    orders = baskets.groupBy("product").agg(F.count("*").alias("orders"))
    total = baskets.select("order_id").distinct().select(F.count("*")).scalar()
    counted = (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
               .join(orders.toDF("product_b", "orders_b"), "product_b")
               .withColumn("baskets", total))
    together = F.col("orders_together").cast("double")
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("baskets")).alias("support"),
        (together / F.col("orders_a")).alias("confidence_a_b"),
        (together / F.col("orders_b")).alias("confidence_b_a"),
        (together * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
