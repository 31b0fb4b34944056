"""Recommendations from what customers bought: bestsellers, weighed by how much a
customer leans towards some kinds of products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.positions import ordered_positions, position_in_group
from salesdeck.operators.ranking import top_k_per_group
from salesdeck.session import checkpoint_dir


def _leaning(interest: DataFrame) -> Column:
    """How far customers differ in the kinds they buy, from 0 (all buy alike) to 1
    (each buys one kind), as a scalar.

    If all bought alike, the chi-square statistic of a customer's purchases by kind
    would be the number of kinds less one. The excess over that, for each purchase
    beyond a customer's first, is the correlation between purchases of one customer.
    """
    total = interest.select(F.sum("n")).scalar()
    kinds = interest.groupBy("kind").agg((F.sum("n") / total).alias("share"))
    sizes = interest.groupBy("customer").agg(F.sum("n").alias("size"))
    per_customer = (interest.join(kinds, "kind").join(sizes, "customer").groupBy("customer", "size")
                    .agg((F.sum(F.col("n") * F.col("n") / F.col("share")) / F.col("size") - F.col("size")).alias("chi")))
    free = kinds.select(F.count("*") - 1).scalar()
    excess = F.sum("chi") / F.nullif(free, F.lit(0)) - F.count("*")
    more = F.nullif(F.sum("size") - F.count("*"), F.lit(0))
    # Rounded, so that the order in which Spark adds up does not show.
    return per_customer.select(F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(
        excess / more, F.lit(0.0)))), 6)).scalar()


def recommend(bought: DataFrame, catalogue: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that suit each customer best among those not yet bought:
    ``customer``, ``rank`` and ``product``.

    ``bought`` has ``customer`` and ``product``, ``catalogue`` each ``product`` once
    with its ``kind``. A product scores its number of buyers, times how much more of its kind
    the customer buys than others do, as far as customers differ at all. Ties go to
    more buyers, then to the smaller product.

    A customer with n purchases finds the best k among the first n + k bestsellers
    and, for each kind with m purchases, its first m + k: within a kind the order is
    that of buyers, and kinds never bought score lowest for their buyers. So the
    work grows with the purchases, not with customers times products.
    """
    checkpoint_dir(bought.sparkSession)
    catalogue = catalogue.select("product", F.coalesce("kind", F.lit("")).alias("kind"))
    bought = bought.select("customer", "product").distinct().join(catalogue, "product").checkpoint()
    buyers = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    placed = ordered_positions(catalogue.join(buyers, "product", "left").fillna(0, ["buyers"]).withColumn(
        "fewer", -F.col("buyers")), ["fewer", "product"], "place").drop("fewer")
    placed = position_in_group(placed, ["kind"], "place", "kind_place").checkpoint()
    interest = bought.groupBy("customer", "kind").agg(F.count("*").alias("n"))
    first = F.explode(F.sequence(F.lit(1), F.col("n") + k))
    found = ["customer", "product", "kind", "buyers"]
    overall = interest.groupBy("customer").agg(F.sum("n").alias("n")).select("customer", first.alias("place"))
    of_kind = interest.select("customer", "kind", first.alias("kind_place"))
    candidates = (overall.join(placed, "place").select(found)
                  .union(of_kind.join(placed, ["kind", "kind_place"]).select(found)).distinct()
                  .join(bought, ["customer", "product"], "left_anti"))
    shares = interest.groupBy("kind").agg((F.sum("n") / interest.select(F.sum("n")).scalar()).alias("share"))
    leaning = _leaning(interest)
    more = F.coalesce(F.col("n") / F.col("share"), F.lit(0.0))
    scored = candidates.join(interest.join(shares, "kind"), ["customer", "kind"], "left").withColumn(
        "score", F.col("buyers") * (1 - leaning + leaning * more))
    return top_k_per_group(scored, ["customer"], [F.desc("score"), F.desc("buyers"), F.asc("product")], k).select(
        "customer", "rank", "product")
