"""Data modelling: normalised tables and a star schema from the flat extract,
derived prices, value weights, new branches, repricing and line validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.positions import dense_ids, ordered_positions
from salesdeck.session import checkpoint_dir

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]
LOCATION_COLUMNS = ["country", "city", "state", "postal_code", "region"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment"]
ORDER_COLUMNS = ["order_id", "order_date", "ship_date", "ship_mode", "customer_id"]


def dimension(flat: DataFrame, cols: Sequence[str], key_col: str, order_col: str = "row_id") -> DataFrame:
    """Distinct tuples of ``cols`` (null equals null) with 0-based dense ids in
    first-seen order: tuples ordered by the smallest ``order_col`` holding them."""
    firsts = flat.groupBy(*cols).agg(F.min(order_col).alias("_first"))
    return dense_ids(firsts, "_first", key_col).drop("_first")


def attach_key(fact: DataFrame, dim: DataFrame, cols: Sequence[str], key_col: str) -> DataFrame:
    """Look up ``key_col`` of ``dim`` on the natural key ``cols`` (null-safe)."""
    d = dim.select(*[F.col(c).alias(f"_d_{c}") for c in cols], key_col)
    cond = reduce(lambda a, b: a & b, [fact[c].eqNullSafe(d[f"_d_{c}"]) for c in cols])
    return fact.join(d, cond, "left").drop(*[f"_d_{c}" for c in cols])


def normalize(flat: DataFrame) -> dict[str, DataFrame]:
    """Customers, orders, products, locations and lines with foreign keys.

    The product and location dimensions are checkpointed to the shared
    checkpoint folder once built: the lines, the exported tables and any
    later lookups read them without recomputing the ids.
    """
    checkpoint_dir(flat.sparkSession)
    products = dimension(flat, PRODUCT_COLUMNS, "product_key").checkpoint(eager=True)
    locations = dimension(flat, LOCATION_COLUMNS, "location_key").checkpoint(eager=True)
    keyed = attach_key(attach_key(flat, products, PRODUCT_COLUMNS, "product_key"),
                       locations, LOCATION_COLUMNS, "location_key")
    lines = keyed.select("row_id", "order_id", "product_key", "location_key",
                         "sales", "quantity", "discount", "profit")
    return {
        "customers": flat.select(*CUSTOMER_COLUMNS).distinct(),
        "orders": flat.select(*ORDER_COLUMNS).distinct(),
        "products": products.select("product_key", *PRODUCT_COLUMNS),
        "locations": locations.select("location_key", *LOCATION_COLUMNS),
        "lines": lines,
    }


def star_schema(flat: DataFrame) -> dict[str, DataFrame]:
    """A sales fact keyed by sale id with customer, product and location keys."""
    tables = normalize(flat)
    keyed = attach_key(attach_key(flat, tables["products"], PRODUCT_COLUMNS, "product_key"),
                       tables["locations"], LOCATION_COLUMNS, "location_key")
    fact = keyed.select(F.col("row_id").alias("sale_id"), "order_id", "customer_id", "order_date",
                        "product_key", "location_key", "sales", "quantity", "discount", "profit")
    return {"sales": fact, "customers": tables["customers"], "products": tables["products"],
            "locations": tables["locations"]}


def derive_prices(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Each product's price as the unweighted mean of sales / quantity over its
    usable lines (non-null sales, non-zero non-null quantity)."""
    unit = F.try_divide(F.col("sales"), F.col("quantity"))
    per_product = (lines.where(F.col("sales").isNotNull() & F.col("quantity").isNotNull()
                               & (F.col("quantity") != 0))
                   .groupBy(F.col("product_bought").alias("row_id"))
                   .agg(F.avg(unit).cast("double").alias("derived_price")))
    return (products.select("row_id", "product_name", "product_price")
            .join(per_product, "row_id", "left"))


def value_weights(df: DataFrame, source: str, col: str, slots: int) -> DataFrame:
    """Each non-null value's share of rows times ``slots``, rounded half to even.

    Computed in whole numbers. The column's non-null row count is a single
    aggregate (one number back to the driver), so the per-value rows stay
    distributed however many distinct values the column has.
    """
    values = df.where(F.col(col).isNotNull())
    total = values.agg(F.count("*").alias("n")).first()["n"]
    per_value = values.groupBy(F.col(col).cast("string").alias("value")).agg(F.count("*").alias("rows"))
    # Twice the remainder against the total tells where the half lies.
    product = F.col("rows") * F.lit(slots)
    left = F.try_mod(product, F.lit(total))
    whole = F.try_divide((product - left).cast("decimal(20,0)"), F.lit(total).cast("decimal(20,0)")).cast("bigint")
    up = (2 * left > total) | ((2 * left == total) & (whole % 2 == 1))
    return per_value.select(F.lit(source).alias("source"), "value", "rows",
                            (whole + up.cast("int")).alias("slots"))


ADDRESS_KEY = ["country", "state", "postal_code", "city"]


def register_locations(candidates: DataFrame, locations: DataFrame,
                       unknown_region: str = "Unknown") -> DataFrame:
    """Addresses absent from ``locations`` (on country, state, postal code and
    city; null equals null) as new branch rows.

    Region is the smallest region of branches in the same (non-null) state,
    else ``unknown_region``. Ids continue after the greatest existing id (a
    single scalar), in ascending (country, state, postal_code, city) order
    with nulls first, numbered by :func:`ordered_positions`.
    """
    cand = candidates.select(*ADDRESS_KEY).distinct()
    existing = locations.select(*[F.col(c).alias(f"_e_{c}") for c in ADDRESS_KEY])
    cond = reduce(lambda a, b: a & b, [cand[c].eqNullSafe(existing[f"_e_{c}"]) for c in ADDRESS_KEY])
    new = cand.join(existing, cond, "left_anti")
    regions = (locations.where(F.col("state").isNotNull())
               .groupBy("state").agg(F.min("region").alias("region")))
    new = new.join(regions, "state", "left").withColumn(
        "region", F.coalesce(F.col("region"), F.lit(unknown_region)))
    top = locations.agg(F.max("row_id").alias("m")).first()["m"] or 0
    numbered = ordered_positions(new, ADDRESS_KEY, "_rank")
    return numbered.select((F.lit(top) + F.col("_rank")).cast("bigint").alias("row_id"),
                           "country", "city", "state", "postal_code", "region")


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Expected sales = price x quantity; discount = 1 - min(sales / expected, 1)
    rounded half to even to 2 places; profit = sales - expected."""
    prods = products.select(F.col("row_id").alias("product_bought"), "product_price")
    j = lines.join(prods, "product_bought", "inner")
    expected = F.col("product_price") * F.col("quantity")
    ratio = F.try_divide(F.col("sales"), F.col("_expected"))
    return (j.withColumn("_expected", expected)
            .select("row_id",
                    F.col("_expected").cast("decimal(28,4)").alias("expected_sales"),
                    # least() skips nulls, so a missing ratio must stay null explicitly.
                    F.when(ratio.isNotNull(), F.bround(F.lit(1) - F.least(ratio, F.lit(1)), 2))
                    .cast("double").alias("discount"),
                    (F.col("sales") - F.col("_expected")).cast("decimal(28,4)").alias("profit")))


# Validation rules in the order they are checked; the first failure names the status.
VALIDATION_RULES = ["orphan_order", "unknown_product", "unknown_branch", "missing_measure",
                    "negative_quantity"]


def validate_lines(lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame,
                   branch_ids: DataFrame) -> DataFrame:
    """Each line with ``status``: the first failed rule, else ``ok``.

    ``order_ids``, ``product_ids`` and ``branch_ids`` are one-column frames of
    the known keys (order_id, row_id, row_id).
    """
    o = order_ids.select(F.col("order_id").alias("_o")).distinct().withColumn("_has_order", F.lit(True))
    p = product_ids.select(F.col("row_id").alias("_p")).distinct().withColumn("_has_product", F.lit(True))
    b = branch_ids.select(F.col("row_id").alias("_b")).distinct().withColumn("_has_branch", F.lit(True))
    j = (lines.join(o, lines["order_id"] == o["_o"], "left")
         .join(p, F.col("product_bought") == p["_p"], "left")
         .join(b, F.col("location_bought") == b["_b"], "left"))
    status = (F.when(F.col("_has_order").isNull(), "orphan_order")
              .when(F.col("_has_product").isNull(), "unknown_product")
              .when(F.col("_has_branch").isNull(), "unknown_branch")
              .when(F.col("discount").isNull() | F.isnan("discount") | F.col("profit").isNull(),
                    "missing_measure")
              .when(F.col("quantity") < 1, "negative_quantity")
              .otherwise("ok"))
    return j.withColumn("status", status).drop("_o", "_p", "_b", "_has_order", "_has_product",
                                               "_has_branch")
