"""Serving-layer jobs: daily sales tables that the dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.calendar import with_calendar
from salesdeck.functions.columns import conform
from salesdeck.operators import forecast as fc
from salesdeck.operators.orders import totals
from salesdeck.plans import inputs
from salesdeck.session import checkpoint_dir
from salesdeck.sources.feed import source_id
from salesdeck.sources.sinks import write_serving
from salesdeck.streaming.feed import order_lines_of

CALENDAR = ["year", "quarter", "month", "day"]
_CAL = "year int, quarter int, month int, day int"

# Published columns of each serving table.
BRANCH_SALES = (f"l_row_id bigint, region string, country string, city string, {_CAL}, "
                "quantity_total bigint, overall_sales decimal(28,4), overall_profit decimal(28,4)")
CUSTOMER_PREFERENCE_SALES = (f"category string, sub_category string, {_CAL}, num_customers bigint, "
                             "overall_sales decimal(28,4), quantity_total bigint, "
                             "overall_profit decimal(28,4)")
PRODUCT_PERFORMANCE = (f"row_id bigint, product_name string, category string, sub_category string, "
                       f"{_CAL}, product_price decimal(18,4), overall_sales decimal(28,4), "
                       "quantity_total bigint, overall_profit decimal(28,4), product_rating double, "
                       "sentiment_score double, review_perception double")
TIMELY_ORDERS = (f"order_id string, product string, category string, sub_category string, {_CAL}, "
                 "profit decimal(18,4), quantity int, sales decimal(18,4)")
FUTURE_SALES = (f"{_CAL}, pred_num_customers int, pred_sales int, pred_profit int")
DAILY_METRICS = ("order_date date, num_customers bigint, overall_sales decimal(28,4), "
                 "overall_profit decimal(28,4)")
FILLED_DAILY_METRICS = ("order_date date, day_index int, num_customers bigint, "
                        "overall_sales decimal(28,4), overall_profit decimal(28,4)")
TREND_MODELS = "target string, slope double, intercept double"
FORECAST_BACKTEST = ("target string, train_days bigint, test_days bigint, mean_error double, "
                     "mean_abs_error double, root_mean_sq_error double")


def branch_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily quantity, sales and profit per branch with its address.

    Lines join their headers on order_id and are summed per
    branch id and order date before the branch table joins, so only the
    pre-aggregated rows meet the dimension.
    """
    daily = (inputs.sold_lines(spark, root, "order_date")
             .groupBy("location_bought", "order_date")
             .agg(*totals()))
    branches = inputs.locations(spark, root).select(
        F.col("row_id").alias("location_bought"), "region", "country", "city")
    joined = daily.join(branches, "location_bought", "inner")
    out = (with_calendar(joined)
           .groupBy(F.col("location_bought").alias("l_row_id"), "region", "country", "city",
                    *CALENDAR)
           .agg(F.sum("quantity_total").alias("quantity_total"),
                F.sum("overall_sales").alias("overall_sales"),
                F.sum("overall_profit").alias("overall_profit")))
    return conform(out, BRANCH_SALES)


def branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``branch_sales`` serving table and return it."""
    return write_serving(branch_sales_table(spark, root), "branch_sales",
                         source=source_id(root))


def customer_preference_sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct customers and totals per category and sub-category.

    Two-level aggregation: lines are first summed per (category, sub-category,
    date, customer), which also de-duplicates customers, then the customer
    table filters known customers and a second aggregate counts them. No
    distinct-aggregate expansion and no fact-sized shuffle on the customer key
    (a walk-in account holds a large share of orders).
    """
    lines = inputs.sold_lines(spark, root, "order_date", "customer")
    prods = inputs.products(spark, root).select(
        F.col("row_id").alias("product_bought"), "category", "sub_category")
    per_customer = (lines.join(prods, "product_bought", "inner")
                    .groupBy("category", "sub_category", "order_date", "customer")
                    .agg(*totals()))
    known = inputs.customers(spark, root).select(F.col("customer_id").alias("customer"))
    kept = per_customer.join(known, "customer", "left_semi")
    out = (with_calendar(kept)
           .groupBy("category", "sub_category", *CALENDAR)
           .agg(F.count("customer").alias("num_customers"),
                F.sum("overall_sales").alias("overall_sales"),
                F.sum("quantity_total").alias("quantity_total"),
                F.sum("overall_profit").alias("overall_profit")))
    return conform(out, CUSTOMER_PREFERENCE_SALES)


def customer_preference_sales(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``customer_preference_sales`` serving table and return it."""
    return write_serving(customer_preference_sales_table(spark, root), "customer_preference_sales",
                         source=source_id(root))


def _name_measures(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Per product name: tweet count and mean tweet score; review count, mean
    listing rating and mean review score. Each scored set is read once."""
    tweets = (inputs.scored_tweets(spark, root)
              .groupBy(F.col("product").alias("product_name"))
              .agg(F.count("*").alias("n_tweets"),
                   F.avg("tweet_sentiment_score").alias("sentiment_score")))
    reviews = (inputs.scored_reviews(spark, root)
               .groupBy(F.col("product").alias("product_name"))
               .agg(F.count("*").alias("n_reviews"),
                    F.avg("rating").alias("product_rating"),
                    F.avg("review_sentiment_score").alias("review_perception")))
    return tweets, reviews


def product_performance_table(spark: SparkSession, root: str, fanout: bool = False) -> DataFrame:
    """Daily totals per sold and tweeted product with its all-time reputation.

    Sales are summed per product and day first; tweets and reviews are
    aggregated per product name separately and joined afterwards, so totals
    are true sums. ``fanout=True`` multiplies the totals by tweets x
    max(reviews, 1) per name, the many-to-many join's inflated figures.
    """
    daily = (inputs.sold_lines(spark, root, "order_date")
             .groupBy("product_bought", "order_date").agg(*totals()))
    prods = inputs.products(spark, root).select(
        F.col("row_id"), "product_name", "category", "sub_category", "product_price")
    tweets, reviews = _name_measures(spark, root)
    per_product = (prods.join(tweets, "product_name", "inner")
                   .join(reviews, "product_name", "left"))
    joined = daily.join(per_product, daily["product_bought"] == per_product["row_id"], "inner")
    out = with_calendar(joined)
    if fanout:
        factor = (F.col("n_tweets") * F.greatest(F.coalesce(F.col("n_reviews"), F.lit(0)), F.lit(1)))
        out = out.withColumns({
            "overall_sales": (F.col("overall_sales") * factor).cast("decimal(28,4)"),
            "quantity_total": F.col("quantity_total") * factor,
            "overall_profit": (F.col("overall_profit") * factor).cast("decimal(28,4)"),
        })
    return conform(out, PRODUCT_PERFORMANCE)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``product_performance`` serving table and return it."""
    return write_serving(product_performance_table(spark, root), "product_performance",
                         source=source_id(root))


def product_performance_fanout(spark: SparkSession, root: str) -> DataFrame:
    """The product performance table with the many-to-many inflated totals."""
    return product_performance_table(spark, root, fanout=True)


TIMELY_COLUMNS = ["order_id", "product", "category", "sub_category", *CALENDAR,
                  "profit", "quantity", "sales"]


def timely_orders_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct union of order history and a full replay of the order feed."""
    prods = inputs.products(spark, root)
    history = (inputs.sold_lines(spark, root, "order_date")
               .join(prods.select(F.col("row_id").alias("product_bought"),
                                  F.col("product_name").alias("product"),
                                  "category", "sub_category"), "product_bought", "inner"))
    history = with_calendar(history).select(*TIMELY_COLUMNS)
    feed = order_lines_of(inputs.feed(spark, root), prods).select(*TIMELY_COLUMNS)
    return conform(history.unionByName(feed).distinct(), TIMELY_ORDERS)


def timely_orders(spark: SparkSession, root: str) -> DataFrame:
    """Replace the batch ``timely_orders`` serving table and return it.

    The batch table lives apart from the streaming table (see
    :mod:`salesdeck.streaming.jobs`); :func:`salesdeck.streaming.jobs.merged_orders`
    merges the two by key with the batch rows winning.
    """
    return write_serving(timely_orders_table(spark, root), "timely_orders",
                         source=source_id(root))


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per order date: distinct customers, summed sales and profit.

    Summed per (date, customer) first, filtered to known customers, then
    counted per date, so distinct customers need no expansion.
    """
    per_customer = (inputs.sold_lines(spark, root, "order_date", "customer")
                    .groupBy("order_date", "customer")
                    .agg(F.sum("sales").alias("s"), F.sum("profit").alias("p")))
    known = inputs.customers(spark, root).select(F.col("customer_id").alias("customer"))
    out = (per_customer.join(known, "customer", "left_semi")
           .groupBy("order_date")
           .agg(F.count("customer").alias("num_customers"),
                F.sum("s").alias("overall_sales"), F.sum("p").alias("overall_profit")))
    return conform(out, DAILY_METRICS)


def filled_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily metrics with every day present and missing days as 0.

    The daily series (one row per order day) is read twice, for its date
    range and for the values, so it is checkpointed to the shared checkpoint
    folder first: the order tables are scanned and shuffled once.
    """
    checkpoint_dir(spark)
    daily = daily_metrics(spark, root).checkpoint(eager=True)
    return conform(fc.fill_date_gaps(daily), FILLED_DAILY_METRICS)


def trend_models(spark: SparkSession, root: str) -> DataFrame:
    """Slope and intercept of the customers, sales and profit trends."""
    return conform(fc.trend_models(filled_daily_metrics(spark, root)), TREND_MODELS)


def forecast_backtest(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """How far each trend, fitted without the last ``days`` days, misses them.
    A series of ``days`` days or fewer gives no rows."""
    return conform(fc.backtest(filled_daily_metrics(spark, root), days), FORECAST_BACKTEST)


def future_sales_table(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Daily predictions for the ``days`` days after the last order day."""
    preds = fc.predict_horizon(filled_daily_metrics(spark, root), days)
    out = with_calendar(preds).withColumnsRenamed(
        {"pred_overall_sales": "pred_sales", "pred_overall_profit": "pred_profit"})
    return conform(out, FUTURE_SALES)


def future_sales(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ``future_sales`` serving table and return it."""
    return write_serving(future_sales_table(spark, root), "future_sales",
                         source=source_id(root))
