"""Dashboard reports over the serving tables: order history by grain, top
branches, cities, products and categories per period, and forecast summaries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.calendar import with_scopes
from salesdeck.functions.columns import conform
from salesdeck.operators import forecast as fc
from salesdeck.operators.ranking import page, top_k_per_group
from salesdeck.plans import serving

# The dashboard's reference date for "this year / quarter / month".
AS_OF = _dt.date(2023, 11, 15)
TOP_K = 5
HORIZONS = (30, 90, 365)

# Published columns of each report.
_SUMS = "sales decimal(28,4), quantity bigint, profit decimal(28,4)"
CATEGORY_DAILY_SALES = ("category string, sub_category string, year int, quarter int, month int, "
                        f"day int, {_SUMS}")
ORDER_HISTORY_BY_GRAIN = f"grain string, label string, {_SUMS}"
LATEST_YEAR_KPIS = "year int, profit decimal(28,4), quantity bigint"
_RANKED = "profit decimal(28,4), sales decimal(28,4), quantity bigint"
TOP_BRANCHES = f"scope string, rank int, l_row_id bigint, city string, {_RANKED}"
TOP_CITIES = f"scope string, rank int, city string, {_RANKED}"
BRANCH_SALES_PAGE = ("position int, l_row_id bigint, region string, country string, city string, "
                     "year int, quarter int, month int, day int, quantity_total bigint, "
                     "overall_sales decimal(28,4), overall_profit decimal(28,4)")
TOP_PRODUCTS = "scope string, rank int, product_name string, profit decimal(28,4)"
TOP_CATEGORIES = "scope string, rank int, category string, customers bigint"
FORECAST_BY_MONTH = ("horizon int, year int, month int, pred_num_customers bigint, "
                     "pred_sales bigint, pred_profit bigint")
FORECAST_KPIS = "horizon int, pred_profit bigint, pred_num_customers bigint"


def category_daily_sales_of(timely: DataFrame) -> DataFrame:
    return (timely.groupBy("category", "sub_category", "year", "quarter", "month", "day")
            .agg(F.sum("sales").alias("sales"), F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("profit").alias("profit")))


def category_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity and profit per category, sub-category and day of the
    reconciled order table."""
    return conform(category_daily_sales_of(serving.timely_orders_table(spark, root)),
                   CATEGORY_DAILY_SALES)


def order_history_by_grain_of(daily: DataFrame) -> DataFrame:
    """Totals per year, quarter, month and day label in one pass: each daily
    row is tagged with its four labels and summed per (grain, label)."""
    y = F.col("year").cast("string")
    labels = F.array(
        F.struct(F.lit("year").alias("grain"), y.alias("label")),
        F.struct(F.lit("quarter").alias("grain"),
                 F.concat(y, F.lit("-Q"), F.col("quarter").cast("string")).alias("label")),
        F.struct(F.lit("month").alias("grain"),
                 F.concat(y, F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")).alias("label")),
        F.struct(F.lit("day").alias("grain"),
                 F.concat(y, F.lit("-"), F.col("day").cast("string")).alias("label")),
    )
    pre = (daily.groupBy("year", "quarter", "month", "day")
           .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
                F.sum("profit").alias("profit")))
    return (pre.select(F.explode(labels).alias("g"), "sales", "quantity", "profit")
            .groupBy("g.grain", "g.label")
            .agg(F.sum("sales").cast("decimal(28,4)").alias("sales"),
                 F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("profit").cast("decimal(28,4)").alias("profit")))


def order_history_by_grain(spark: SparkSession, root: str) -> DataFrame:
    """Order history totals at year, quarter, month and day grain with labels."""
    return conform(order_history_by_grain_of(category_daily_sales(spark, root)),
                   ORDER_HISTORY_BY_GRAIN)


def latest_year_kpis_of(daily: DataFrame) -> DataFrame:
    per_year = daily.groupBy("year").agg(F.sum("profit").alias("profit"),
                                         F.sum("quantity").alias("quantity"))
    latest = per_year.agg(F.max_by(F.struct("year", "profit", "quantity"), "year").alias("r"))
    return latest.select(F.col("r.year").alias("year"),
                         F.col("r.profit").cast("decimal(28,4)").alias("profit"),
                         F.col("r.quantity").cast("bigint").alias("quantity"))


def latest_year_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Profit and quantity of the latest year in the reconciled order table."""
    return conform(latest_year_kpis_of(category_daily_sales(spark, root)), LATEST_YEAR_KPIS)


def top_branches_of(branch_sales: DataFrame, as_of=AS_OF, k: int = TOP_K) -> DataFrame:
    scoped = with_scopes(branch_sales, as_of)
    per_branch = (scoped.groupBy("scope", "l_row_id", "city")
                  .agg(F.sum("overall_profit").alias("profit"),
                       F.sum("overall_sales").alias("sales"),
                       F.sum("quantity_total").alias("quantity")))
    top = top_k_per_group(per_branch, ["scope"],
                          [F.desc_nulls_last("profit"), F.asc("l_row_id"), F.asc("city")], k)
    return top.select("scope", "rank", "l_row_id", "city", "profit", "sales", "quantity")


def top_branches(spark: SparkSession, root: str) -> DataFrame:
    """Top five branches by profit for each dashboard period."""
    return conform(top_branches_of(serving.branch_sales_table(spark, root)), TOP_BRANCHES)


def top_cities_of(branch_sales: DataFrame, as_of=AS_OF, k: int = TOP_K) -> DataFrame:
    scoped = with_scopes(branch_sales, as_of)
    per_city = (scoped.groupBy("scope", "city")
                .agg(F.sum("overall_profit").alias("profit"),
                     F.sum("overall_sales").alias("sales"),
                     F.sum("quantity_total").alias("quantity")))
    top = top_k_per_group(per_city, ["scope"],
                          [F.desc_nulls_last("profit"), F.asc_nulls_first("city")], k)
    return top.select("scope", "rank", "city", "profit", "sales", "quantity")


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    """Top five city names by profit for each dashboard period."""
    return conform(top_cities_of(serving.branch_sales_table(spark, root)), TOP_CITIES)


BRANCH_SALES_COLUMNS = ["l_row_id", "region", "country", "city", "year", "quarter", "month", "day",
                        "quantity_total", "overall_sales", "overall_profit"]


def branch_sales_page_of(branch_sales: DataFrame, sort_col: str = "overall_profit",
                         descending: bool = True, page_number: int = 3, size: int = 10) -> DataFrame:
    first = F.desc_nulls_last(sort_col) if descending else F.asc_nulls_last(sort_col)
    order = [first, F.asc("l_row_id"), F.asc("year"), F.asc("day")]
    return page(branch_sales, order, page_number, size).select("position", *BRANCH_SALES_COLUMNS)


def branch_sales_page(spark: SparkSession, root: str) -> DataFrame:
    """Page 3 (ten rows) of branch sales sorted by profit, descending."""
    return conform(branch_sales_page_of(serving.branch_sales_table(spark, root)),
                   BRANCH_SALES_PAGE)


def top_products_of(performance: DataFrame, as_of=AS_OF, k: int = TOP_K) -> DataFrame:
    scoped = with_scopes(performance, as_of)
    per_name = scoped.groupBy("scope", "product_name").agg(F.sum("overall_profit").alias("profit"))
    top = top_k_per_group(per_name, ["scope"],
                          [F.desc_nulls_last("profit"), F.asc_nulls_first("product_name")], k)
    return top.select("scope", "rank", "product_name", "profit")


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Top five product names by profit for each dashboard period."""
    return conform(top_products_of(serving.product_performance_table(spark, root)), TOP_PRODUCTS)


def top_categories_of(preference: DataFrame, as_of=AS_OF, k: int = TOP_K) -> DataFrame:
    scoped = with_scopes(preference, as_of)
    per_cat = scoped.groupBy("scope", "category").agg(F.sum("num_customers").alias("customers"))
    top = top_k_per_group(per_cat, ["scope"],
                          [F.desc_nulls_last("customers"), F.asc_nulls_first("category")], k)
    return top.select("scope", "rank", "category", F.col("customers").cast("bigint"))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Top five categories by summed daily distinct customers per period."""
    return conform(top_categories_of(serving.customer_preference_sales_table(spark, root)),
                   TOP_CATEGORIES)


def forecast_by_month_of(forecast: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Predictions summed per horizon, year and month over the first h forecast
    days; ``forecast`` carries the 1-based ``step`` of each day."""
    tagged = forecast.select("*", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
    return (tagged.where(F.col("step") <= F.col("horizon"))
            .groupBy("horizon", F.year("order_date").cast("int").alias("year"),
                     F.month("order_date").cast("int").alias("month"))
            .agg(F.sum("pred_num_customers").alias("pred_num_customers"),
                 F.sum("pred_overall_sales").alias("pred_sales"),
                 F.sum("pred_overall_profit").alias("pred_profit")))


def _forecast(spark: SparkSession, root: str) -> DataFrame:
    return fc.predict_horizon(serving.filled_daily_metrics(spark, root), max(HORIZONS))


def forecast_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Forecast customers, sales and profit per month over 30, 90 and 365 days."""
    return conform(forecast_by_month_of(_forecast(spark, root)), FORECAST_BY_MONTH)


def forecast_kpis_of(forecast: DataFrame, horizons=HORIZONS) -> DataFrame:
    tagged = forecast.select("*", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
    return (tagged.where(F.col("step") <= F.col("horizon"))
            .groupBy("horizon")
            .agg(F.sum("pred_overall_profit").alias("pred_profit"),
                 F.sum("pred_num_customers").alias("pred_num_customers")))


def forecast_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total forecast profit and customers over the first 30, 90 and 365 days."""
    return conform(forecast_kpis_of(_forecast(spark, root)), FORECAST_KPIS)
