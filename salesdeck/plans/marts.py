"""Warehouse marts: the product_sentiments, ecommerce_reviews and
order_history databases, each rebuilt whole on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.columns import conform
from salesdeck.operators.orders import complete_rows, totals
from salesdeck.plans import inputs
from salesdeck.sources.sinks import row_counts, write_mart

# Reviews whose listing matched the product at or below this similarity are
# not about the product.
RELEVANT_SIMILARITY = 0.35

# Published columns of each mart table.
_TOTALS = "overall_sales decimal(28,4), quantity_total bigint, overall_profit decimal(28,4)"
PRODUCT_INFO = (f"p_row_id bigint, product_name string, category string, sub_category string, "
                f"product_price double, {_TOTALS}")
REVIEW_SENTIMENTS = ("a_product_name string, number_of_amazon_reviews bigint, "
                     "amazon_rating_avg double, amazon_sentiment_score double")
TWEET_SENTIMENTS = ("tweet_id string, t_product_name string, tweet_poster string, tweet_text string, "
                    "tweet_sentiment_score double, num_comments bigint, num_retweets bigint, "
                    "num_likes bigint, num_views bigint, tweet_date date, year int, month int")
PRODUCT_AGGREGATES = f"{PRODUCT_INFO}, num_orders bigint, num_customers bigint"
REVIEW_HISTORY = ("review_id bigint, product_name string, amazon_product_name string, "
                  "review_text string, rating double, review_date date, "
                  "amazon_product_price double, sentiment_score double")
PRODUCT_DIM = ("p_row_id bigint, product_name string, category string, sub_category string, "
               "product_price double, product_rating double, tweet_sentiment_score double")
ORDER_FACT = ("order_id string, order_date date, customer string, product_bought bigint, "
              f"location_bought bigint, product_price double, {_TOTALS}, year int, month int")
LOCATION_DIM = ("l_row_id bigint, country string, city string, state string, postal_code string, "
                "region string")
CUSTOMER_DIM = "customer_id string, customer_name string, customer_segment string"


def _price(col: str = "product_price"):
    return F.col(col).cast("double").alias("product_price")


def product_info(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and sales totals per sold product over complete rows.

    Complete lines are summed per product before meeting the (complete)
    catalogue; the mean of the product's own price over its lines is that
    price.
    """
    per_product = (inputs.order_lines(spark, root, complete=True)
                   .groupBy("product_bought").agg(*totals()))
    prods = complete_rows(inputs.products(spark, root))
    out = (per_product.join(prods, per_product["product_bought"] == prods["row_id"], "inner")
           .select(F.col("row_id").alias("p_row_id"), "product_name", "category", "sub_category",
                   _price(), "overall_sales", "quantity_total", "overall_profit"))
    return conform(out, PRODUCT_INFO)


REVIEW_COLUMNS = ["doc_id", "product_id_AMA", "product", "product_similarity", "price", "rating",
                  "availability", "review_count", "amazon_product_name", "review_date",
                  "review_score", "review_text", "review_sentiment_score"]


def relevant_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews about the product: similarity above the threshold and no null
    or NaN in the review's columns (a sentiment score, when present, is never
    null, so checking it changes nothing)."""
    cols = [c for c in REVIEW_COLUMNS if c in reviews.columns]
    return complete_rows(reviews.select(*cols)
                         .where(F.col("product_similarity") > RELEVANT_SIMILARITY))


def review_sentiment_rows(reviews: DataFrame) -> DataFrame:
    """Review sentiments with exact decimal means (see :func:`review_sentiments`)."""
    relevant = relevant_reviews(reviews)
    out = (relevant.groupBy(F.col("product").alias("a_product_name"))
           .agg(F.max("review_count").alias("number_of_amazon_reviews"),
                F.avg("review_score").alias("amazon_rating_avg"),
                F.avg("review_sentiment_score").alias("amazon_sentiment_score")))
    return out


def review_sentiments_of(reviews: DataFrame) -> DataFrame:
    return conform(review_sentiment_rows(reviews), REVIEW_SENTIMENTS)


def review_sentiments(spark: SparkSession, root: str) -> DataFrame:
    """Review count, mean score and mean sentiment per reviewed product name,
    over relevant (similarity above 0.35) complete reviews."""
    return review_sentiments_of(inputs.scored_reviews(spark, root))


def tweet_sentiment_rows(tweets: DataFrame) -> DataFrame:
    """Complete tweets with their exact decimal scores (see :func:`tweet_sentiments`)."""
    rows = tweets.select(
        F.col("tweet_id").cast("string").alias("tweet_id"),
        F.col("product").alias("t_product_name"), "tweet_poster", "tweet_text",
        "tweet_sentiment_score", "num_comments", "num_retweets", "num_likes", "num_views",
        "tweet_date",
        F.year("tweet_date").cast("int").alias("year"),
        F.month("tweet_date").cast("int").alias("month"))
    return complete_rows(rows)


def tweet_sentiments_of(tweets: DataFrame) -> DataFrame:
    return conform(tweet_sentiment_rows(tweets), TWEET_SENTIMENTS)


def tweet_sentiments(spark: SparkSession, root: str) -> DataFrame:
    """One scored row per complete tweet with counters, date, year and month."""
    return tweet_sentiments_of(inputs.scored_tweets(spark, root))


def product_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Per sold product over the complete five-table join: mean price, totals,
    distinct orders and distinct customers.

    Complete lines and headers join on order_id and are summed per (order,
    customer, product, branch) within the join's order_id partitioning (no
    further shuffle). Only those reduced rows meet the branch, product and
    customer filters (semi joins) and the final per-product aggregate.
    """
    lines = inputs.sold_lines(spark, root, "customer", complete=True)
    per_order = (lines.groupBy("order_id", "customer", "product_bought", "location_bought")
                 .agg(*totals()))
    branches = complete_rows(inputs.locations(spark, root)).select(
        F.col("row_id").alias("location_bought"))
    prods = complete_rows(inputs.products(spark, root))
    known = complete_rows(inputs.customers(spark, root)).select(
        F.col("customer_id").alias("customer"))
    kept = (per_order.join(branches, "location_bought", "left_semi")
            .join(known, "customer", "left_semi"))
    per_product = (kept.groupBy("product_bought")
                   .agg(F.sum("overall_sales").alias("overall_sales"),
                        F.sum("quantity_total").alias("quantity_total"),
                        F.sum("overall_profit").alias("overall_profit"),
                        F.count_distinct("order_id").alias("num_orders"),
                        F.count_distinct("customer").alias("num_customers")))
    out = (per_product.join(prods, per_product["product_bought"] == prods["row_id"], "inner")
           .select(F.col("row_id").alias("p_row_id"), "product_name", "category", "sub_category",
                   _price(), "overall_sales", "quantity_total", "overall_profit",
                   "num_orders", "num_customers"))
    return conform(out, PRODUCT_AGGREGATES)


def review_history_rows(reviews: DataFrame) -> DataFrame:
    """Review history rows with exact decimal sentiment (see :func:`review_history`)."""
    return reviews.select(
        F.col("product_id_AMA").alias("review_id"), F.col("product").alias("product_name"),
        "amazon_product_name", "review_text", F.col("review_score").alias("rating"),
        "review_date", F.col("price").alias("amazon_product_price"),
        F.col("review_sentiment_score").alias("sentiment_score"))


def review_history_of(reviews: DataFrame) -> DataFrame:
    return conform(review_history_rows(reviews), REVIEW_HISTORY)


def review_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per decoded review with the reviewer's own score and sentiment."""
    return review_history_of(inputs.scored_reviews(spark, root))


def product_dim_of(products: DataFrame, tweets: DataFrame, reviews: DataFrame) -> DataFrame:
    t = (tweets.groupBy(F.col("product").alias("product_name"))
         .agg(F.avg("tweet_sentiment_score").alias("tweet_sentiment_score")))
    r = (reviews.groupBy(F.col("product").alias("product_name"))
         .agg(F.avg("rating").alias("product_rating")))
    out = (products.join(t, "product_name", "inner").join(r, "product_name", "left")
           .select(F.col("row_id").alias("p_row_id"), "product_name", "category", "sub_category",
                   _price(), "product_rating", "tweet_sentiment_score"))
    return conform(out, PRODUCT_DIM)


def product_dim(spark: SparkSession, root: str) -> DataFrame:
    """Tweeted products with price, mean listing rating and mean tweet sentiment.

    Tweets and reviews are aggregated per name before the exact-name joins.
    """
    return product_dim_of(inputs.products(spark, root), inputs.scored_tweets(spark, root),
                          inputs.decoded_reviews(spark, root))


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """Order lines summed per order, date, customer, product and branch over
    complete rows of lines, headers and products.

    The grouping includes order_id, so the aggregate runs inside the order_id
    partitioning of the line-header join; the catalogue then
    joins the reduced rows (the mean of a product's own price over its lines
    is that price), so a best-selling product never concentrates raw lines.
    """
    lines = inputs.sold_lines(spark, root, "order_date", "customer", complete=True)
    prods = complete_rows(inputs.products(spark, root)).select(
        F.col("row_id").alias("product_bought"), _price())
    out = (lines.groupBy("order_id", "order_date", "customer", "product_bought", "location_bought")
           .agg(*totals())
           .join(prods, "product_bought", "inner")
           .withColumns({"year": F.year("order_date").cast("int"),
                         "month": F.month("order_date").cast("int")}))
    return conform(out, ORDER_FACT)


def location_dim(spark: SparkSession, root: str) -> DataFrame:
    """Every branch with its address columns."""
    return conform(inputs.locations(spark, root).withColumnRenamed("row_id", "l_row_id"),
                   LOCATION_DIM)


def customer_dim(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's id, name and segment; login fields are left out."""
    return conform(inputs.customers(spark, root).withColumnRenamed("segment", "customer_segment"),
                   CUSTOMER_DIM)


def product_sentiment_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild database ``product_sentiments`` and report the rows written."""
    db = "product_sentiments"
    write_mart(product_info(spark, root), db, "product_info",
               partition_by=["category", "sub_category"])
    write_mart(review_sentiments(spark, root), db, "review_sentiments")
    write_mart(tweet_sentiments(spark, root), db, "tweet_sentiments", partition_by=["year", "month"])
    return row_counts(spark, db, ["product_info", "review_sentiments", "tweet_sentiments"])


def ecommerce_review_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild database ``ecommerce_reviews`` and report the rows written.

    Review history is written sorted by product name within files rather
    than one directory per name, which would explode the file count. Review ids
    split a product with very many reviews over several files.
    """
    db = "ecommerce_reviews"
    write_mart(product_aggregates(spark, root), db, "product_aggregates",
               partition_by=["category", "sub_category"])
    write_mart(review_history(spark, root).repartitionByRange("product_name", "review_id"), db,
               "review_history", sort_within=["product_name"])
    return row_counts(spark, db, ["product_aggregates", "review_history"])


def order_history_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild database ``order_history`` and report the rows written."""
    db = "order_history"
    write_mart(product_dim(spark, root), db, "product_dim", partition_by=["category", "sub_category"])
    write_mart(order_fact(spark, root), db, "order_fact", partition_by=["year", "month"])
    write_mart(location_dim(spark, root), db, "location_dim")
    write_mart(customer_dim(spark, root), db, "customer_dim", partition_by=["customer_segment"])
    return row_counts(spark, db, ["product_dim", "order_fact", "location_dim", "customer_dim"])
