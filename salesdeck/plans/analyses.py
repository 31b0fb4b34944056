"""Warehouse analyses: product ratings, sentiment and sales against reputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.columns import conform
from salesdeck.operators.baskets import bought_together
from salesdeck.operators.correlation import correlations
from salesdeck.plans import inputs, marts

TOP = 10

# Published columns of each analysis.
TOP_RATED_PRODUCTS = ("product_name string, p_row_id bigint, rating double, "
                      "overall_sales decimal(28,4), overall_profit decimal(28,4)")
SENTIMENT_VS_RATING = ("product_name string, tweet_score double, amazon_rating double, "
                       "review_sentiment double")
YEARLY_POPULARITY = "year int, avg_sentiment double"
YEARLY_RATINGS = "year int, avg_rating double, avg_sentiment double"
_REPUTATION = ("total_profit decimal(28,4), total_sales decimal(28,4), avg_rating double, "
               "avg_sentiment double")
SALES_VS_REPUTATION = f"p_row_id bigint, {_REPUTATION}"
YEARLY_SALES_VS_REPUTATION = f"year int, {_REPUTATION}"
REPUTATION_CORRELATION = ("hypothesis int, measure_a string, measure_b string, products bigint, "
                          "correlation double")
PRODUCTS_BOUGHT_TOGETHER = ("product_a bigint, product_b bigint, orders_together bigint, "
                            "orders_a bigint, orders_b bigint, support double, "
                            "confidence_a_b double, confidence_b_a double, lift double")


def _top(df: DataFrame, order, k: int = TOP) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best review-rated sold products with their sales and profit."""
    # Only the mean reviewer score is needed, so reviews are not scored here.
    rs = (marts.relevant_reviews(inputs.decoded_reviews(spark, root))
          .groupBy(F.col("product").alias("a_product_name"))
          .agg(F.avg("review_score").alias("amazon_rating_avg")))
    pi = marts.product_info(spark, root)
    joined = rs.join(pi, rs["a_product_name"] == pi["product_name"], "inner").select(
        "product_name", "p_row_id", F.round("amazon_rating_avg", 2).alias("rating"),
        "overall_sales", "overall_profit")
    return conform(_top(joined, [F.desc_nulls_last("rating"), F.asc("p_row_id")]),
                   TOP_RATED_PRODUCTS)


def _tweets_and_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Mean tweet and review measures of each name with tweets and relevant reviews."""
    tweets = (marts.tweet_sentiment_rows(inputs.scored_tweets(spark, root))
              .groupBy(F.col("t_product_name").alias("product_name"))
              .agg(F.avg("tweet_sentiment_score").alias("tweet_score")))
    rs = (marts.review_sentiment_rows(inputs.scored_reviews(spark, root))
          .withColumnRenamed("a_product_name", "product_name"))
    return tweets.join(rs, "product_name", "inner")


def sentiment_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per name with tweets and relevant reviews: tweet sentiment against review
    rating and sentiment; the ten with the highest tweet sentiment."""
    joined = _tweets_and_reviews(spark, root).select(
        "product_name", F.round("tweet_score", 3).alias("tweet_score"),
        F.round("amazon_rating_avg", 2).alias("amazon_rating"),
        F.round("amazon_sentiment_score", 2).alias("review_sentiment"))
    return conform(_top(joined, [F.desc_nulls_last("tweet_score"), F.asc("product_name")]),
                   SENTIMENT_VS_RATING)


def yearly_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Mean tweet sentiment per tweet year, latest ten years."""
    per_year = (marts.tweet_sentiment_rows(inputs.scored_tweets(spark, root)).groupBy("year")
                .agg(F.avg("tweet_sentiment_score").alias("avg_sentiment")))
    return conform(_top(per_year, [F.desc("year")]), YEARLY_POPULARITY)


def yearly_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean reviewer score and review sentiment per review year, latest ten years."""
    per_year = (marts.review_history_rows(inputs.scored_reviews(spark, root))
                .where(F.col("review_date").isNotNull())
                .groupBy(F.year("review_date").cast("int").alias("year"))
                .agg(F.round(F.avg("rating"), 2).alias("avg_rating"),
                     F.round(F.avg("sentiment_score"), 2).alias("avg_sentiment")))
    return conform(_top(per_year, [F.desc("year")]), YEARLY_RATINGS)


def _fact_per_product(spark: SparkSession, root: str, *keys: str) -> DataFrame:
    """order_fact rows summed per product (and ``keys``), with their row count,
    joined to product_dim; product_dim is one row per product, so its means
    over the joined fact rows are weighted by that count."""
    fact = (marts.order_fact(spark, root)
            .groupBy(*keys, "product_bought")
            .agg(F.count("*").alias("n"), F.sum("overall_profit").alias("profit"),
                 F.sum("overall_sales").alias("sales")))
    dim = marts.product_dim(spark, root).select(
        F.col("p_row_id").alias("product_bought"), "product_rating", "tweet_sentiment_score")
    return fact.join(dim, "product_bought", "inner")


def _weighted_mean(value: str) -> F.Column:
    v = F.col(value)
    return (F.sum(F.when(v.isNotNull(), F.col("n") * v))
            / F.sum(F.when(v.isNotNull(), F.col("n"))))


def sales_vs_reputation(spark: SparkSession, root: str) -> DataFrame:
    """Per sold and tweeted product: profit and sales against rating and
    sentiment, ascending by sales."""
    j = _fact_per_product(spark, root)
    out = j.select(F.col("product_bought").alias("p_row_id"),
                   F.col("profit").alias("total_profit"), F.col("sales").alias("total_sales"),
                   F.col("product_rating").alias("avg_rating"),
                   F.col("tweet_sentiment_score").alias("avg_sentiment"))
    return conform(out, SALES_VS_REPUTATION).orderBy("total_sales", "p_row_id")


def yearly_sales_vs_reputation(spark: SparkSession, root: str) -> DataFrame:
    """Per order year: profit and sales of tweeted products against their
    fact-row-weighted mean rating and sentiment."""
    j = _fact_per_product(spark, root, "year")
    out = (j.groupBy("year")
           .agg(F.sum("profit").alias("total_profit"), F.sum("sales").alias("total_sales"),
                _weighted_mean("product_rating").alias("avg_rating"),
                _weighted_mean("tweet_sentiment_score").alias("avg_sentiment")))
    return conform(out, YEARLY_SALES_VS_REPUTATION)


def reputation_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How reputation and sales go together over products: tweet sentiment with
    review ratings (hypothesis 2), sales and profit with both (hypothesis 5)."""
    opinions = correlations(_tweets_and_reviews(spark, root), [
        ("tweet_score", "amazon_rating_avg"), ("tweet_score", "amazon_sentiment_score")])
    sales = correlations(sales_vs_reputation(spark, root), [
        (a, b) for a in ("total_sales", "total_profit") for b in ("avg_rating", "avg_sentiment")])
    both = opinions.withColumn("hypothesis", F.lit(2)).unionByName(sales.withColumn("hypothesis", F.lit(5)))
    return conform(both.withColumnRenamed("n", "products"), REPUTATION_CORRELATION)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same order, how often, and how much more
    often than chance."""
    return conform(bought_together(inputs.order_lines(spark, root)), PRODUCTS_BOUGHT_TOGETHER)
