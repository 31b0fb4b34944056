"""Decoding jobs: landed orders, review and tweet change logs, the order
feed and the sentiment lexicon, plus per-document sentiment scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesdeck.functions.columns import conform
from salesdeck.operators.decode import explode_feed as explode_messages
from salesdeck.operators.sentiment import read_lexicon as lexicon_scores
from salesdeck.plans import inputs

REVIEWS = ("doc_id string, product_id_AMA bigint, product string, product_similarity double, "
           "price double, rating double, availability string, review_count bigint, "
           "amazon_product_name string, review_date date, review_score double, review_text string")
TWEETS = ("doc_id string, tweet_id bigint, product string, tweet_poster string, tweet_date date, "
          "tweet_text string, num_comments bigint, num_retweets bigint, num_likes bigint, "
          "num_views bigint")
FEED_LINES = ("msg_offset bigint, order_id string, order_date date, ship_date date, "
              "ship_mode string, customer_id string, order_detail_id string, product_id string, "
              "location_id string, sales decimal(18,4), quantity int, discount double, "
              "profit decimal(18,4)")


def decode_lake_orders(spark: SparkSession, root: str) -> DataFrame:
    """Landed order headers, once per row id, with calendar dates."""
    return conform(inputs.orders(spark, root),
                   "row_id bigint, order_id string, order_date date, ship_date date, "
                   "ship_mode string, customer string")


def decode_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per review document from the landed change log."""
    return conform(inputs.decoded_reviews(spark, root), REVIEWS)


def decode_tweets(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per tweet document from the landed change log."""
    return conform(inputs.decoded_tweets(spark, root), TWEETS)


def explode_feed(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per order line of every feed message."""
    return conform(explode_messages(inputs.table(spark, root, "order_feed")), FEED_LINES)


def read_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """One score per lexicon term."""
    return lexicon_scores(inputs.table(spark, root, "lexicon_lines"))


def score_review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of every decoded review."""
    return conform(inputs.scored_reviews(spark, root),
                   "doc_id string, review_sentiment_score double")


def score_tweet_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of every decoded tweet."""
    return conform(inputs.scored_tweets(spark, root), "doc_id string, tweet_sentiment_score double")
