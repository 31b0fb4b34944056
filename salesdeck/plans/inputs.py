"""Landed tables as the jobs consume them: typed, with landed copies removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.calendar import epoch_days
from salesdeck.operators.orders import complete_rows, decode_orders, once_per_row
from salesdeck.session import ensure_utc
from salesdeck.sources.feed import read_feed
from salesdeck.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def _landed(spark: SparkSession, root: str, name: str, complete: bool) -> DataFrame:
    # Pick each row's copy first, then judge completeness on that copy: a
    # later copy may differ, so filtering before the pick could keep a row
    # whose chosen copy is incomplete.
    rows = once_per_row(table(spark, root, name))
    return complete_rows(rows) if complete else rows


def order_lines(spark: SparkSession, root: str, complete: bool = False) -> DataFrame:
    """Order lines once per row id (``complete``: only lines with no null or NaN column)."""
    return _landed(spark, root, "order_lines", complete)


def orders(spark: SparkSession, root: str, complete: bool = False) -> DataFrame:
    """Order headers once per row id, with dates decoded."""
    return decode_orders(_landed(spark, root, "order_headers", complete))


def orders_by_id(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row for each order: its header with the smallest row id, as first landed."""
    headers = table(spark, root, "order_headers").withColumn("order_date", epoch_days("order_date"))
    first = F.min_by(F.struct(*columns), F.struct("row_id", "ingest_ts")).alias("first")
    return headers.groupBy("order_id").agg(first).select("order_id", "first.*")


def sold_lines(spark: SparkSession, root: str, *order_cols: str, complete: bool = False) -> DataFrame:
    """Order lines joined to their headers on order_id.

    A sort-merge join on large inputs, which adaptive execution splits when
    one order id is hot; a broadcast join when the headers are measured small.
    """
    lines = order_lines(spark, root, complete=complete)
    heads = orders(spark, root, complete=complete)
    cols = order_cols or ("order_date", "customer")
    return lines.join(heads.select("order_id", *cols), "order_id", "inner")


def feed(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the order topic, from its first to its last offset."""
    ensure_utc(spark)
    return read_feed(spark, f"{root.rstrip('/')}/order_feed.parquet")


def products(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "products")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "locations")


def customers(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "customers")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The parsed lexicon (exact decimal scores) used for scoring."""
    from salesdeck.operators.sentiment import parse_lexicon
    return parse_lexicon(table(spark, root, "lexicon_lines"))


def scored_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Decoded review documents with ``review_sentiment_score``."""
    from salesdeck.operators.decode import decode_reviews
    from salesdeck.operators.sentiment import score_texts
    docs = decode_reviews(table(spark, root, "doc_log"))
    return score_texts(docs, "doc_id", "review_text", lexicon(spark, root), "review_sentiment_score")


def scored_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Decoded tweet documents with ``tweet_sentiment_score``."""
    from salesdeck.operators.decode import decode_tweets
    from salesdeck.operators.sentiment import score_texts
    docs = decode_tweets(table(spark, root, "doc_log"))
    return score_texts(docs, "doc_id", "tweet_text", lexicon(spark, root), "tweet_sentiment_score")


def decoded_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Decoded review documents without scoring (for jobs that need no sentiment)."""
    from salesdeck.operators.decode import decode_reviews
    return decode_reviews(table(spark, root, "doc_log"))


def decoded_tweets(spark: SparkSession, root: str) -> DataFrame:
    from salesdeck.operators.decode import decode_tweets
    return decode_tweets(table(spark, root, "doc_log"))
