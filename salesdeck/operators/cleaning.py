"""Cleaning of scraped reviews, social posts, listing names and descriptions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.dates import resolve_dates
from salesdeck.functions.numbers import first_token_number, scraped_price, social_counter
from salesdeck.functions.text import keep_ascii_words, nfkd, squeeze_space, strip_tags


def clean_reviews(raw: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Typed review rows: names and text keep only ASCII letters, digits and
    white space; rating, count, price and score parse from their text; dates
    resolve against ``as_of``."""
    return raw.select(
        "review_row",
        keep_ascii_words("product").alias("product"),
        F.col("product_similarity").try_cast("double").alias("product_similarity"),
        scraped_price("price").alias("price"),
        first_token_number("rating").alias("rating"),
        "availability",
        first_token_number("review_count", "bigint", drop_commas=True).alias("review_count"),
        keep_ascii_words("amazon_product_name").alias("amazon_product_name"),
        resolve_dates("review_date", as_of).alias("review_date"),
        F.substr("review_score", F.lit(1), F.lit(3)).try_cast("double").alias("review_score"),
        keep_ascii_words("review_text").alias("review_text"),
    )


def clean_posts(posts: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Typed post rows from extracted posts: colons leave the product, symbols
    leave poster, mention and text, counters expand K and M, dates resolve."""
    return posts.select(
        "card_id",
        F.replace(F.col("product"), F.lit(":"), F.lit("")).alias("product"),
        keep_ascii_words("tweet_poster").alias("tweet_poster"),
        keep_ascii_words("tweet_mention").alias("tweet_mention"),
        resolve_dates("tweet_date", as_of).alias("tweet_date"),
        keep_ascii_words("tweet_text").alias("tweet_text"),
        *[social_counter(c).alias(c) for c in ("num_comments", "num_retweets", "num_likes",
                                               "num_views")],
    )


def match_score(product: str | Column, listing: str | Column) -> Column:
    """(0.6 x hits + 0.4) / n over lower-cased text: n counts the product's
    space-separated pieces, hits the listing's pieces (repeats included) found
    as substrings of the whole product text. Null in, null out."""
    p = F.lower(F.col(product) if isinstance(product, str) else product)
    l_ = F.lower(F.col(listing) if isinstance(listing, str) else listing)
    n = F.size(F.split(p, " ", -1))
    hits = F.size(F.filter(F.split(l_, " ", -1), lambda piece: F.position(piece, p) > 0))
    # (6 * hits + 4) / (10 * n): exact integers, one correctly rounded division.
    score = (F.lit(6) * hits + F.lit(4)).cast("double") / (F.lit(10) * n).cast("double")
    return F.when(p.isNull() | l_.isNull(), F.lit(None).cast("double")).otherwise(score)


def bare_name(name: str | Column) -> Column:
    """A product name without case, punctuation and extra white space."""
    words = F.regexp_replace(F.lower(keep_ascii_words(name)), r"(?U)\s+", " ")
    return F.btrim(words)


def link_names(names: DataFrame, products: DataFrame) -> DataFrame:
    """Each row of ``names`` (column ``product``) with the ``row_id`` of every
    catalogue product that it names, and how they ``match``: ``exact``,
    ``cleaned`` (equal :func:`bare_name`) or ``none``, with a null id."""
    def key(name: str) -> Column:
        # Names with no letter or digit can only match as they are; "=" keeps them apart.
        return F.when(bare_name(name) != "", bare_name(name)).otherwise(F.concat(F.lit("="), F.col(name)))

    catalogue = products.select(key("product_name").alias("key"), "row_id", "product_name")
    joined = names.withColumn("key", key("product")).join(catalogue, "key", "left")
    match = (F.when(F.col("row_id").isNull(), "none")
             .when(F.col("product") == F.col("product_name"), "exact").otherwise("cleaned"))
    return joined.withColumn("match", match).drop("key", "product_name")


def clean_descriptions(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Plain text of description pages: tags become spaces, Unicode NFKD,
    runs of white space squeezed to one space, trimmed."""
    return pages.select("page_id", squeeze_space(nfkd(strip_tags(body_col))).alias("description"))
