"""Decoders for landed change events and order-feed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck import schemas
from salesdeck.functions.calendar import epoch_millis_date
from salesdeck.functions.json import parse_json, with_json

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def unwrap_json_string(line: str | Column) -> Column:
    """Decode a line holding one JSON string literal into the string it encodes.

    The JSON reader unescapes it exactly (quotes, backslashes, newlines,
    non-ASCII); a line that is not one JSON string gives null.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.when(F.ltrim(c).startswith('"'), parse_json(c, "string"))


def change_documents(doc_log: DataFrame, topic: str, document) -> DataFrame:
    """Full documents carried by the change events of one topic.

    Lines that do not parse and events without ``fullDocument`` (deletes)
    give nothing. Keeps ``ingest_ts`` and ``line`` for picking the latest
    version of each document.
    """
    events = with_json(doc_log.where(F.col("topic") == topic), unwrap_json_string("line"),
                       schemas.change_event(document), "event")
    return (events.select("ingest_ts", "line", F.col("event.fullDocument").alias("doc"))
            .where(F.col("doc").isNotNull()))


def latest_version(docs: DataFrame, fields: list[str]) -> DataFrame:
    """One row per ``doc_id``: the event with the greatest ingest_ts, then line.

    A hash-partitioned aggregate (``max_by``), so repeated events of one
    document are combined map-side before the shuffle.
    """
    picked = F.max_by(F.struct(*fields), F.struct("ingest_ts", "line"))
    return docs.groupBy("doc_id").agg(picked.alias("v")).select("doc_id", "v.*")


REVIEW_FIELDS = ["product_id_AMA", "product", "product_similarity", "price", "rating",
                 "availability", "review_count", "amazon_product_name", "review_date",
                 "review_score", "review_text"]

TWEET_FIELDS = ["tweet_id", "product", "tweet_poster", "tweet_date", "tweet_text",
                "num_comments", "num_retweets", "num_likes", "num_views"]


def decode_reviews(doc_log: DataFrame) -> DataFrame:
    """Typed review documents, one per ``doc_id``; null review text is dropped."""
    d = change_documents(doc_log, "reviews", schemas.REVIEW_DOCUMENT)
    flat = d.select(
        "ingest_ts", "line",
        F.col("doc._id.$oid").alias("doc_id"),
        *[F.col(f"doc.{f}").alias(f) for f in REVIEW_FIELDS if f != "review_date"],
        epoch_millis_date(F.col("doc.review_date.$date")).alias("review_date"),
    ).where(F.col("review_text").isNotNull() & F.col("doc_id").isNotNull())
    return latest_version(flat, REVIEW_FIELDS)


def decode_tweets(doc_log: DataFrame) -> DataFrame:
    """Typed tweet documents, one per ``doc_id``; the mention is discarded and
    tweets with a null id or text are dropped."""
    d = change_documents(doc_log, "tweets", schemas.TWEET_DOCUMENT)
    flat = d.select(
        "ingest_ts", "line",
        F.col("doc._id.$oid").alias("doc_id"),
        *[F.col(f"doc.{f}").alias(f) for f in TWEET_FIELDS if f != "tweet_date"],
        epoch_millis_date(F.col("doc.tweet_date.$date")).alias("tweet_date"),
    ).where(F.col("tweet_id").isNotNull() & F.col("tweet_text").isNotNull()
            & F.col("doc_id").isNotNull())
    return latest_version(flat, TWEET_FIELDS)


def current_reviews(events: DataFrame) -> DataFrame:
    """The review collection after all change events (``event_no``, ``line``).

    The event with the greatest number decides for each document id: its full
    document is the review, and without one the review is deleted. Lines that do
    not parse or name no document are ignored.
    """
    latest = (with_json(events, unwrap_json_string("line"), schemas.change_event(schemas.REVIEW_DOCUMENT), "e")
              .where(F.col("e.documentKey._id.$oid").isNotNull())
              .groupBy(F.col("e.documentKey._id.$oid").alias("doc_id"))
              .agg(F.max_by("e.fullDocument", "event_no").alias("doc")))
    return latest.where(F.col("doc").isNotNull()).select(
        "doc_id", *[F.col(f"doc.{f}").alias(f) for f in REVIEW_FIELDS if f != "review_date"],
        epoch_millis_date(F.col("doc.review_date.$date")).alias("review_date"))


def _number(text: Column, dtype: str) -> Column:
    """Parse map text as a number; other text (nan, empty, ``10d``) is null."""
    plain = F.btrim(text)
    return F.when(plain.rlike(NUMBER), plain.try_cast(dtype))


def _day(text: Column) -> Column:
    """Parse an ISO date, with or without a time; a year alone is null."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), text.try_cast("date"))


def explode_feed(feed: DataFrame, value_col: str = "value", keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """One typed row per order line of each feed message, after the message's
    own columns in ``keep``.

    Values that are not a JSON object, or carry no lines, give no rows. Money
    parses to decimal(18,4) rounded half up, quantity to int, discount to
    double; unparseable text is null.
    """
    keep = [c for c in keep if c in feed.columns]
    fields = ["order_id", "order_date", "ship_date", "ship_mode", "customer_id"]
    lines = with_json(feed, value_col, schemas.ORDER_MESSAGE, "m").select(
        *keep, *[F.col(f"m.{f}").alias(f) for f in fields], F.explode("m.order_details").alias("d"))
    d = F.col("d")
    return lines.select(
        *keep,
        "order_id",
        _day(F.col("order_date")).alias("order_date"),
        _day(F.col("ship_date")).alias("ship_date"),
        "ship_mode", "customer_id",
        d["order_detail_id"].alias("order_detail_id"),
        d["product_id"].alias("product_id"),
        d["location_id"].alias("location_id"),
        _number(d["sales"], "decimal(18,4)").alias("sales"),
        _number(d["quantity"], "int").alias("quantity"),
        _number(d["discount"], "double").alias("discount"),
        _number(d["profit"], "decimal(18,4)").alias("profit"),
    )
