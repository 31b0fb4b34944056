"""Declared schemas of the landed tables and of the nested message formats."""

from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    MapType, StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 4)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _struct(
    ("row_id", LongType()), ("product_name", StringType()), ("product_code", StringType()),
    ("category", StringType()), ("sub_category", StringType()), ("product_price", MONEY))

LOCATIONS = _struct(
    ("row_id", LongType()), ("country", StringType()), ("city", StringType()),
    ("state", StringType()), ("postal_code", StringType()), ("region", StringType()))

CUSTOMERS = _struct(
    ("row_id", LongType()), ("customer_id", StringType()), ("customer_name", StringType()),
    ("segment", StringType()), ("email", StringType()), ("password", StringType()),
    ("username", StringType()))

ORDER_HEADERS = _struct(
    ("row_id", LongType()), ("order_id", StringType()), ("order_date", IntegerType()),
    ("ship_date", IntegerType()), ("ship_mode", StringType()), ("customer", StringType()),
    ("ingest_ts", TimestampNTZType()))

ORDER_LINES = _struct(
    ("row_id", LongType()), ("order_id", StringType()), ("product_bought", LongType()),
    ("location_bought", LongType()), ("sales", MONEY), ("quantity", IntegerType()),
    ("discount", DoubleType()), ("profit", MONEY), ("ingest_ts", TimestampNTZType()))

ORDER_FEED = _struct(
    ("msg_offset", LongType()), ("topic", StringType()), ("msg_key", StringType()),
    ("value", StringType()), ("broker_ts", TimestampNTZType()))

FEED_FILES = _struct(
    ("msg_offset", LongType()), ("file_no", LongType()), ("broker_ts", TimestampNTZType()), ("value", StringType()))

DOC_LOG = _struct(("topic", StringType()), ("ingest_ts", TimestampNTZType()), ("line", StringType()))

DOC_CHANGES = _struct(
    ("event_no", LongType()), ("topic", StringType()), ("ingest_ts", TimestampNTZType()),
    ("line", StringType()))

LEXICON_LINES = _struct(("line", StringType()))

SALES_EXTRACT = _struct(
    ("row_id", LongType()), ("order_id", StringType()), ("order_date", DateType()),
    ("ship_date", DateType()), ("ship_mode", StringType()), ("customer_id", StringType()),
    ("customer_name", StringType()), ("segment", StringType()), ("country", StringType()),
    ("city", StringType()), ("state", StringType()), ("postal_code", StringType()),
    ("region", StringType()), ("product_id", StringType()), ("category", StringType()),
    ("sub_category", StringType()), ("product_name", StringType()), ("sales", MONEY),
    ("quantity", IntegerType()), ("discount", DoubleType()), ("profit", MONEY))

SCRAPED_REVIEWS = _struct(
    ("review_row", LongType()), ("product", StringType()), ("product_similarity", StringType()),
    ("price", StringType()), ("rating", StringType()), ("availability", StringType()),
    ("review_count", StringType()), ("amazon_product_name", StringType()),
    ("review_date", StringType()), ("review_score", StringType()), ("review_text", StringType()))

POST_CARDS = _struct(
    ("card_id", LongType()), ("product", StringType()), ("header", StringType()),
    ("body", StringType()), ("metrics", ArrayType(StringType())),
    ("fetched_at", TimestampNTZType()))

WEB_PAGES = _struct(
    ("page_id", LongType()), ("url", StringType()), ("kind", StringType()),
    ("fetched_at", TimestampNTZType()), ("body", StringType()))

TABLES = {
    "products": PRODUCTS, "locations": LOCATIONS, "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS, "order_lines": ORDER_LINES, "order_feed": ORDER_FEED,
    "feed_files": FEED_FILES,
    "doc_log": DOC_LOG, "doc_changes": DOC_CHANGES, "lexicon_lines": LEXICON_LINES, "sales_extract": SALES_EXTRACT,
    "scraped_reviews": SCRAPED_REVIEWS, "post_cards": POST_CARDS, "web_pages": WEB_PAGES,
}

# One order message of the feed; every order line is a string map.
ORDER_MESSAGE = _struct(
    ("order_id", StringType()), ("order_date", StringType()), ("ship_date", StringType()),
    ("ship_mode", StringType()), ("customer_id", StringType()),
    ("order_details", ArrayType(MapType(StringType(), StringType()))))

_OID = _struct(("$oid", StringType()))
_DATE = _struct(("$date", LongType()))

REVIEW_DOCUMENT = _struct(
    ("_id", _OID), ("product_id_AMA", LongType()), ("product", StringType()),
    ("product_similarity", DoubleType()), ("price", DoubleType()), ("rating", DoubleType()),
    ("availability", StringType()), ("review_count", LongType()),
    ("amazon_product_name", StringType()), ("review_date", _DATE),
    ("review_score", DoubleType()), ("review_text", StringType()))

TWEET_DOCUMENT = _struct(
    ("_id", _OID), ("tweet_id", LongType()), ("product", StringType()),
    ("tweet_poster", StringType()), ("tweet_mention", StringType()), ("tweet_date", _DATE),
    ("tweet_text", StringType()), ("num_comments", LongType()), ("num_retweets", LongType()),
    ("num_likes", LongType()), ("num_views", LongType()))


def change_event(document: StructType) -> StructType:
    """A change-stream event around one document; deletes carry no fullDocument."""
    return _struct(("operationType", StringType()), ("documentKey", _struct(("_id", _OID))),
                   ("fullDocument", document))
