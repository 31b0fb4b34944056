"""Small landed tables built inside a test, written where the jobs read them."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from salesdeck import schemas


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each named table (rows in schema order) as ``<name>.parquet``;
    tables not given are written empty. Returns the folder."""
    root = tempfile.mkdtemp(prefix="salesdeck-tables-")
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def epoch_day(d: dt.date) -> int:
    return (d - dt.date(1970, 1, 1)).days


TS = dt.datetime(2023, 1, 1, 12, 0, 0)


def change_line(document: dict, op: str = "insert") -> str:
    """A landed change-log line: a JSON string literal holding the event."""
    event = {"_id": {"_data": "x"}, "operationType": op, "ns": {"db": "shop", "coll": "c"},
             "documentKey": {"_id": document.get("_id")}, "fullDocument": document}
    if op == "delete":
        event.pop("fullDocument")
    return json.dumps(json.dumps(event))


def review_doc(oid: str, product: str, text: str, similarity=0.5, rating=4.0, score=4.0,
               count=10, date_ms=1_680_307_200_000, ama=1) -> dict:
    return {"_id": {"$oid": oid}, "product_id_AMA": ama, "product": product,
            "product_similarity": similarity, "price": 10.0, "rating": rating,
            "availability": "In Stock", "review_count": count, "amazon_product_name": product,
            "review_date": {"$date": date_ms}, "review_score": score, "review_text": text}


def tweet_doc(oid: str, product: str, text: str, tweet_id=1, date_ms=1_680_307_200_000) -> dict:
    return {"_id": {"$oid": oid}, "tweet_id": tweet_id, "product": product, "tweet_poster": "p",
            "tweet_mention": None, "tweet_date": {"$date": date_ms}, "tweet_text": text,
            "num_comments": 1, "num_retweets": 2, "num_likes": 3, "num_views": -1}
