"""Small hand-built inputs with known answers."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesdeck.functions.calendar import epoch_days, with_calendar
from salesdeck.functions.dates import resolve_dates
from salesdeck.functions.numbers import first_token_number, scraped_price, social_counter
from salesdeck.operators import cleaning, forecast, modeling
from salesdeck.operators.decode import decode_tweets, explode_feed
from salesdeck.operators.sentiment import parse_lexicon, read_lexicon, score_texts
from salesdeck.plans import marts, reports, serving
from tests.tables import TS, change_line, epoch_day, money, review_doc, tweet_doc, write_tables

# A made-up lexicon for the tests, including two malformed lines.
LEXICON = ["0.8\t#good\r", "0.5\tgood\r", "-0.4\tnot good\r", "-0.6\tbad\r", "no tab here",
           "x\tbroken"]


def test_epoch_day_calendar(spark):
    df = spark.createDataFrame([(17113,), (epoch_day(dt.date(2016, 12, 31)),)], "d int")
    rows = with_calendar(df.select(epoch_days("d").alias("order_date"))).collect()
    assert (rows[0].order_date, rows[0].year, rows[0].quarter, rows[0].month, rows[0].day) == \
        (dt.date(2016, 11, 8), 2016, 4, 11, 313)
    assert rows[1].day == 366


def test_lexicon_keeps_greatest_score(spark):
    lex = read_lexicon(spark.createDataFrame([(x,) for x in LEXICON], "line string"))
    got = {r.term: r.score for r in lex.collect()}
    assert got == {"good": 0.8, "not good": -0.4, "bad": -0.6}


def test_sentiment_scores(spark):
    lex = parse_lexicon(spark.createDataFrame([(x,) for x in LEXICON], "line string"))
    docs = spark.createDataFrame(
        [("a", "Good good bad"), ("b", "not good"), ("c", "good!"), ("d", ""),
         ("e", "  good  good \n"), ("f", "#good")], "id string, text string")
    got = {r.id: float(r.s) for r in score_texts(docs, "id", "text", lex, "s").collect()}
    assert got["a"] == pytest.approx(0.7)
    assert got["b"] == pytest.approx(0.56)
    assert got["c"] == 0 and got["d"] == 0 and got["f"] == 0
    assert got["e"] == pytest.approx(1.12)


def test_tweet_line_decodes(spark):
    line = json.dumps(json.dumps({"fullDocument": {"_id": {"$oid": "a1"}, "tweet_id": 1,
                                                    "product": "Desk Lamp",
                                                    "tweet_date": {"$date": 1680307200000},
                                                    "tweet_text": "say \"hi\"\\ \n ok"}}))
    # The second line is made up and deliberately not JSON.
    log = spark.createDataFrame([("tweets", TS, line), ("tweets", TS, "not json")],
                                "topic string, ingest_ts timestamp_ntz, line string")
    rows = decode_tweets(log).collect()
    assert len(rows) == 1
    assert rows[0].doc_id == "a1" and rows[0].tweet_date == dt.date(2023, 4, 1)
    assert rows[0].tweet_text == "say \"hi\"\\ \n ok"


def test_feed_without_lines_gives_nothing(spark):
    good = {"order_id": "O1", "order_date": "2021-02-01", "ship_date": None, "ship_mode": "x",
            "customer_id": "C", "order_details": [
                {"order_detail_id": "9", "order_id": "O1", "product_id": "1", "location_id": "3",
                 "sales": "10.50005", "quantity": "2", "discount": "nan", "profit": "nan"}]}
    empty = dict(good, order_details=[])
    # Made-up messages: one good, one without lines, one truncated, one with no line list.
    feed = spark.createDataFrame(
        [(1, json.dumps(good)), (2, json.dumps(empty)), (3, '{"order_id": "O2", "order_det'),
         (4, json.dumps({k: v for k, v in good.items() if k != "order_details"}))],
        "msg_offset bigint, value string")
    rows = explode_feed(feed).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.sales == Decimal("10.5001") and r.quantity == 2
    assert r.discount is None and r.profit is None and r.ship_date is None


def _retail(spark, *, tweets=3, reviews=2, ship_date=True):
    day = epoch_day(dt.date(2023, 11, 2))
    docs = []
    for i in range(tweets):
        docs.append(("tweets", TS, change_line(tweet_doc(f"t{i}", "Desk Lamp", "good", tweet_id=i))))
    for i in range(reviews):
        docs.append(("reviews", TS, change_line(review_doc(f"r{i}", "Desk Lamp", "bad",
                                                           similarity=0.35 + 0.01 * i))))
    return write_tables(spark, {
        "products": [(1, "Desk Lamp", "P-1", "Furniture", "Lamps", money(20))],
        "locations": [(3, "Ardania", "Town", "State", "00123", "West")],
        # A made-up customer; the login fields are placeholders.
        "customers": [(1, "C-1", "Ann", "Consumer", "a@x", "pw", "ann")],
        "order_headers": [(1, "O-1", day, day + 2 if ship_date else None, "First", "C-1", TS),
                          (1, "O-1", day, day + 2 if ship_date else None, "First", "C-1", TS)],
        "order_lines": [(10, "O-1", 1, 3, money(100), 2, 0.0, money(5), TS),
                        (10, "O-1", 1, 3, money(100), 2, 0.0, money(5), TS)],
        "doc_log": docs,
        "lexicon_lines": [(x,) for x in LEXICON],
    })


def test_product_performance_true_and_inflated_totals(spark):
    root = _retail(spark)
    true = serving.product_performance_table(spark, root).collect()
    inflated = serving.product_performance_fanout(spark, root).collect()
    assert [r.overall_sales for r in true] == [Decimal("100.0000")]
    assert [r.overall_sales for r in inflated] == [Decimal("600.0000")]
    assert inflated[0].quantity_total == 12 and inflated[0].product_rating == true[0].product_rating


def test_product_performance_without_reviews_and_tweets(spark):
    no_reviews = _retail(spark, reviews=0)
    row = serving.product_performance_fanout(spark, no_reviews).collect()[0]
    assert row.overall_sales == Decimal("300.0000") and row.product_rating is None
    assert serving.product_performance_table(spark, _retail(spark, tweets=0)).count() == 0


def test_review_similarity_threshold(spark):
    root = _retail(spark, reviews=2)
    row = marts.review_sentiments(spark, root).collect()[0]
    assert row.number_of_amazon_reviews == 10  # only the 0.36 review is relevant
    assert float(row.amazon_sentiment_score) == pytest.approx(-0.42)


def test_null_ship_date_leaves_order_fact_only(spark):
    root = _retail(spark, ship_date=False)
    assert marts.order_fact(spark, root).count() == 0
    assert serving.branch_sales_table(spark, root).count() == 1


def test_feed_line_equal_to_history_appears_once(spark):
    root = _retail(spark)
    feed_value = json.dumps({"order_id": "O-1", "order_date": "2023-11-02", "ship_date": None,
                             "ship_mode": "First", "customer_id": "C-1", "order_details": [
                                 {"order_detail_id": "1", "order_id": "O-1", "product_id": "1",
                                  "location_id": "3", "sales": "100.00", "quantity": "2",
                                  "discount": "0", "profit": "5.0"}]})
    import os
    spark.createDataFrame([(0, "orders", "O-1", feed_value, TS), (1, "orders", None, feed_value, TS)],
                          "msg_offset bigint, topic string, msg_key string, value string, "
                          "broker_ts timestamp_ntz") \
        .write.mode("overwrite").parquet(os.path.join(root, "order_feed.parquet"))
    assert serving.timely_orders_table(spark, root).count() == 1


def test_gap_filling_and_trend(spark):
    daily = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1, 10), (dt.date(2020, 1, 3), 1, 30), (dt.date(2020, 1, 4), 1, 40),
         (dt.date(2020, 1, 5), 1, 50)],
        "order_date date, num_customers bigint, overall_sales bigint")
    series = forecast.fill_date_gaps(daily, measures=("num_customers", "overall_sales"))
    assert [r.overall_sales for r in series.orderBy("order_date").collect()] == [10, 0, 30, 40, 50]
    model = {r.target: r for r in forecast.trend_models(series, ("overall_sales",)).collect()}
    assert model["overall_sales"].slope == pytest.approx(11.792147, abs=1e-6)
    assert model["overall_sales"].intercept == pytest.approx(2.415706, abs=1e-6)
    first = forecast.predict_horizon(series, 1, ("overall_sales",)).collect()[0]
    assert first.day_index == 5 and first.pred_overall_sales == 61


def test_top_branches_break_ties_by_id(spark):
    rows = [(2, "R", "C", "B", 2023, 4, 11, 320, 1, Decimal(5), Decimal(7)),
            (1, "R", "C", "A", 2023, 4, 11, 320, 1, Decimal(5), Decimal(7))]
    bs = spark.createDataFrame(rows, "l_row_id bigint, region string, country string, city string, "
                                     "year int, quarter int, month int, day int, quantity_total bigint, "
                                     "overall_sales decimal(28,4), overall_profit decimal(28,4)")
    top = reports.top_branches_of(bs).where("scope = 'month'").orderBy("rank").collect()
    assert [r.l_row_id for r in top] == [1, 2]


def test_derived_price_is_unweighted(spark):
    products = spark.createDataFrame([(1, "x", Decimal(9))], "row_id bigint, product_name string, "
                                                             "product_price decimal(18,4)")
    lines = spark.createDataFrame([(1, Decimal(10), 1), (1, Decimal(60), 3), (1, Decimal(5), 0)],
                                  "product_bought bigint, sales decimal(18,4), quantity int")
    assert modeling.derive_prices(products, lines).collect()[0].derived_price == 15.0


def test_repricing(spark):
    lines = spark.createDataFrame([(1, 1, Decimal(30), 2)], "row_id bigint, product_bought bigint, "
                                                            "sales decimal(18,4), quantity int")
    products = spark.createDataFrame([(1, Decimal(20))], "row_id bigint, product_price decimal(18,4)")
    r = modeling.price_lines(lines, products).collect()[0]
    assert r.discount == 0.25 and r.profit == Decimal(-10)


def test_scraped_numbers(spark):
    df = spark.createDataFrame([("4.5 out of 5 stars", "1,234 ratings", "$1,299.00"),
                                ("x", "y", None), ("3", "5", "")], "a string, b string, c string")
    rows = df.select(first_token_number("a").alias("r"),
                     first_token_number("b", "bigint", drop_commas=True).alias("n"),
                     scraped_price("c").alias("p")).collect()
    assert (rows[0].r, rows[0].n, rows[0].p) == (4.5, 1234, 1299.0)
    assert (rows[1].r, rows[1].n, rows[1].p) == (None, None, -1.0)
    assert rows[2].p == -1.0


def test_social_counters(spark):
    values = ["1,234", "12K", "1.2K", "3.4M", "1.25K", "None", "abc", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.c for r in df.select(social_counter("v").alias("c")).collect()]
    assert got == [1234, 12000, 1200, 3400000, 1250, -1, None, 0]


def test_resolve_dates(spark):
    values = ["5h", "Mar 5", "March 5, 2021", "yesterday", "Feb 30", None, "Sept 5, 2021"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(resolve_dates("v", "2023-04-10").alias("d")).collect()]
    assert got == [dt.date(2023, 4, 10), dt.date(2023, 3, 5), dt.date(2021, 3, 5),
                   dt.date(2023, 4, 10), None, None, None]


def test_match_scores(spark):
    df = spark.createDataFrame([("Desk Lamp", "LED desk lamp"), ("Desk Lamp", "chair"),
                                ("Desk Lamp", "a a a a"), (None, "x")], "p string, l string")
    got = [r.s for r in df.select(cleaning.match_score("p", "l").alias("s")).collect()]
    assert got[:3] == [0.8, 0.2, 1.4] and got[3] is None


def test_description_cleaning(spark):
    df = spark.createDataFrame([(1, "<b>Soft</b>  cotton<br>shirt"), (2, "ＡＢ  x\ty"), (3, None)],
                               "page_id bigint, body string")
    got = {r.page_id: r.description for r in cleaning.clean_descriptions(df).collect()}
    assert got == {1: "Soft cotton shirt", 2: "AB x\ty", 3: None}


def test_register_locations(spark):
    locations = spark.createDataFrame(
        [(5, "A", "T1", "S1", "1", "West"), (7, "A", "T2", "S1", "2", "East"),
         (2, "A", "T3", None, None, "North")],
        "row_id bigint, country string, city string, state string, postal_code string, region string")
    extract = spark.createDataFrame(
        [("A", "T1", "S1", "1"), ("A", "T9", "S1", "9"), ("A", "T8", "S9", None),
         ("A", "T3", None, None), ("A", "T8", "S9", None)],
        "country string, city string, state string, postal_code string")
    rows = modeling.register_locations(extract, locations).orderBy("row_id").collect()
    assert [(r.row_id, r.city, r.region) for r in rows] == [(8, "T9", "East"), (9, "T8", "Unknown")]
