"""Texts that a lenient or length-limited JSON reader would get wrong."""

import datetime as dt
import json

from pyspark.sql import functions as F

from salesdeck.functions.json import parse_json
from salesdeck.operators.decode import explode_feed, unwrap_json_string
from salesdeck.operators.modeling import value_weights
from salesdeck.operators.profiling import cardinalities
from salesdeck.plans.ingest import document_landing
from tests.tables import change_line, review_doc


def test_only_one_whole_json_object_parses(spark):
    # Made up for the test: one valid message and five broken ones.
    texts = ['{"a": "x"}', '{"a": "x"} more', "{'a': 'x'}", '{"a": "x"}{"a": "y"}', '{"a": "x"', '{"a": "x"}, {"a": "y"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.v for r in df.orderBy("i").select(parse_json("t", "a string").alias("p")).select("p.a").toDF("v").collect()] \
        == ["x", None, None, None, None, None]


def test_long_strings_survive(spark):
    long = spark.range(1).select(F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}')).alias("t"))
    assert long.select(F.length(parse_json("t", "a string")["a"])).first()[0] == 21_000_000


def test_change_lines_must_be_one_string(spark):
    lines = [json.dumps("a"), '{"a": 1}', '"a", "b"']
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    assert sorted(str(r[0]) for r in df.select(unwrap_json_string("line")).collect()) == ["None", "None", "a"]


def test_text_cannot_close_the_list_it_is_read_in(spark):
    # Made up for the test: none of these is one JSON value.
    texts = ['{"a": "x"}] not json', '{"a": "x"}]', '{"a": "x"},{"_seal":1}]', '{"a": "x"},{"_seal":1}] {', '"abc"] junk',
             '"abc","1"]', '"abc"],', "", " ", "]", "[]", "null", "5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(parse_json("t", "a string").isNotNull() | unwrap_json_string("t").isNotNull()).collect() == []
    order = {"order_id": "o", "order_details": [{"sales": "1"}]}
    feed = spark.createDataFrame([(json.dumps(order),), (json.dumps(order) + "] not json",)], "value string")
    assert explode_feed(feed).count() == 1


def test_messages_are_parsed_once(spark):
    plan = explode_feed(spark.createDataFrame([("{}",)], "value string"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_feed_numbers_and_dates_need_their_form(spark):
    line = {"sales": "10d", "quantity": "2", "discount": "0.1f", "profit": "1e1"}
    value = json.dumps({"order_id": "o", "order_date": "2021", "ship_date": "2021-02-03", "order_details": [line]})
    row = explode_feed(spark.createDataFrame([(value,)], "value string")).first()
    assert (row.sales, row.quantity, row.discount, int(row.profit)) == (None, 2, None, 10)
    assert (row.order_date, row.ship_date) == (None, dt.date(2021, 2, 3))


def test_weights_round_half_to_even_once(spark):
    df = spark.createDataFrame([("a",)] * 1 + [("b",)] * 3, "v string")
    assert {r.value: r.slots for r in value_weights(df, "s", "v", 2).collect()} == {"a": 0, "b": 2}


def test_empty_table_has_a_row_for_each_column(spark):
    rows = cardinalities(spark.createDataFrame([], "a int, b string")).collect()
    assert sorted(map(tuple, rows)) == [("a", 0, 0), ("b", 0, 0)]


def test_deleted_documents_do_not_land(spark):
    day = dt.datetime(2021, 5, 1)
    kept, gone = review_doc("1", "p", "text"), review_doc("2", "p", "text")
    log = spark.createDataFrame([
        ("reviews", day, change_line(kept)), ("reviews", day, change_line(gone)),
        ("reviews", day + dt.timedelta(days=1), change_line(gone, "delete"))],
        "topic string, ingest_ts timestamp_ntz, line string")
    assert [r.line for r in document_landing(log).collect()] == [change_line(kept)]
