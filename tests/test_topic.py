"""Compaction of a lake topic: the same lines before, during and after it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesdeck.sources import topic as topics
from salesdeck.sources.topic import LakeTopic


def _lines(spark, low, high):
    return spark.range(low, high, 1, 4).select(F.format_string("line %s é", F.col("id") % 50).alias("value"),
                                               F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")).alias("ingest_date"))


def _content(topic):
    return sorted(map(tuple, topic.read().collect()))


def _counts(topic):
    return {r.ingest_date: r["count"] for r in topic.files().groupBy("ingest_date").count().collect()}


def test_compaction_keeps_every_line(spark, scratch_dir):
    topic = LakeTopic(spark, f"{scratch_dir}/orders")
    assert topic.read().collect() == [] and topic.compact() == 0
    for low in (0, 100, 200):
        topic.land(_lines(spark, low, low + 100))
    want = _content(topic)
    opened = topic.read()
    assert len(want) == 300 and min(_counts(topic).values()) >= 3
    assert topic.compact() == 3 and set(_counts(topic).values()) == {1}
    assert _content(topic) == want == sorted(map(tuple, opened.collect()))  # both versions stay readable
    topic.remove_replaced()
    assert _content(topic) == want and topic.compact() == 0
    again = LakeTopic(spark, f"{scratch_dir}/orders")  # a later run
    again.land(_lines(spark, 300, 303))
    assert again.compact() == 3
    again.remove_replaced()  # leaves the files of the earlier run alone
    assert len(_content(topic)) == 303 and _content(topic) == _content(again)


def test_a_stop_before_the_switch_changes_nothing(spark, scratch_dir, monkeypatch):
    topic = LakeTopic(spark, f"{scratch_dir}/orders")
    for low in (0, 100):
        topic.land(_lines(spark, low, low + 100))
    want = _content(topic)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(topics, "publish_version", stop)
        with pytest.raises(KeyboardInterrupt):
            topic.compact()
        with pytest.raises(KeyboardInterrupt):
            topic.land(_lines(spark, 200, 300))
    assert _content(topic) == want
    assert topic.compact() == 3 and _content(topic) == want


def test_large_days_keep_several_large_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(topics, "MERGE_BELOW", 500)
    topic = LakeTopic(spark, f"{scratch_dir}/orders")
    for low in range(0, 1600, 400):
        topic.land(_lines(spark, low, low + 400))
    want = _content(topic)
    topic.compact()
    assert _content(topic) == want and min(_counts(topic).values()) > 1 and topic.compact() == 0
