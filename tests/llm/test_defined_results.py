"""Clashing column names, parts that join to control strings, and the pipeline's stages on odd rows."""

import numpy as np
import pytest

import corpus_pipeline
from salesdeck.llm import language_id
from salesdeck.llm.chat_format import PART, format_chats, read_turns
from salesdeck.llm.language_id import gram_counts
from salesdeck.llm.quality_rules import with_quality
from salesdeck.llm.sharding import with_shard
from salesdeck.llm.suffix_dedup import BLOCK, FOUND, _dealt, _packed, _unpacked, shards

NAMES = ["row", "key", "m", "a.b", "_slot", "slot", "_place", "_copies", "copies", "toxicity", "_row_key", "size", "measures"]


@pytest.fixture()
def corpus(spark, scratch_dir):
    # Made up for the test: few words, one benchmark passage, toxic texts with a word of their own.
    passage = " ".join(f"b{i}" for i in range(13))
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(40)) + (" vile" * 5 if i % 4 == 0 else "")
    rows = [(i, text(i), "en", f"s{i % 3}") for i in range(1, 40)]
    rows += [(50, text(1), "en", "s0"), (51, passage, "en", None), (52, None, None, None), (53, "", "en", "s1"), (54, "", "en", "s1"),
             (1, text(1), "en", "s1"), (2, text(77), "en", "s2")]
    docs = spark.createDataFrame([(*r, *range(len(NAMES))) for r in rows],
                                 "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{n}` int" for n in NAMES))
    spark.createDataFrame([(i, 0, int(i % 4 == 0)) for i in range(1, 40)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return docs, scratch_dir


def test_stages_take_rows_of_any_kind(spark, corpus):
    docs, root = corpus
    kept = {name: stage(spark, docs, root) for name, stage in corpus_pipeline.STAGES}
    for name, found in kept.items():
        assert [c for c in found.columns if c != "shard"] == docs.columns, name
        assert dict(found.first().asDict(), shard=0)["a.b"] == 3
    ids = {name: sorted(r.doc_id for r in found.select("doc_id").collect()) for name, found in kept.items()}
    assert not {i for i in ids["toxicity"] if i < 50 and i % 4 == 0} and {1, 2, 3, 52, 53} <= set(ids["toxicity"])
    # One of each group, and of rows with one id and text; null and empty texts are one group.
    assert ids["near copies"] == sorted([*range(1, 40), 2, 51, 52])
    assert ids["benchmark decontamination"] == [i for i in sorted(r.doc_id for r in docs.collect()) if i != 51]
    assert set(ids["source mix"]) <= set(ids["sharding"]) and len(ids["sharding"]) == docs.count()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).collect() == [], name


def test_operators_keep_clashing_columns(spark):
    df = spark.createDataFrame([(1, "one two", *range(len(NAMES)))], "shard bigint, text string, " + ", ".join(f"`{n}` int" for n in NAMES))
    assert set(df.columns) <= set(with_quality(df).columns) and with_quality(df).first()["m"] == 2
    placed = with_shard(df, ["shard"], 4).first()
    assert placed["_slot"] == 4 and placed["slot"] == 5 and 0 <= placed["shard"] < 4


def test_control_strings_over_several_parts(spark):
    part = lambda text, kind="text": (kind, text, "ref", 1)
    # Made up for the test: marks cut in two, around a real image.
    parts = [part("<"), part("/s>"), part("<"), part("image>"), part(None, "image"), part("/s>"), part("<"), part(None, "image"), part("[INS"), part("T]")]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id bigint, turn int, role string, parts array<{PART}>")
    row = format_chats(turns)
    read = row.select(read_turns(row["formatted"]).alias("turns"), "attachments").first()
    assert [t.text for t in read.turns] == ["</s><image><image>/s><<image>[INST]"] and len(read.attachments) == 2


def test_shard_numbers_beyond_32_bits():
    bucket, buckets = 2_000_000_000, 2_100_000_000
    numbers = shards(bucket, buckets, np.full(30, 1_000_000))
    assert numbers.max() > 2**32
    columns = {"key": np.arange(30), "start": np.zeros(30), "count": np.ones(30), "open": 1 + numbers}
    assert (_unpacked([_packed(columns, FOUND)], FOUND)[0]["open"] == 1 + numbers).all()
    assert _dealt(numbers, columns, FOUND).schema == BLOCK and max(_dealt(numbers, columns, FOUND)["bucket"].to_pylist()) == numbers.max()


def test_long_texts_count_the_same_in_pieces(monkeypatch):
    text = "Où est la gare? " * 50
    whole = gram_counts(text)
    monkeypatch.setattr(language_id, "CHUNK", 7)
    assert (gram_counts(text) == whole).all()
