"""The prefix trie against a plain trie of Python dictionaries."""

import hashlib
import random

import numpy as np
import pytest

from salesdeck.llm.prefix_trie import SlotTable, prefix_trie, trie_report


def plain_trie(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of the report, by brute force."""
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, convs in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        childless = [p for p in below if not any(q[:-1] == p for q in nodes if q)]
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(path))
        rows.add((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs),
                  sum(q[:-1] == path for q in nodes if q), len(childless),
                  sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


# Made up for the test: few different turns, so that conversations share many prefixes.
def conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    said = {i * 7 - 20: [(draw.choice(["user", ""]), draw.choice(["", "a", "bb", "é€𝄞"])) for _ in range(draw.randrange(6))]
            for i in range(n)}
    return said | {1000 + i: [("user", "hi"), ("assistant", "yes")] * 4 for i in range(n // 3)}


@pytest.mark.parametrize("shard", [1, 3, 10_000])
def test_matches_a_plain_trie(spark, shard):
    said = conversations(shard, 60)
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, shard string")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id bigint")
    nodes, ends = prefix_trie(turns, ids, shard)
    want = plain_trie(said)
    assert {tuple(r) for r in nodes.drop("a", "b").collect()} == {row[:7] for row in want}
    assert ends.count() == len(said)
    if shard > 3:
        report = trie_report(turns, ids).collect()
        assert len(report) == len(want) and {tuple(r) for r in report} == want


def test_repeated_turns_long_texts_and_no_rows(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    assert trie_report(spark.createDataFrame([], schema)).collect() == []
    long = "x" * 300_000
    rows = [(1, 0, "user", long), (1, 0, "user", long), (2, 0, "user", long), (None, 0, "user", "lost")]
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in trie_report(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 0): (2, 300_000), (1, 1): (2, 300_000), (1, 2): (1, 0)}


def test_a_conversation_may_span_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        said = conversations(5, 20)
        turns = spark.createDataFrame([(c, i, r, t) for c, turns in said.items() for i, (r, t) in enumerate(turns)],
                                      "conv_id bigint, turn int, role string, text string")
        report = trie_report(turns, spark.createDataFrame([(c,) for c in said], "conv_id bigint"))
        assert {tuple(r) for r in report.collect()} == plain_trie(said)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.slots) == list(range(4000))
    assert (table.find(keys[:4000]) == table.slots).all() and (table.find(keys[4000:]) == -1).all()
    assert len(SlotTable(keys[:0]).find(keys)) == 5000
