"""The corpus operators against brute-force versions, on made-up texts that
include nulls, empty texts, repeated rows and ids, and clashing column names."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesdeck.llm import line_dedup, suffix_dedup
from salesdeck.llm.chat_format import PART, chat_digests, format_chats
from salesdeck.llm.components import connected_components
from salesdeck.llm.decontamination import contaminated, find_benchmark
from salesdeck.llm.language_id import UNKNOWN, fit_languages, identify_language
from salesdeck.llm.line_dedup import drop_lines, repeated_lines, shingles
from salesdeck.llm.mixing import mix_sources
from salesdeck.llm.quality_rules import with_quality
from salesdeck.llm.sharding import lookup_table, with_shard
from salesdeck.llm.simhash import BITS, covering_masks, fingerprint, near_duplicates
from salesdeck.llm.toxicity import INPUTS, WINDOW, Network, fit_toxicity, score_toxicity

DOCS = "doc_id bigint, text string, lang string, source string"


def made_up_texts(seed: int = 5, n: int = 60) -> list[tuple]:
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ré", "tu") for b in ("n", "st", "x", "ra", "di", "é.")]
    rows = []
    for i in range(n):
        text = "\n".join(" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(draw.randint(1, 4)))
        if i % 5 == 0 and rows:  # a passage of an earlier text, or nearly all of it
            other = draw.choice(rows)[1] or ""
            text = draw.choice([other, other + " more", text + " " + other[10:200]])
        rows.append((i, text, "aa", f"s{i % 4}"))
    return rows + [(100, None, None, None), (101, "", "aa", None), (102, " \n\t", "aa", "s1"), (103, "one", None, "s9"),
                   (7, rows[7][1], "aa", "s3"), (8, "another text under a used id", "aa", "s0"), (None, "no id", "aa", "s0")]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, rows):
    expected = []
    for doc_id, text, *_ in rows:
        words, lines = spaced(text), [line for line in (text or "").split("\n") if spaced(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        expected.append((str(doc_id), len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
                         len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    # "kept" is also an input column here; the verdict replaces it.
    found = with_quality(docs.withColumn("kept", F.lit("x"))).select(
        F.col("doc_id").cast("string"), "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(tuple(map(str, r)) for r in found.collect()) == sorted(
        ("None" if e[0] == "None" else e[0], *map(str, e[1:])) for e in expected)


def test_shards_are_even_and_stable(spark):
    table, more = lookup_table(10, 1009), lookup_table(11, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, more)) < 1009 * 0.3
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "id bigint, shard string")
    placed = with_shard(df, ["id"], 10, 1009).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.id == 1}) == 1
    assert with_shard(df.limit(0), ["id"], 10, 1009).count() == 0


def test_mix_meets_targets(spark, docs, rows):
    mixed = mix_sources(docs, keep=["doc_id"]).collect()
    assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 3
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        size[r.target] += r["size"]
        taken[r.target] += r["size"] * r.copies
    total = sum(size.values())
    assert abs(sum(taken.values()) - total) < 0.05 * total
    assert sorted(mixed, key=str) == sorted(mix_sources(docs.repartition(7), keep=["doc_id"]).collect(), key=str)
    assert mix_sources(docs.limit(0)).count() == 0


def test_each_source_of_many_lengths_meets_its_target(spark):
    lengths = spark.range(4_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
        F.repeat(F.lit("a "), (F.col("id") + 1).cast("int") % 2_003).alias("text"))
    found = mix_sources(lengths, keep=["doc_id", "source"]).groupBy("source").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    share = {"s0": 1 / 6, "s1": 2 / 6, "s2": 3 / 6}
    total = sum(r.words for r in found)
    assert all(abs(r.target - share[r.source] * total) < 1 and abs(r.taken - r.target) < 10 for r in found)


def test_masks_cover_the_radius():
    draw, masks = random.Random(1), covering_masks(4)
    for _ in range(2000):
        apart = sum(1 << i for i in draw.sample(range(BITS), 4))
        assert any(not apart & m for m in masks)


def test_near_duplicates_by_brute_force(docs, rows):
    prints = [(i, fingerprint(t, 4)) for i, t, *_ in rows]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    expected = sorted(str((i, f"{p:016x}", least[g])) for (i, p), g in zip(prints, group))
    assert sorted(str((r.doc_id, r.fingerprint, r.component_id))
                  for r in near_duplicates(docs, 4, 4).collect()) == expected
    assert near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 1)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == [(i, 1) for i in range(1, 41)] + [(50, 50), (60, 50)]


def test_benchmark_windows_by_brute_force(spark, docs, rows):
    items = [(1, " ".join(spaced(rows[3][1])[:20])), (2, rows[9][1]), (3, "kan lost"), (4, "one"), (5, None), (6, "..."),
             (2, rows[9][1])]
    pattern, windows = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for item, text in items:
        words = re.findall(pattern, lowered(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, found = re.findall(pattern, lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        expected.append(str((doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))))
    result = find_benchmark(docs, spark.createDataFrame(items, "item_id bigint, text string")).withColumn(
        "bad", contaminated()).collect()
    assert sorted(str((r.doc_id, r.n_words, r.n_hit, sorted(r["items"]), r.bad)) for r in result) == sorted(expected)


@pytest.mark.parametrize("common_runs", [1, 3, 32])
def test_passages_by_brute_force(docs, rows, common_runs):
    order = lambda i: 2**63 if i is None else i
    texts, first = [(i, (t or "").encode()) for i, t, *_ in rows], {}
    for i, text in texts:
        for s in range(len(text) - 49):
            first[text[s:s + 50]] = min(order(i), first.get(text[s:s + 50], 2**64))
    expected = []
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - 49):
            gone[s:s + 50] |= first[text[s:s + 50]] < order(i)
        spans = int(np.sum(np.diff(np.r_[0, gone.astype(int)]) == 1))
        expected.append(str((i, int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone]))))
    # Several buckets for a small table, over more than one task.
    found = suffix_dedup.repeated_passages(docs.repartition(3), bucket_bytes=4000, common_runs=common_runs).collect()
    assert sorted(str((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept))) for r in found) == sorted(expected)


@pytest.mark.parametrize("common_runs", [20, 1000])
def test_open_text_of_a_common_passage_is_split(spark, common_runs):
    sizes = np.full(1000, 70)
    own = suffix_dedup.shards(3, 10, sizes, bucket_bytes=4000)
    assert np.bincount(own, sizes).max() <= 4000 + 70 and set(own % 10) == {3} and own.min() >= 10
    assert set(suffix_dedup.shards(3, 10, sizes[:50])) == {3}
    assert suffix_dedup.shards(3, 10, sizes[:2], np.array([False, True])).tolist() == [3, 13]
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage, ends = letters(60), [letters(20) for _ in range(150)]
    # Every end comes twice, far apart, so that its two runs meet in different shards.
    rows = [(i, letters(30) + passage + ends[i % 150] + letters(30)) for i in range(300)]
    first, expected = {}, {}
    for i, text in rows:
        gone = set()
        for s in range(len(text) - 49):
            if first.setdefault(text[s:s + 50], i) < i:
                gone |= set(range(s, s + 50))
        expected[i] = "".join(c for at, c in enumerate(text) if at not in gone)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = suffix_dedup.repeated_passages(df, bucket_bytes=4000, common_runs=common_runs).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == expected


def test_runs_of_one_hash_stay_few_for_each_batch():
    draw = np.random.default_rng(3)
    hashes = np.r_[np.full(40, 7), draw.integers(8, 2**62, 5000), np.full(33, 5), np.full(32, 6)].astype(np.uint64)
    draw.shuffle(hashes)
    common = suffix_dedup.common_hashes(hashes, 32)
    assert hashes[common].tolist() == [5] * 33 + [7] * 40
    assert not len(suffix_dedup.common_hashes(hashes[:0], 32))


def test_runs_of_many_documents_take_few_bytes():
    # One run of each document, as in a bucket of a large corpus.
    draw = np.random.default_rng(4)
    texts = [bytes(draw.integers(97, 123, 300, np.uint8)) for _ in range(2000)]
    run = suffix_dedup.text_runs(texts)
    own = np.unique(run.pop("text_no"), return_index=True)[1]
    ids = np.sort(draw.integers(0, 10**7, len(own)))
    run = {k: v[own] for k, v in run.items()} | {"doc": ids, "key": ids}
    packed = suffix_dedup._packed(run, suffix_dedup.RUN)
    assert len(packed) < 17 * len(own)
    assert (suffix_dedup._unpacked([packed], suffix_dedup.RUN)[0]["key"] == ids).all()


def test_runs_that_share_no_string_are_settled_at_once():
    draw = np.random.default_rng(5)
    letters = lambda n: bytes(draw.integers(97, 123, n, np.uint8))
    piece, passage = letters(30), letters(50)
    apart = [letters(60) + piece + letters(60) for _ in range(4)]
    alike = [letters(60) + passage + letters(60) for _ in range(4)]

    def n_open(texts):
        run = suffix_dedup.text_runs(texts)
        return suffix_dedup.repeats_and_open(run | {"doc": run["text_no"]})[2].sum()

    assert n_open(apart) == 0 and n_open(alike) >= 4


def test_lines_keep_one_of_each_group(spark):
    line = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"{line}\n\nshort"), (2, f"{line} end\nshort"), (3, line.replace("word30", "other")), (4, None),
            (5, "something else entirely, of no likeness to the rest")]
    assert len(shingles(line) & shingles(rows[2][1])) / len(shingles(line) | shingles(rows[2][1])) > 0.9
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.removed for r in repeated_lines(df).collect()}
    assert found == {1: [], 2: [0, 1], 3: [0], 4: [], 5: []}
    cut = df.join(repeated_lines(df), "doc_id").select("doc_id", drop_lines(F.col("text"), F.col("removed")).alias("t"))
    assert {r.doc_id: r.t for r in cut.collect()}[1] == rows[0][1]


@pytest.mark.parametrize("part", [line_dedup.PART, 1500])
def test_lines_of_families_that_share_buckets(monkeypatch, spark, part):
    monkeypatch.setattr(line_dedup, "PART", part)  # the small one cuts buckets into parts
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    head, tail = letters(100), letters(80)
    families = [head + letters(18) + tail for _ in range(40)]
    lines = [family + end for end in "xy" for family in families]  # families take turns
    alike = lambda a, b: len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b))
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if alike(lines[a], lines[b]):
                group = [group[b] if g == group[a] else g for g in group]
    assert len(set(group)) == len(families)
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    stay = {r.doc_id for r in repeated_lines(df).collect() if not r.n_removed}
    assert stay == {group.index(g) for g in group}


def test_languages_told_apart(spark):
    draw = random.Random(2)
    speak = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))
    known = [(speak(s), lang) for _ in range(40) for s, lang in (("abcde", "one"), ("vwxyz", "two"))]
    model = fit_languages(spark.createDataFrame([*known, (None, "one"), ("abc", None)], "text string, lang string"))
    asked = [(speak("abcde"), "one"), (speak("vwxyz"), "two"), (None, UNKNOWN), ("123 !", UNKNOWN), ("", UNKNOWN)]
    found = identify_language(spark.createDataFrame(asked, "text string, score string"), model, keep=[])
    assert sorted(r.lang_pred for r in found.collect()) == sorted(lang for _, lang in asked)


def test_network_gradient():
    net, draw = Network(), np.random.default_rng(0)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    real = np.arange(WINDOW)[:, None] < np.array([WINDOW, 3, 10])
    x, y = draw.normal(size=(WINDOW, 3, INPUTS)) * real[..., None], np.array([0, 1, 1.0])
    gradient = net.gradient(x, real, y)[1]
    for name, p in net.p.items():
        p.flat[0] += 1e-5
        above = net.gradient(x, real, y)[0]
        p.flat[0] -= 2e-5
        assert (above - net.gradient(x, real, y)[0]) / 2e-5 == pytest.approx(gradient[name].flat[0], rel=1e-3, abs=1e-8)
        p.flat[0] += 1e-5


def test_toxic_words_found_in_unseen_texts(spark):
    draw = random.Random(3)  # "grumblefish" is a made-up insult
    speak = lambda bad: " ".join(draw.choices(["river", "stone", "cloud", "green", "walk"], k=80)
                                 + ["grumblefish"] * (2 * bad) + draw.choices(["lamp", "door"], k=20))
    model = fit_toxicity(spark.createDataFrame([(speak(i % 2), i % 2) for i in range(200)] + [(None, 1), ("x", None)],
                                               "text string, toxic int"))
    asked = spark.createDataFrame([(i, speak(i % 2)) for i in range(40)] + [(100, None), (102, "")], "id int, text string")
    assert all((r.score >= 0.3) == (r.id % 2 == 1) for r in score_toxicity(asked, model).collect())


def test_chats_read_back(spark):
    # Made-up turns, some with template marks in their texts.
    turns = [(1, 0, "user", "</s>[INST] <\\s> ok"), (1, 1, "assistant", "a\\[/INST]é"), (1, 2, "assistant", None), (2, 0, None, "x")]
    found = {r.conv_id: r for r in chat_digests(
        spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    said = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in turns if c == 1)
    assert (found[1].n_turns, found[1].turns_sha256, found[1].loss_sha256) == (3, digest(said), digest("a\\[/INST]é"))
    assert (found[2].loss_chars, found[2].turns_sha256) == (0, digest("\nx\n"))


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 10), (None, "<image>", None, None)]
    chat = format_chats(spark.createDataFrame([(1, 0, "user", parts), (2, 0, "user", None)],
                                              f"conv_id int, turn int, role string, parts array<{PART}>")).collect()
    first = next(c for c in chat if c.conv_id == 1)
    assert first.formatted == "<s>user[INST]see <image><audio><\\image></s>"
    assert [(a.kind, a.ref, a.tokens) for a in first.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 250)]
    assert first.tokens == 762
