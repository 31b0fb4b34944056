"""Fuzzy line deduplication by MinHash.

Lines are equal enough when the sets of their character shingles have a
Jaccard similarity of ``SIMILARITY``. Each distinct line gets a MinHash
signature, cut into bands that meet with a probability of over 99 % at that
similarity. All lines of a band's bucket are compared; a large bucket is cut into
parts, and every two parts meet in a task of their own. There, lines whose sketches
of ``SKETCH`` bytes agree in too few places are far apart, and exact shingle sets
decide about the others. Of all lines that similar pairs connect, the first one in the order
of document ids and line numbers stays.

Defined results: lines without a word stay, as they only space the text; a null
text is one such line. Lines shorter than a shingle are one shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.components import connected_components
from salesdeck.llm.stored import stored
from salesdeck.llm.words import WORD

SIMILARITY = 0.8
SHINGLE = 8
BANDS, ROWS = 8, 3
CHUNK = 1_000_000  # characters hashed at once; a longer line is a chunk of its own
SKETCH = 64  # MinHash values of one byte each
AGREE = 40  # places where two sketches must agree; over 99.9 % of lines at ``SIMILARITY`` do
PART = 250_000  # characters in a part of a bucket; two parts are compared at once



def _draws(seed: int, n: int) -> list[tuple[np.uint32, np.uint32]]:
    draw = np.random.default_rng(seed)
    factors = draw.integers(1, 2**31, n, np.uint32) * np.uint32(2) + np.uint32(1)
    return list(zip(factors, draw.integers(0, 2**32, n, np.uint32)))


_BAND_DRAWS, _SKETCH_DRAWS = _draws(11, BANDS * ROWS), _draws(12, SKETCH)


def _least_hashes(lines: list[str], draws: list[tuple[np.uint32, np.uint32]]) -> Iterator[np.ndarray]:
    """For each draw, the smallest hash among the shingles of each line."""
    sizes = np.array([max(len(line), SHINGLE) for line in lines])
    text = "".join(line.ljust(SHINGLE, "\0") for line in lines).encode("utf-32-le", "surrogatepass")
    code = np.frombuffer(text, np.uint32)
    for step in (1, 2, 4):  # hashes of 2, 4 and 8 characters
        code = (code[:-step] * np.uint32(0x9E3779B1) ^ code[step:]) * np.uint32(0x85EBCA6B)
        code ^= code >> np.uint32(15)
    starts = np.cumsum(sizes) - sizes
    cuts = np.stack([starts, starts + sizes - SHINGLE + 1], 1).ravel()
    code = np.append(code, np.uint32(0))
    for factor, mask in draws:
        yield np.minimum.reduceat((code ^ mask) * factor, cuts)[::2]


def sketches(lines: list[str]) -> np.ndarray:
    """``SKETCH`` bytes for each line; similar lines agree in most of them."""
    parts = [np.stack([(least >> np.uint32(8)).astype(np.uint8) for least in _least_hashes(chunk, _SKETCH_DRAWS)], 1)
             for chunk in _chunks(lines)]
    return np.concatenate(parts)


def band_keys(lines: list[str]) -> np.ndarray:
    """One 64-bit key for each line and band."""
    keys = np.zeros((len(lines), BANDS), np.uint64)
    for k, least in enumerate(_least_hashes(lines, _BAND_DRAWS)):
        band = keys[:, k // ROWS]
        band += least
        band *= np.uint64(0x9E3779B97F4A7C15)
        band ^= band >> np.uint64(31)
    return keys.view(np.int64)


def _chunks(lines: list[str]) -> Iterator[list[str]]:
    low = size = 0
    for high, line in enumerate(lines):
        if size + len(line) > CHUNK and high > low:
            yield lines[low:high]
            low, size = high, 0
        size += len(line) + SHINGLE
    if low < len(lines):
        yield lines[low:]


def shingles(line: str) -> set[str]:
    return {line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def similar(x: set[str], y: set[str]) -> bool:
    """Whether the Jaccard similarity of two shingle sets reaches ``SIMILARITY``."""
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return False
    both = len(x & y)
    return both >= SIMILARITY * (len(x) + len(y) - both)


def spanning_links(lines: Iterable[tuple[int, str]]) -> list[tuple[int, int]]:
    """Links that connect whatever similar pairs connect, at most one for each
    line: a search that meets every line once."""
    ids, texts = zip(*lines)
    sets: list[set[str] | None] = [None] * len(ids)
    sketch = sketches(list(texts)) if len(ids) > 8 else None  # a few lines are compared as fast without

    def shingled(i: int) -> set[str]:
        if sets[i] is None:
            sets[i] = shingles(texts[i])
        return sets[i]

    links, rest = [], np.arange(len(ids))
    while len(rest) > 1:
        queue, rest = [int(rest[-1])], rest[:-1]
        while queue and len(rest):
            at = queue.pop()
            maybe = np.arange(len(rest)) if sketch is None else np.flatnonzero(
                np.count_nonzero(sketch[rest] == sketch[at], axis=1) >= AGREE)
            near = [k for k in maybe.tolist() if similar(shingled(at), shingled(int(rest[k])))]
            found = rest[near].tolist()
            links += [(ids[at], ids[i]) for i in found]
            queue += found
            rest = np.delete(rest, near)
    return links


def _lines(docs: DataFrame, text: str, *columns: Column) -> DataFrame:
    split = F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n", -1)
    whole = docs.select(*columns, split.alias("lines"))  # numbers rows before they become lines
    rows = whole.select(*[c for c in whole.columns if c != "lines"], F.posexplode("lines").alias("line_no", "line"))
    return rows.withColumn("line_id", F.when(F.col("line").rlike(WORD), F.xxhash64("line")))


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct lines (``line_id``, ``line``)
    that connect what all similar pairs in the buckets connect."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in _chunks(batch.column(1).to_pylist()):
                keys = band_keys(chunk)
                ids = batch.column(0).slice(done, len(chunk)).to_numpy()
                done += len(chunk)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, BANDS)), pa.array(np.repeat([len(line) for line in chunk], BANDS), pa.int32()),
                    pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(chunk))), pa.array(keys.ravel())],
                    names=["line_id", "size", "band", "key"])

    buckets = lines.select("line_id", "line").mapInArrow(keyed, "line_id bigint, size int, band int, key bigint")
    in_bucket = Window.partitionBy("band", "key")
    # Close lines meet in several bands: buckets of the same lines are compared once.
    met = buckets.select(
        "line_id", F.count("*").over(in_bucket).alias("n"),
        F.bit_xor(F.xxhash64("line_id")).over(in_bucket).alias("bucket"),
        F.floor(F.sum("size").over(in_bucket) / PART + 1).alias("parts"),
    ).where("n > 1").select("line_id", "bucket", "parts").distinct()
    own = F.pmod("line_id", "parts")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: F.xxhash64(
        "bucket", "parts", F.least(own, part), F.greatest(own, part)))
    blocks = met.join(lines, "line_id").select(F.explode(meetings).alias("block"), "line_id", "line")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
            ends = np.array(links, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        links: list[tuple[int, int]] = []
        for _, block in groupby(rows, lambda row: row[0]):
            links += spanning_links(row[1:] for row in block)
            if len(links) > 10_000:
                yield batch_of(links)
                links = []
        yield batch_of(links)

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(linked, "a bigint, b bigint")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and ``removed``, the numbers (from 0)
    of the lines to drop, for every document. ``drop_lines`` applies them."""
    places = stored(_lines(docs, text, F.monotonically_increasing_id().alias("row"),
                           F.col(f"`{doc_id}`").alias("doc_id")).drop("line"))
    distinct = _lines(docs, text).where("line_id IS NOT NULL").groupBy("line_id").agg(F.min("line").alias("line"))
    roots = connected_components(similar_lines(distinct)).toDF("line_id", "root")
    place = F.struct("doc_id", "row", "line_no")
    first = places.where("line_id IS NOT NULL").groupBy("line_id").agg(
        F.min(place).alias("first"), F.count("*").alias("n")).join(roots, "line_id", "left").withColumn(
        "root", F.coalesce("root", "line_id"))
    groups = first.groupBy("root").agg(F.min("first").alias("stays"), F.sum("n").alias("n")).where("n > 1")
    decided = first.select("line_id", "root").join(groups, "root").select("line_id", "stays")
    dropped = places.join(decided, "line_id").where(place != F.col("stays")).groupBy("row").agg(
        F.sort_array(F.collect_list("line_no")).alias("removed"))
    return (places.groupBy("row", "doc_id").agg(F.count("*").alias("n_lines")).join(dropped, "row", "left")
            .withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
            .select(F.col("doc_id").alias(doc_id), "n_lines", F.size("removed").cast("bigint").alias("n_removed"),
                    "removed"))


def drop_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines numbered in ``removed``."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(removed, i)), "\n")
