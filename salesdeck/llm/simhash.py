"""Near-duplicate documents by SimHash fingerprints and covering masks.

A fingerprint has a bit for each of 64 votes over the hashes of a text's word
shingles. To find every pair within ``radius`` bits, each fingerprint goes to
2^(radius+1) - 1 tables, keyed by its bits under one mask per table. Bit
positions carry labels of radius+1 bits, and a mask keeps the positions whose
label has an odd overlap with the mask's number. Any ``radius`` labels leave a
number orthogonal to all of them, so a pair that differs in so few bits agrees
under some mask: no pair within the radius is missed.

Defined results: texts without words, null ones included, have fingerprint
zero and link like any other. Rows with the same id each keep their own
fingerprint. Equal fingerprints are one node, so groups of exact copies cost no
more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.components import connected_components
from salesdeck.llm.stored import stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, width: int) -> int:
    """The unsigned fingerprint of one text: bits set in over half of the
    XXH64 hashes of its ``width``-word shingles, repeats included."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only ASCII letters and spaces
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    last = min(width, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for low in range(0, len(words) - last, 65_536):  # bounds the memory that a very long text takes
        high = min(low + 65_536, len(words) - last)
        hashes = np.fromiter((hashed(joined[s:e], SEED) for s, e in zip(starts[low:high], ends[low + last:high + last])),
                             np.uint64, high - low)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    set_bits = (2 * votes > len(words) - last).astype(np.uint8)
    return int(np.packbits(set_bits, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, width: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` and ``_print``, the fingerprint as a signed long."""
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_print"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width) for t in batch.column(len(keep))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))],
                                             names=batch.schema.names)

    schema = rows.drop("_print").withColumn("_print", F.lit(0).cast("bigint")).schema
    return rows.mapInArrow(hashed, schema)


def covering_masks(radius: int) -> list[int]:
    """Masks of which any two fingerprints within ``radius`` bits share one."""
    numbers = 2 ** (radius + 1) - 1
    labels = [i % numbers + 1 for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2)
            for v in range(1, numbers + 1)]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; counted unsigned, as the count of a negative long is that of its magnitude."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever pairs within the radius connect, at most one
    for each member: a search that meets every member once."""
    links, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _apart(rest, at) <= radius
            if near.any():
                found = rest[near]
                links += [(int(at), int(x)) for x in found]
                queue.extend(found)
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, radius: int, column: str = "_print") -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of distinct
    fingerprints within ``radius`` bits."""
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks(radius)]
    keyed = prints.select(F.col(column).alias("x")).distinct().select(
        "x", F.posexplode(F.array(*[F.col("x").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "key"))
    buckets = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A bucket may go on in the next batch, so the last one waits."""
        held = [np.empty(0, np.int64)] * 3

        def links_of(x: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
            sizes, found = np.diff(cuts), []
            pairs = cuts[:-1][sizes == 2]
            near = pairs[_apart(x[pairs], x[pairs + 1]) <= radius]
            for low, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
                found += _spanning_links(x[low:low + size], radius)
            more = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[near], more[:, 0]])),
                                               pa.array(np.concatenate([x[near + 1], more[:, 1]]))], names=["a", "b"])

        for batch in batches:
            x, mask, key = (np.concatenate([h, c.to_numpy(zero_copy_only=False).astype(np.int64)])
                            for h, c in zip(held, batch.columns))
            cuts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])]) if len(x) else []
            if len(cuts):
                yield links_of(x, np.asarray(cuts))
                held = [c[cuts[-1]:] for c in (x, mask, key)]
        if len(held[0]) > 1:
            yield links_of(held[0], np.array([0, len(held[0])]))

    return buckets.mapInArrow(linked, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, width: int, radius: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links reach, for every document.

    ``component`` tells components apart even where all their ids are null.
    """
    prints = stored(with_fingerprint(docs, width, text, [doc_id]))
    roots = connected_components(near_links(prints, radius)).toDF("_print", "component")
    # One row for each distinct fingerprint decides; its copies then look it up.
    first = (prints.groupBy("_print").agg(F.min(doc_id).alias("first")).join(roots, "_print", "left")
             .withColumn("component", F.coalesce("component", "_print")))
    named = first.join(first.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return prints.join(named.select("_print", "component_id", "component"), "_print").select(
        doc_id, F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id", "component")
