"""Removing passages that repeat a document with a smaller id, to the byte.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller id. Sorting all suffixes of a large corpus is out of
reach, so three steps leave little to sort:

1. every start of such a string is filed under the smallest hash among the
   ``GRAM``-byte pieces of its string. Equal strings have equal smallest hashes,
   wherever they stand, and neighbouring starts mostly share one: they form a
   run, which is one record;
2. under one hash, runs of equal text repeat the smallest document that has
   them. Different runs can share a string only if they agree on the ``SIDE`` bytes
   before the smallest piece or on those after it, as a string of ``LENGTH`` bytes
   has that many on one side at least. Only runs that agree with another document
   in this way stay open;
3. the text of open runs goes to shards by hash. Each shard sorts its suffixes by
   Larsson-Sadakane refinement down to ``LENGTH`` bytes, which tells the equal
   strings and the smallest document of each. A bucket with more open text than
   ``BUCKET_BYTES`` is dealt over several shards, and the strings of each, with
   their smallest documents, are then merged by 64-bit hash.

A passage that many documents hold would fill one hash with their runs. Hence a
hash that more than ``COMMON`` runs of one batch share is settled there as in step
3, and only the batch's distinct strings leave it, to be merged with those of other
batches and shards. Of one hash, a task never gets more than ``COMMON`` runs for
each batch of documents.

Records travel in binary blocks, one for each bucket and batch, and buckets grow
in number with the corpus, not in size. With many buckets hardly two runs of a
document share a block, so a record names its row by the document's id, which it
needs anyway. Only rows whose id may repeat have a hash of id and text for a key.

Defined results: a null text is empty; texts of less than ``LENGTH`` bytes stay
whole; documents of one id are not compared with each other, and a null id
counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.stored import stored
from salesdeck.llm.wordhash import SLICE, slices, span_hashes

LENGTH = 50
GRAM = 16
BUCKET_BYTES = 8_000_000  # of text for each bucket
COMMON = 128
SIDE = (LENGTH - GRAM) // 2
NO_SIDE, ANY_SIDE = 0, 255  # too few bytes there; the smallest piece occurs more than once
HASH_BITS = np.uint64(0xFFFFFF)  # kept of a hash, beside its bucket
ID_SLOTS = 1 << 12
PRIME, SPREAD = 2**31 - 1, 1_103_515_245

RUN = {"hash": "u4", "text": "u8", "left": "u1", "right": "u1", "doc": "i8", "key": "i8", "start": "i4", "count": "i4"}
FOUND = {"key": "i8", "start": "i4", "count": "i4", "open": "i8"}  # open: 1 + the shard of an open run, else 0
OPEN = {"doc": "i8", "key": "i8", "start": "i4", "count": "i4"}
FIRST = {"string": "u8", "doc": "i8", "key": "i8", "start": "i4"}
BY_BYTE = ("hash", "text", "doc", "key", "start", "count", "open")  # stored as all first bytes, then all second ones, and so on
BLOCK = pa.schema([("bucket", pa.int64()), ("data", pa.binary())])
BLOCK_DDL = "bucket bigint, data binary"
Columns = dict[str, np.ndarray]


def _packed(columns: Columns, kinds: dict[str, str], body: bytes = b"") -> bytes:
    """The columns and ``body``, compressed: most of their bytes are zeros or repeats.
    Beside a document's id, a key is stored as its difference from it, mostly 0."""
    if "doc" in kinds:
        columns = columns | {"key": columns["key"] ^ columns["doc"]}
    parts = [columns[name].astype(kind) for name, kind in kinds.items()]
    planes = [part.view(np.uint8).reshape(len(part), -1).T.tobytes() if name in BY_BYTE else part.tobytes()
              for name, part in zip(kinds, parts)]
    return zstandard.compress(len(parts[0]).to_bytes(8, "little") + b"".join(planes) + body, 1)


def _unpacked(blocks: Iterable[bytes], kinds: dict[str, str]) -> tuple[Columns, bytes]:
    """The rows of all blocks, and their bodies one after the other."""
    parts: dict[str, list[np.ndarray]] = {name: [np.empty(0, kind)] for name, kind in kinds.items()}
    bodies = []
    for packed in blocks:
        block = zstandard.decompress(packed)
        n, at = int.from_bytes(block[:8], "little"), 8
        for name, kind in kinds.items():
            size = n * int(kind[1:])
            column = np.frombuffer(block, np.uint8, size, at)
            at += size
            if name in BY_BYTE:
                column = np.ascontiguousarray(column.reshape(-1, n).T) if n else column
            parts[name].append(column.reshape(-1).view(kind))
        bodies.append(block[at:])
    columns = {name: np.concatenate(part) for name, part in parts.items()}
    if "doc" in kinds:
        columns["key"] ^= columns["doc"]
    return columns, b"".join(bodies)


def _dealt(bucket: np.ndarray, columns: Columns, kinds: dict[str, str]) -> pa.Table:
    """One block for each bucket."""
    if not len(bucket):
        return BLOCK.empty_table()
    order = np.argsort(bucket, kind="stable")
    numbers, cuts = np.unique(bucket[order], return_index=True)
    blocks = [_packed({k: v[own] for k, v in columns.items()}, kinds) for own in np.split(order, cuts[1:])]
    return pa.table([pa.array(numbers, pa.int64()), pa.array(blocks, pa.binary())], schema=BLOCK)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    code = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xD6E8FEB86659FD93)
    return code ^ (code >> np.uint64(31))


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``GRAM`` bytes from each start on."""
    code = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8):
        code = _joined(code[:-step], code[step:])
    return code


def _least_hashes(code: np.ndarray) -> np.ndarray:
    """For each start of a string of ``LENGTH`` bytes, its smallest piece hash."""
    for step in (1, 2, 4, 8, 16):
        code = np.minimum(code[:-step], code[step:])
    rest = LENGTH - GRAM + 1 - 32  # of the pieces in LENGTH bytes
    return np.minimum(code[:-rest], code[rest:])


def _matches(pieces: np.ndarray, begin: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the string from ``begin`` has a piece of hash ``least``, and how often."""
    at, times = begin.copy(), np.zeros(len(begin), np.int64)
    for step in range(LENGTH - GRAM + 1):
        same = pieces[begin + step] == least
        at[same] = begin[same] + step
        times += same
    return at, times


def text_runs(texts: list[bytes]) -> Columns:
    """``text_no``, ``start``, ``count``, ``hash``, ``text``, ``left`` and ``right`` of every run."""
    sizes = np.array([len(t) for t in texts])
    offsets, valid = np.cumsum(sizes) - sizes, np.maximum(0, sizes - LENGTH + 1)
    if not valid.any():
        return {k: np.empty(0, np.int64) for k in ("text_no", "start", "count")} | {
            k: np.empty(0, np.uint64) for k in ("hash", "text", "left", "right")}
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_no = np.repeat(np.arange(len(texts)), valid)
    start = np.arange(len(text_no)) - np.repeat(np.cumsum(valid) - valid, valid)
    at = offsets[text_no] + start
    pieces = _piece_hashes(data)
    least = _least_hashes(pieces)[at]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text_no[1:] != text_no[:-1])])
    count = np.diff(np.r_[first, len(least)])
    begin, end = at[first], at[first] + count + LENGTH - 1
    (piece, times), (last_piece, last_times) = (_matches(pieces, b, least[first]) for b in (begin, end - LENGTH))
    alone = (times == 1) & (last_times == 1) & (piece == last_piece)
    before, after = np.maximum(piece - SIDE, begin), np.minimum(piece + GRAM + SIDE, end)
    text, left, right = np.split(span_hashes(
        data, np.r_[begin, before, piece + GRAM], np.r_[end, piece, np.maximum(after, piece + GRAM)]), 3)
    sides = {name: np.where(alone, np.where(size == SIDE, code % np.uint64(ANY_SIDE - 1) + np.uint64(1), NO_SIDE), ANY_SIDE)
             for name, size, code in (("left", piece - before, left), ("right", after - piece - GRAM, right))}
    return {"text_no": text_no[first], "start": start[first], "count": count, "hash": least[first],
            # 48 bits are plenty beside the other hash and shrink the records.
            "text": text >> np.uint64(16)} | sides


def common_hashes(hashes: np.ndarray, most: int) -> np.ndarray:
    """The places of hashes that occur more than ``most`` times, equal ones together."""
    low = (hashes & np.uint64(0xFFFFF)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(low)[low] > most)  # few are left to sort
    _, own, n = np.unique(hashes[maybe], return_inverse=True, return_counts=True)
    by_hash = np.argsort(own, kind="stable")
    return maybe[by_hash[n[own[by_hash]] > most]]


def repeats_and_open(run: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which runs were compared, and which of them, in this order,
    repeat a smaller document whole or stay open."""
    order = np.lexsort((run["doc"], run["text"], run["hash"]))
    h, text, doc = (run[k][order] for k in ("hash", "text", "doc"))
    new_hash = np.r_[True, h[1:] != h[:-1]]
    new_text = new_hash | np.r_[True, text[1:] != text[:-1]]
    least = doc[new_text]  # document of each distinct text
    group = np.flatnonzero(new_hash[new_text])
    mixed = np.minimum.reduceat(least, group) != np.maximum.reduceat(least, group)
    whole = doc > least[np.cumsum(new_text) - 1]
    group = np.cumsum(new_hash) - 1
    unclear = np.flatnonzero(~whole & mixed[group])
    group, doc = group[unclear], doc[unclear]
    left, right = (run[k][order[unclear]] for k in ("left", "right"))
    is_open = np.zeros(len(order), bool)
    is_open[unclear] = (np.isin(group, group[left == ANY_SIDE]) | _agree(group, left, doc) | _agree(group, right, doc))
    return order, whole, is_open


def _agree(group: np.ndarray, side: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which runs have the same bytes at this side as another document's run of their group."""
    if not len(group):
        return np.zeros(0, bool)
    code = group * 256 + side
    order = np.lexsort((doc, code))
    new = np.r_[True, code[order][1:] != code[order][:-1]]
    first = np.flatnonzero(new)
    several = doc[order][first] != doc[order][np.r_[first[1:], len(order)] - 1]
    found = np.empty(len(order), bool)
    found[order] = several[np.cumsum(new) - 1]
    return found & (side != NO_SIDE)


def string_classes(data: np.ndarray) -> np.ndarray:
    """A number for each start, equal for equal strings of ``LENGTH`` bytes.

    Ranks of 8-byte prefixes are refined to twice the length at a time; starts
    whose prefix is already unique keep their rank and are not sorted again.
    """
    padded = np.concatenate([data, np.zeros(2 * LENGTH, np.uint8)])
    n = len(data)
    code = np.zeros(n, np.uint64)
    for k in range(8):
        code = code << np.uint64(8) | padded[k:k + n]
    order = np.argsort(code, kind="stable")
    new = np.r_[True, code[order][1:] != code[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]  # place of the group's first suffix
    # A prefix of LENGTH bytes is one of 32 and one that starts 18 further on.
    for shift in (8, 16, LENGTH - 32):
        size = np.bincount(rank, minlength=n)
        loose = np.flatnonzero(size[rank] > 1)
        if not len(loose):
            break
        ahead = np.where(loose + shift < n, rank[np.minimum(loose + shift, n - 1)], -1)
        by = np.lexsort((ahead, rank[loose]))
        group, ahead, loose = rank[loose][by], ahead[by], loose[by]
        new_group = np.r_[True, group[1:] != group[:-1]]
        new = new_group | np.r_[True, ahead[1:] != ahead[:-1]]
        place = np.arange(len(loose))
        begin = place[new_group][np.cumsum(new_group) - 1]
        rank = rank.copy()
        rank[loose] = group + place[new][np.cumsum(new) - 1] - begin
    return rank


def repeated_starts(runs: Columns, data: np.ndarray, split: bool = False) -> tuple[Columns, Columns]:
    """Stretches of starts in open runs whose string a smaller document has. If
    the runs are ``split`` over shards, also the other starts, as other shards
    may have their strings in smaller documents."""
    sizes = runs["count"].astype(np.int64) + LENGTH - 1
    run = np.repeat(np.arange(len(sizes)), runs["count"])
    within = np.arange(len(run)) - np.repeat(np.cumsum(runs["count"]) - runs["count"], runs["count"])
    at = (np.cumsum(sizes) - sizes)[run] + within
    string = string_classes(data)[at]
    doc = runs["doc"][run]
    order = np.lexsort((doc, string))
    new = np.r_[True, string[order][1:] != string[order][:-1]]
    later = np.empty(len(run), bool)
    later[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
    rest = np.flatnonzero(~later & split)
    first_starts = {"string": span_hashes(data, at[rest], at[rest] + LENGTH) if len(rest) else np.empty(0, np.uint64),
                    "doc": doc[rest], "key": runs["key"][run[rest]], "start": runs["start"][run[rest]] + within[rest]}
    run, within = run[later], within[later]
    first = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (np.diff(within) != 1)]) if len(run) else run
    return {"key": runs["key"][run[first]], "start": runs["start"][run[first]] + within[first],
            "count": np.diff(np.r_[first, len(run)]), "open": np.zeros(len(first), np.int32)}, first_starts


def shards(bucket: int, buckets: int, sizes: np.ndarray, common: np.ndarray | bool = False,
           bucket_bytes: int = BUCKET_BYTES) -> np.ndarray:
    """The shard of each open run of a bucket, by their bytes: the bucket itself,
    or numbers from ``buckets`` on if its text is too much for one or the run's
    hash is ``common``, so that other tasks have strings to merge with."""
    part = np.cumsum(sizes) // bucket_bytes
    return bucket + buckets * (part + 1) * ((part[-1:] > 0) | common)


def _pieces(data: dict[int, bytes], row: np.ndarray, runs: Columns) -> bytes:
    """The text of runs, each from its row of ``data``, one after the other."""
    return b"".join(data[r][s:s + c + LENGTH - 1] for r, s, c in zip(
        row.tolist(), runs["start"].tolist(), runs["count"].tolist()))


def repeated_firsts(starts: Columns) -> Columns:
    """The starts, of all shards, whose string a smaller document has."""
    order = np.lexsort((starts["doc"], starts["string"]))
    string, doc = starts["string"][order], starts["doc"][order]
    new = np.r_[True, string[1:] != string[:-1]]
    later = order[doc > doc[new][np.cumsum(new) - 1]]
    return {"key": starts["key"][later], "start": starts["start"][later],
            "count": np.ones(len(later), np.int32), "open": np.zeros(len(later), np.int32)}


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with compressed texts, which take less room on their way to other tasks."""
    pack = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = pa.array([pack.compress(_bytes(t.as_py())) for t in batch.column(1)], pa.binary())
        yield pa.record_batch([batch.column(0), texts, batch.column(2)], names=["doc_id", "text", "key"])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      bucket_bytes: int = BUCKET_BYTES, common_runs: int = COMMON) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept``, the bytes that remain, for every document."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    slot = F.pmod("doc_id", F.lit(ID_SLOTS))
    repeated = rows.groupBy("doc_id").count().where("count > 1").select(slot.alias("slot")).distinct().collect()
    may_repeat = F.col("doc_id").isNull() | slot.isin([r.slot for r in repeated if r.slot is not None])
    # Rows of one id and text lose the same bytes.
    key: Column = F.when(may_repeat, F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    keyed = rows.withColumn("key", key)

    def home(keys: np.ndarray) -> np.ndarray:
        """The bucket of rows, as in ``homes``; evenly spaced ids spread as well."""
        return keys % PRIME * SPREAD % PRIME % buckets

    def filed(run: Columns) -> pa.Table:
        bucket = (run["hash"] >> np.uint64(32)) % np.uint64(buckets)
        return _dealt(bucket, run | {"hash": run["hash"] & HASH_BITS}, RUN)

    def to_merge(firsts: Columns) -> pa.Table:
        return _dealt(-1 - (firsts["string"] % np.uint64(buckets)).astype(np.int64), firsts, FIRST)  # below 0, apart

    def settle_common(run: Columns, row: np.ndarray, texts: pa.Array) -> Iterator[pa.Table]:
        """What the batch tells about runs of common hashes, and a mark for each hash."""
        data = {r: _bytes(texts[r].as_py()) for r in np.unique(row).tolist()}
        size = np.cumsum(run["count"] + LENGTH - 1)
        for own in np.split(np.arange(len(row)), np.flatnonzero(np.diff(size // min(bucket_bytes, SLICE))) + 1):
            part = {k: run[k][own] for k in OPEN}
            found, firsts = repeated_starts(part, np.frombuffer(_pieces(data, row[own], part), np.uint8), True)
            yield _dealt(buckets + home(found["key"]), found, FOUND)
            yield to_merge(firsts)
        hashes = np.unique(run["hash"])
        yield filed({k: hashes if k == "hash" else np.zeros(len(hashes), np.int64) for k in RUN})

    def run_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).fill_null(2**63 - 1).to_numpy()
            keys = batch.column(2).to_numpy()
            done, parts = 0, []
            for part in slices(_bytes(t.as_py()) for t in batch.column(1)):
                run = text_runs(part)
                own = run.pop("text_no") + done
                done += len(part)
                parts.append(run | {"doc": doc[own], "key": keys[own], "row": own})
            if parts:
                run = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
                parts.clear()
                row = run.pop("row")
                common = common_hashes(run["hash"], common_runs)
                if len(common):
                    for table in settle_common({k: v[common] for k, v in run.items()}, row[common], batch.column(1)):
                        yield from table.to_batches()
                    run = {k: np.delete(v, common) for k, v in run.items()}
                yield from filed(run).to_batches()

    def compare(block: pa.Table) -> pa.Table:
        bucket = block["bucket"][0].as_py()
        if bucket < 0:  # strings to merge
            return block
        if bucket >= buckets:  # found within a batch
            return pa.table([pa.array([bucket - buckets] * len(block), pa.int64()), block["data"]], schema=BLOCK)
        run, _ = _unpacked((b.as_py() for b in block["data"]), RUN)
        mark = run["count"] == 0
        common = np.unique(run["hash"][mark])
        run = {k: v[~mark] for k, v in run.items()}
        if not len(run["hash"]):
            return BLOCK.empty_table()
        order, whole, unclear = repeats_and_open(run)
        is_common = np.isin(run["hash"][order], common)
        unclear |= is_common & ~whole
        told = whole | unclear
        found = {k: run[k][order[told]] for k in ("key", "start", "count")}
        is_open = np.zeros(len(found["key"]), np.int64)
        left = np.flatnonzero(unclear[told])
        is_open[left] = 1 + shards(bucket, buckets, found["count"][left].astype(np.int64) + LENGTH - 1,
                                   is_common[told][left], bucket_bytes)
        return _dealt(home(found["key"]), found | {"open": is_open}, FOUND)

    def by_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = table["key"].to_numpy()
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    def open_texts(texts: pa.Table, block: pa.Table) -> pa.Table:
        """The text of open runs, after their records."""
        found, _ = _unpacked((b.as_py() for b in block["data"]), FOUND)
        own = np.flatnonzero(found["open"])
        if not len(own) or not len(texts):
            return BLOCK.empty_table()
        keys, order = by_key(texts)
        row = order[np.searchsorted(keys, found["key"][own])]
        wanted, data = np.unique(row), {}
        for r in wanted.tolist():
            data[r] = zstandard.decompress(texts["text"][r].as_py())
        doc = texts["doc_id"].fill_null(2**63 - 1).to_numpy()[row]
        made = []
        by_bucket = np.argsort(found["open"][own], kind="stable")
        numbers, cuts = np.unique(found["open"][own][by_bucket], return_index=True)
        for part in np.split(by_bucket, cuts[1:]):
            at = own[part]
            records = {"doc": doc[part], **{k: found[k][at] for k in ("key", "start", "count")}}
            made.append(_packed(records, OPEN, _pieces(data, row[part], records)))
        return pa.table([pa.array(numbers - 1, pa.int64()), pa.array(made, pa.binary())], schema=BLOCK)

    def settle(block: pa.Table) -> pa.Table:
        runs, data = _unpacked((b.as_py() for b in block["data"]), OPEN)
        found, firsts = repeated_starts(runs, np.frombuffer(data, np.uint8), block["bucket"][0].as_py() >= buckets)
        return pa.concat_tables([_dealt(home(found["key"]), found, FOUND), to_merge(firsts)])

    def merge(block: pa.Table) -> pa.Table:
        if block["bucket"][0].as_py() >= 0:
            return block
        found = repeated_firsts(_unpacked((b.as_py() for b in block["data"]), FIRST)[0])
        return _dealt(home(found["key"]), found, FOUND)

    def cut(texts: pa.Table, block: pa.Table) -> pa.Table:
        found, _ = _unpacked((b.as_py() for b in block["data"]), FOUND)
        own = np.flatnonzero(found["open"] == 0)
        own = own[np.lexsort((found["start"][own], found["key"][own]))]
        keys = found["key"][own]
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        row_keys = texts["key"].to_numpy()
        low, high = np.searchsorted(keys, row_keys), np.searchsorted(keys, row_keys, "right")
        for r, (a, b) in enumerate(zip(low.tolist(), high.tolist())):
            data = zstandard.decompress(texts["text"][r].as_py())
            starts = found["start"][own[a:b]]
            ends = np.maximum.accumulate(starts + found["count"][own[a:b]] + LENGTH - 1)
            apart = np.flatnonzero(starts[1:] > ends[:-1]) + 1  # spans that touch are one
            begins, stops = starts[np.r_[0, apart]] if b > a else starts, ends[np.r_[apart - 1, -1]] if b > a else ends
            n_bytes.append(len(data))
            n_removed.append(int((stops - begins).sum()))
            n_spans.append(len(begins))
            kept.append(b"".join(data[s:e] for s, e in zip([0, *stops.tolist()], [*begins.tolist(), len(data)])))
        return pa.table({"doc_id": texts["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    runs = keyed.mapInArrow(run_blocks, BLOCK_DDL)
    compared = stored(runs.groupBy("bucket").applyInArrow(compare, BLOCK_DDL))
    found, strings = compared.where("bucket >= 0"), compared.where("bucket < 0")
    spread = F.pmod(F.pmod("key", F.lit(PRIME)) * SPREAD, F.lit(PRIME))
    squeezed = keyed.mapInArrow(_squeezed, "doc_id bigint, text binary, key bigint")
    homes = squeezed.withColumn("bucket", F.pmod(spread, F.lit(buckets))).groupBy("bucket")
    open_runs = homes.cogroup(found.groupBy("bucket")).applyInArrow(open_texts, BLOCK_DDL)
    settled = open_runs.groupBy("bucket").applyInArrow(settle, BLOCK_DDL).union(strings).groupBy("bucket").applyInArrow(
        merge, BLOCK_DDL)
    result = homes.cogroup(found.union(settled).groupBy("bucket")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return result.withColumnRenamed("doc_id", doc_id)
