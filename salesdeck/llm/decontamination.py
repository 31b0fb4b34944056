"""Finding benchmark passages in training documents.

Each benchmark item is cut into windows of ``width`` consecutive words; an item
of fewer words is one window. Finding a window is a set join on its word
shingles with full containment, for which one shingle is a sufficient prefix:

1. one scan of the documents keeps the occurrences of benchmark shingles, with
   the words around them. A bitmap of fixed size drops nearly all others;
2. shingles are ordered by how often the corpus has them, and each window joins
   on its rarest one only. A window with a shingle that never occurs is out;
3. the shingle's place in the window fixes where the window would start, and a
   start or an end outside the document is out;
4. the words themselves are compared.

Defined results: a null or empty text has no words and is clean; an item
without words has no windows; repeated items each count; documents of one id
are judged apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from salesdeck.llm.stored import stored
from salesdeck.llm.wordhash import Words, slices

SHINGLE = 4
FILTER_BITS = 26

# Words are ASCII letters and digits and everything outside ASCII.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

WINDOWS = "item_id {id}, window string, length int, shingles array<struct<hash:bigint,place:int,size:int>>"
SCANNED = ("doc_id {id}, n_words bigint, pieces array<struct<start:int,words:string>>, "
           "hits array<struct<piece:int,place:int,hash:bigint>>")


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield (text.as_py() or "").encode("utf-8", "replace").lower()


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Every window of the columns ``item_id`` and ``text``, with its shingles."""
    schema = WINDOWS.format(id=dict(items.dtypes)["item_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                words = Words([text], WORD_BYTES)
                n = len(words.hashes)
                length = min(width, n)
                size = min(SHINGLE, n)
                hashes = words.shingles(size)[1].view(np.int64).tolist() if n else []
                rows += [{"item_id": item, "window": words.text(at, at + length), "length": length, "shingles": [
                    {"hash": hashes[at + k], "place": k, "size": size} for k in range(length - size + 1)]}
                    for at in range(n - length + 1 if n else 0)]
            yield from pa.Table.from_pylist(rows, schema=target).to_batches()

    target = _arrow(schema)
    return items.select("item_id", "text").mapInArrow(cut, schema)


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each value of the low bits of ``hash``. At most a row for each
    64 bits of the bitmap comes to the driver, whatever the number of hashes."""
    slot = F.col("hash").bitwiseAND(F.lit(2**FILTER_BITS - 1))
    rows = hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(2**(FILTER_BITS - 6), np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def scan(docs: DataFrame, bitmap: np.ndarray, sizes: list[int], width: int) -> DataFrame:
    """The benchmark shingles of each document and the words around them."""
    schema = SCANNED.format(id=dict(docs.dtypes)["doc_id"])
    target = _arrow(schema)
    low = np.uint64(2**FILTER_BITS - 1)

    def found(words: Words) -> tuple[np.ndarray, np.ndarray]:
        places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for size in sizes:
            at, h = words.shingles(size)
            slot = h & low
            hit = (bitmap[slot >> np.uint64(6)].view(np.uint64) >> (slot & np.uint64(63))) & np.uint64(1) > 0
            places.append(at[hit])
            hashes.append(h[hit])
        at, h = np.concatenate(places), np.concatenate(hashes)
        order = np.argsort(at, kind="stable")
        return at[order], h[order].view(np.int64)

    def rows(texts: list[bytes]) -> Iterator[dict]:
        words = Words(texts, WORD_BYTES)
        at, hashes = found(words)
        cuts = np.searchsorted(at, words.first)
        for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            pieces, hits, end = [], [], -1
            for place, h in zip(at[cuts[k]:cuts[k + 1]].tolist(), hashes[cuts[k]:cuts[k + 1]].tolist()):
                # A window around this shingle lies within these words.
                if not pieces or place - width > end:
                    pieces.append([max(int(a), place - width), 0])
                end = pieces[-1][1] = min(int(b), place + width)
                hits.append({"piece": len(pieces) - 1, "place": place - int(a), "hash": h})
            yield {"n_words": int(b - a), "hits": hits,
                   "pieces": [{"start": s - int(a), "words": words.text(s, e)} for s, e in pieces]}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [row for part in slices(_texts(batch.column(1))) for row in rows(part)]
            for row, doc in zip(made, batch.column(0).to_pylist()):
                row["doc_id"] = doc
            yield from pa.Table.from_pylist(made, schema=target).to_batches()

    return docs.select("doc_id", "text").mapInArrow(scanned, schema)


def occurrences(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """``row``, ``start``, ``length`` and ``window`` of every occurrence."""
    hits = scanned.select("row", "n_words", F.inline("hits"))
    seen = hits.groupBy("hash").agg(F.count("*").alias("seen"))
    shingles = windows.select("window", "length", "shingles").distinct().select(
        "window", "length", F.inline("shingles"))
    prefix = (shingles.join(seen, "hash", "left").groupBy("window", "length")
              .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "hash", "place")).alias("p"))
              .where("p.seen > 0").select("window", "length", "p.hash", F.col("p.place").alias("offset")))
    start = F.col("place") - F.col("offset")
    candidates = (hits.join(prefix, "hash").withColumn("start", start)
                  .where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words")))
                  .groupBy("row", "piece").agg(F.collect_set(F.struct("start", "length", "window")).alias("all")))
    pieces = scanned.select("row", F.posexplode("pieces").alias("piece", "at"))

    def exact(words: Column) -> Column:
        return F.filter("all", lambda c: F.array_join(
            F.slice(words, c["start"] - F.col("at.start") + 1, c["length"]), " ") == c["window"])

    # The one-element transform splits a piece once for all its candidates.
    return candidates.join(pieces, ["row", "piece"]).select("row", F.inline(
        F.transform(F.array(F.split("at.words", " ")), exact)[0]))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 13, doc_id: str = "doc_id",
                   text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window)
    and ``items`` (ids of items with occurring windows) for every document.

    ``row`` numbers the documents, which may share an id.
    """
    items = benchmark.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    windows = stored(item_windows(items, width))
    shingles = windows.select(F.inline("shingles"))
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    scanned = stored(scan(rows, _bitmap(shingles), sizes, width)
                     .withColumn("row", F.monotonically_increasing_id()))
    found = stored(occurrences(scanned, windows))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))), start,
        lambda acc, s: F.struct((acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["end"]))).alias("n"),
                                F.greatest(acc["end"], s["end"]).alias("end")), lambda acc: acc["n"])
    hit = found.groupBy("row").agg(covered.cast("bigint").alias("n_hit"))
    of_items = found.select("row", "window").distinct().join(
        windows.select("window", "item_id").distinct(), "window").groupBy("row").agg(
        F.collect_set("item_id").alias("items"))
    return (scanned.select("row", "doc_id", "n_words").join(hit, "row", "left").join(of_items, "row", "left")
            .select("row", F.col("doc_id").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast(dict(of_items.dtypes)["items"])).alias("items")))


def contaminated(share: int = 20) -> Column:
    """Hit words make up at least one in ``share`` of the document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
