"""How far the vocabulary of each source lies from the others of its language.

Tasks count terms with Arrow: texts are lower-cased and split at once, terms are
dictionary-encoded and counted by hash, and only the counts leave the task. Spark
merges them. The terms of a language are then dealt to shards, each a matrix of
counts by source and term, whose divergences are summed over the shards.

The divergence of a share p from a share q is (p - q)^2 / q, in whole billionths.
Defined results: null texts, languages and sources are empty strings; a source
without terms has the same share of every term; ties rank by the item's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.batches import pieces
from salesdeck.llm.stored import stored

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # terms are ASCII letters and anything beyond ASCII
SHARD_TERMS = 5_000
MERGE = 1_000_000  # counts that a task collects before it adds them up
MATRIX = 2_000_000  # counts compared at once
COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _count_terms(batch: pa.RecordBatch) -> list[pa.Table]:
    """Occurrences and documents of each term by language and source. An empty
    term without occurrences stands for each source, as some have no term."""
    lang, source = (batch.column(i).fill_null("").dictionary_encode() for i in (0, 1))
    split = pc.split_pattern_regex(pc.ascii_lower(batch.column(2).fill_null("")), pattern=BETWEEN_TERMS)
    term = pc.list_flatten(split).dictionary_encode()
    by_text = pa.table({"row": pc.list_parent_indices(split), "term": term.indices}).group_by(
        ["row", "term"], use_threads=False).aggregate([([], "count_all")])
    counts = pa.table({"lang": lang.indices.take(by_text["row"]), "source": source.indices.take(by_text["row"]),
                       "term": by_text["term"], "n": by_text["count_all"]}).group_by(
        ["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    seen = pa.table({"lang": lang.indices, "source": source.indices}).group_by(
        ["lang", "source"], use_threads=False).aggregate([])

    def named(rows: pa.Table, terms: pa.Array, n: pa.Array, docs: pa.Array) -> pa.Table:
        return pa.table([lang.dictionary.take(rows["lang"].combine_chunks()),
                         source.dictionary.take(rows["source"].combine_chunks()), terms, n, docs],
                        names=["lang", "source", "term", "n", "docs"])

    found = named(counts, term.dictionary.take(counts["term"].combine_chunks()), counts["n_sum"], counts["count_all"])
    none = pa.array(np.zeros(len(seen), np.int64))
    return [found.filter(pc.not_equal(found["term"], "")), named(seen, pa.array([""] * len(seen), pa.string()), none, none)]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of all batches, added up within the task as far as memory allows."""
    kept, size = [], 0
    for batch in pieces(batches, 2):
        kept += _count_terms(batch)
        size += sum(map(len, kept[-2:]))
        if size > MERGE:
            merged = _merged(kept)
            kept, size = [merged], len(merged)
            if size > MERGE // 2:
                yield from merged.to_batches(max_chunksize=100_000)
                kept, size = [], 0
    if kept:
        yield from _merged(kept).to_batches(max_chunksize=100_000)


def _merged(tables: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate(
        [("n", "sum"), ("docs", "sum")])
    return sums.rename_columns(["lang", "source", "term", "n", "docs"])


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / total), by long division in base 1000, which
    stays exact where the product would not fit 64 bits."""
    rest, out = counts + 1, np.int64(0)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // totals
        rest = rest % totals
    return out + 1


def _divergences(top: int):
    """The divergences within one shard: its terms, and its sources as rows without a term."""
    def compared(table: pa.Table) -> pa.Table:
        is_source = pc.is_null(table["term"])
        groups, cells = table.filter(is_source), table.filter(pc.invert(is_source))
        sources = groups["source"].combine_chunks()
        size = groups["n"].to_numpy() + groups["v"].to_numpy()
        whole = groups["total"][0].as_py() + groups["v"][0].as_py()
        terms = pc.unique(cells["term"])
        terms = terms.take(pc.sort_indices(terms))  # by their bytes, so that positions break ties
        row = pc.index_in(cells["source"], value_set=sources).to_numpy()
        column = pc.index_in(cells["term"], value_set=terms).to_numpy()
        n, total = cells["n"].to_numpy(), np.zeros(len(terms), np.int64)
        total[column] = cells["total"].to_numpy()

        pairs = np.zeros((len(sources), len(sources)), np.int64)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(sources)
        width = max(1, MATRIX // len(sources))
        for low in range(0, len(terms), width):
            here = (column >= low) & (column < low + width)
            counts = np.zeros((len(sources), min(width, len(terms) - low)), np.int64)
            counts[row[here], column[here] - low] = n[here]
            p, q = shares(counts, size[:, None]), shares(total[low:low + width], whole)
            for i in range(len(sources)):
                pairs[i] += ((p[i] - p) ** 2 // p).sum(1)
                more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                value = np.append(best[i][0], (p[i, more] - q[more]) ** 2 // q[more])
                item = np.append(best[i][1], more + low)
                first = np.lexsort([item, -value])[:top]
                best[i] = value[first], item[first]

        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        owner = np.repeat(np.arange(len(sources)), [len(value) for value, _ in best])
        item = np.concatenate([item for _, item in best])
        columns = {"source": pa.concat_arrays([sources.take(pa.array(a)), sources.take(pa.array(owner))]),
                   "part": pa.array(["pair"] * len(a) + ["term"] * len(owner), pa.string()),
                   "item": pa.concat_arrays([sources.take(pa.array(b)), terms.take(pa.array(item))]),
                   "value": pa.array(np.concatenate([pairs[a, b], *[value for value, _ in best]]))}
        lang = pa.repeat(table["lang"][0], len(columns["value"]))
        return pa.table({"lang": lang, **columns})

    return compared


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1).

    Part ``pair`` has each other source of the language and the divergence from it,
    over all terms that at least ``min_docs`` documents of the language use. Part
    ``term`` has the ``top`` terms that the source uses more than its language does.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_term_counts, COUNTS)
    # Dealt by term once: the counts of its sources and of its language meet in one task.
    counts = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("lang", "term")
    cells = stored(counts.withColumn("total", F.sum("n").over(in_lang)).withColumn("docs", F.sum("docs").over(in_lang))
                   .where((F.col("docs") >= min_docs) | (F.col("term") == "")).drop("docs"))
    markers, cells = cells.where("term = ''"), cells.where("term != ''")

    langs = cells.groupBy("lang", "term").agg(F.first("total").alias("total")).groupBy("lang").agg(
        F.count("*").alias("v"), F.sum("total").alias("total"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    zero = F.lit(0).cast("bigint")
    sources = (markers.select("lang", "source").join(langs, "lang", "left")
               .join(sizes, ["lang", "source"], "left")
               .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("n", "total", "v")]))
    # Each source goes to all shards of its language, each term to one of them.
    shards = F.floor(F.col("v") / SHARD_TERMS + 1).cast("int")
    everywhere = sources.select("lang", F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard"), "source",
                                F.lit(None).cast("string").alias("term"), "n", "total", "v")
    dealt = cells.join(langs.select("lang", "v"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), shards).cast("int").alias("shard"), "source", "term", "n", "total", "v")
    found = stored(everywhere.unionByName(dealt).groupBy("lang", "shard").applyInArrow(
        _divergences(top), "lang string, source string, part string, item string, value bigint"))

    ranked = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'").selectExpr("*", ranked).where(F.col("rank") <= top)
    return pairs.selectExpr("*", ranked).unionByName(terms)
