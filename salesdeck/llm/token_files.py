"""Token ids of texts in Parquet files that training jobs read in parts.

Rows lie in the order of their document ids. Ids are dictionary-encoded lists and
counters are delta-encoded; row groups and pages are small, and their indexes hold
the document ids they span. A reader that wants some documents, or only lengths
and positions, therefore reads little else.

A word's tokens do not depend on the words around it, so distinct words are encoded
once and texts are put together from them. Defined results: a null text is empty, every document ends with
the end id, and documents of one id follow each other by their texts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesdeck.llm.batches import pieces

KNOWN = 1_000_000  # words whose ids an encoder remembers: about 40 MB
MARK = "\x01"
FILES = {
    "parquet.writer.version": "v2",  # delta encoding where there is no dictionary
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#position": "false",
}
TOKENS = "doc_id bigint, part int, position bigint, n_tokens bigint, ids array<int>"


class WordEncoder:
    """Encodes texts by their distinct words and remembers the ids of up to ``KNOWN``.

    Right for tokenizers whose tokens never hold white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _encoded(self, words: list[str]) -> pa.ListArray:
        """The ids of each word. Many words go to the tokenizer as one text, with a mark between them."""
        step = 100 if len(self.mark) == 1 else 1
        groups = [words[i:i + step] for i in range(0, len(words), step)]
        # One by one, as the tokenizer's results take far more memory than the ids.
        texts = (self.tokenizer.encode_batch_fast([f" {MARK} ".join(group)], add_special_tokens=False)[0] for group in groups)
        sizes, values = [np.zeros(1, np.int64)], [np.empty(0, np.int32)]
        for group, text in zip(groups, texts):
            ids = np.array(text.ids, np.int32)
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(cuts) == len(group) - 1:
                sizes.append(np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1)
                values.append(np.delete(ids, cuts))
            else:  # a word holds the mark itself
                alone = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in group]
                sizes.append(np.array([len(ids) for ids in alone]))
                values += [np.array(ids, np.int32) for ids in alone]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(values)))

    def _ids(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of distinct ``words``, new ones encoded."""
        if len(self.words) > KNOWN:
            self._forget()
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        places = at.fill_null(0).to_numpy().copy()
        places[at.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, self._encoded(new.to_pylist())])
        return self.ids.take(pa.array(places))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text and the end id after them."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        used = pc.list_flatten(words).dictionary_encode()
        ids = self._ids(used.dictionary)
        values = ids.take(used.indices).flatten().to_numpy()
        # Words before each text, then tokens before each text.
        firsts = words.offsets.to_numpy() - words.offsets[0].as_py()
        before = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()[used.indices.to_numpy()], dtype=np.int64))[firsts]
        out = np.empty(len(values) + len(texts), np.int32)
        ends = before[1:] + np.arange(len(texts))
        inside = np.ones(len(out), bool)
        inside[ends] = False
        out[inside], out[ends] = values, end_id
        return pa.ListArray.from_arrays(pa.array(before + np.arange(len(before)), pa.int32()), pa.array(out))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, so that words are encoded once there."""
    return WordEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Write the token ids of ``docs`` to ``folder``, which must not exist yet.
    ``tokenizer`` is a tokenizer file at the same path on every executor."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, position = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in pieces(batches, 1):
            ids = encoder.encode(batch.column(1), end_id)
            sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(position + np.cumsum(sizes) - sizes), pa.array(sizes), ids],
                names=["doc_id", "part", "position", "n_tokens", "ids"])
            position += int(sizes.sum())

    rows = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, TOKENS).write.options(**FILES).parquet(f"{folder}/tokens")
    # One row for each file: the ids in all files before it.
    sizes = docs.sparkSession.read.schema(TOKENS).parquet(f"{folder}/tokens").groupBy("part").agg(
        F.sum("n_tokens").alias("n"))
    sizes.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS before").coalesce(1).write.parquet(f"{folder}/parts")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and
    ``ids``. Columns and documents that are not asked for are not read."""
    parts = spark.read.schema("part int, before bigint").parquet(f"{folder}/parts")
    return spark.read.schema(TOKENS).parquet(f"{folder}/tokens").join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of ``ids``: their checksum as little-endian 32-bit integers."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, cuts = ids.values.to_numpy().astype("<i4"), ids.offsets.to_numpy().tolist()
            sums = [zlib.crc32(values[low:high]) for low, high in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        summed, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
