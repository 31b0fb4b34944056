"""CSV records of files that several tasks read at once.

Spark cuts large files into blocks, but a line break inside quotes looks like the
end of a record. Counting the quotes of each block tells which blocks begin inside
quotes; each task then joins the lines of its records, and the few records that go
on in a later block are put together from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "file bigint, start bigint, kind int, text string"
WHOLE, HEAD, MIDDLE, TAIL = range(4)  # a record, or the end, a middle part or the beginning of one


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    value: Column = F.col("value")
    if encoding.upper() not in ("UTF-8", "UTF8"):
        value = F.decode(value.cast("binary"), encoding)
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), value.alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    return rows.withColumn("odd", quotes % 2 == 1)


def _records(skip_header: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, lines, is_open, first, begun_before = None, [], False, False, False

        def piece(kind: int) -> pa.RecordBatch:
            return _batch([block], [kind], ["\n".join(lines)])

        for batch in batches:
            file, start, inside, odd = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            text = batch.column(4)
            changes = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
            for low, high in zip([0, *changes.tolist()], [*changes.tolist(), len(batch)]):
                if low == high:
                    continue
                here = (int(file[low]), int(start[low]))
                if here != block:
                    if lines:
                        yield piece(MIDDLE if begun_before else TAIL)
                    block, lines, is_open = here, [], bool(inside[low])
                    begun_before, first = is_open, skip_header and here[1] == 0
                # Whether each line ends outside quotes, and with it a record.
                ends = (np.cumsum(odd[low:high]) + is_open) % 2 == 0
                alone = ends & np.append(not (lines or begun_before or first), ends[:-1])
                single = text.slice(low, high - low).filter(pa.array(alone))
                if len(single):
                    yield _batch([block] * len(single), [WHOLE] * len(single), single)
                for i in np.flatnonzero(~alone).tolist():
                    lines.append(text[low + i].as_py())
                    if ends[i]:
                        if not first:
                            yield piece(HEAD if begun_before else WHOLE)
                        lines, begun_before, first = [], False, False
                is_open = not ends[-1]
        if lines:
            yield piece(MIDDLE if begun_before else TAIL)

    return run


def _batch(blocks: list[tuple[int, int]], kinds: list[int], texts) -> pa.RecordBatch:
    ends = np.array(blocks, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1]), pa.array(kinds, pa.int32()),
                                       texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())],
                                      names=["file", "start", "kind", "text"])


def csv_records(spark: SparkSession, path: str, encoding: str, header: bool = True) -> DataFrame:
    """One row ``text`` for each record of the CSV files at ``path``, without
    headers and empty lines. ``encoding`` must keep ASCII characters as they are."""
    lines = _lines(spark, path, encoding)
    in_file = Window.partitionBy("file").orderBy("start")
    blocks = lines.groupBy("file", "start").agg(F.sum(F.col("odd").cast("int")).alias("n"))
    blocks = blocks.withColumn("after", F.sum("n").over(in_file)).selectExpr(
        "file", "start", "(after - n) % 2 = 1 AS inside", "after % 2 = 1 AS goes_on")
    # One short row for each block of 128 MB. The broadcast keeps lines in the order of the file.
    placed = lines.join(F.broadcast(blocks), ["file", "start"])

    def pieces(rows: DataFrame) -> DataFrame:
        return rows.select("file", "start", "inside", "odd", "line").mapInArrow(_records(header), PIECES)

    whole = pieces(placed).where(F.col("kind") == WHOLE).select("text")
    # Only blocks with an open end are read again. A tail begins a new record.
    cut = pieces(placed.where("inside OR goes_on")).where(F.col("kind") != WHOLE)
    begun = F.sum((F.col("kind") == TAIL).cast("int")).over(in_file.orderBy("start", "kind"))
    joined = cut.withColumn("record", begun).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("start", "text"))).alias("parts")).select(F.array_join("parts.text", "\n").alias("text"))
    return whole.unionByName(joined).select(F.regexp_replace("text", "\r$", "").alias("text")).where("text != ''")
