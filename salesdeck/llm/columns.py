"""Columns added beside whatever columns a table brings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_results(docs: DataFrame, text: str, keep: Sequence[str], added: StructType,
                      compute: Callable[[pa.Array], Sequence[pa.Array]]) -> DataFrame:
    """``keep`` and the columns ``added``, which ``compute`` makes of each batch of ``text``."""
    rows = docs.select(*[F.col(f"`{c}`") for c in (*keep, text)])
    fields = [*rows.schema.fields[:-1], *added.fields]
    names = [f"c{i}" for i in range(len(fields))]  # any name is allowed outside, not in mapInArrow

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *compute(batch.columns[-1])], names=names)

    made = rows.toDF(*[f"c{i}" for i in range(len(keep) + 1)]).mapInArrow(
        run, StructType([StructField(name, field.dataType) for name, field in zip(names, fields)]))
    return made.toDF(*[field.name for field in fields])
