"""Strict JSON parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

# Without this, the JSON reader turns strings over 20 million characters to null.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
SEAL = "_seal"


def parse_json(text: str | Column, schema: DataType | str) -> Column:
    """The one JSON object or string that ``text`` holds, of any length.

    Null where the text is cut off, single-quoted, followed by more text or
    several values: the text is read as the first of two elements of a list. The
    second holds the text's own hash, so no text can close the list early.
    """
    kind = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    c = F.col(text) if isinstance(text, str) else text
    seal = F.xxhash64(c)
    if isinstance(kind, StructType):
        last = F.concat(F.lit(f'{{"{SEAL}":'), seal.cast("string"), F.lit("}"))
        values = F.from_json(F.concat(F.lit("["), c, F.lit(","), last, F.lit("]")),
                             ArrayType(StructType([*kind.fields]).add(SEAL, LongType())),
                             {"allowSingleQuotes": "false", **ANY_LENGTH})
        sealed, value = (lambda v: F.get(v, F.lit(1))[SEAL]), (lambda v: F.get(v, F.lit(0)).dropFields(SEAL))
    else:
        values = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), seal.cast("string"), F.lit('"]')), ArrayType(kind),
                             {"allowSingleQuotes": "false", **ANY_LENGTH})
        sealed, value = (lambda v: F.get(v, F.lit(1)).cast("bigint")), (lambda v: F.get(v, F.lit(0)))
    read = F.struct(values.alias("list"), seal.alias("seal"))
    return F.transform(F.array(read), lambda r: F.when(
        (F.size(r["list"]) == 2) & (sealed(r["list"]) == r["seal"]), value(r["list"])))[0]


def with_json(df: DataFrame, text: str | Column, schema: DataType | str, out_col: str) -> DataFrame:
    """``df`` with the parsed ``text`` as ``out_col``, parsed once however often
    later steps use it: the optimizer does not copy an expression out of a generator."""
    return df.select("*", F.explode_outer(F.array(parse_json(text, schema))).alias(out_col))
