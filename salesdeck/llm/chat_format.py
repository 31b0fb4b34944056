"""Chat turns as one training string with a loss mask.

A turn is a list of typed parts. A visitor turns each part into text: text parts
with their control strings escaped, and image, audio and document parts into
placeholders, whose references and token counts are recorded in order.

A turn reads ``<s>role[INST]content</s>``. A text that holds a control string
gets one more backslash after the string's first character, and reading it back
takes one away, so any text survives.

Defined results: null texts and roles are empty, a null list of parts is an
empty turn, and a part of an unknown or null kind counts as text. Turns of one
number follow each other by role and content.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:int>"
CONTROL = r"/?(?:s|INST|image|audio|document)[>\]]"
# Tokens that a placeholder expands to for each unit: image tiles, seconds of
# audio and document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def part_visitors(tokens: Mapping[str, int] = TOKENS_PER_UNIT) -> dict[str, Callable[[Column], Column]]:
    """For each kind of attachment, what a part becomes: its text in the turn,
    and its reference with the tokens that the placeholder expands to."""
    def attachment(kind: str) -> Callable[[Column], Column]:
        return lambda part: F.struct(F.lit(f"<{kind}>").alias("text"), F.struct(
            F.lit(kind).alias("kind"), part["ref"].alias("ref"),
            (F.coalesce(part["units"], F.lit(1)) * tokens[kind]).alias("tokens")).alias("attachment"))

    return {kind: attachment(kind) for kind in tokens}


def _visited(part: Column, visitors: Mapping[str, Callable[[Column], Column]]) -> Column:
    none = F.lit(None).cast("struct<kind:string,ref:string,tokens:int>")
    seen = F.struct(F.coalesce(part["text"], F.lit("")).alias("text"), none.alias("attachment"))
    for kind, visit in visitors.items():
        seen = F.when(part["kind"] == kind, visit(part)).otherwise(seen)
    return seen


def _content(seen: Column) -> Column:
    """The parts as one text. Neighbouring texts are escaped together, as a control
    string may begin in one and end in the next."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(seen, start, lambda at, part: F.when(
        part["attachment"].isNull(), F.struct(at["done"].alias("done"), F.concat(at["open"], part["text"]).alias("open"))
    ).otherwise(F.struct(F.concat(at["done"], escape(at["open"]), part["text"]).alias("done"), F.lit("").alias("open"))),
        lambda at: F.concat(at["done"], escape(at["open"])))


def format_chats(turns: DataFrame, tokens: Mapping[str, int] = TOKENS_PER_UNIT, learn: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``
    and ``parts``, a list of ``PART``):

    - ``formatted``, all turns in order;
    - ``loss``, a ``start`` (from 1) and ``length`` in code points for each turn
      of the role ``learn``, covering its content alone;
    - ``attachments``, in the order of their placeholders, and ``tokens``, the
      sum that they expand to.
    """
    seen = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")),
                       lambda p: _visited(p, part_visitors(tokens)))
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), seen.alias("seen"))
            .withColumn("content", _content(F.col("seen")))
            .withColumn("head", F.concat(F.lit("<s>"), escape(F.col("role")), F.lit("[INST]")))
            .withColumn("line", F.concat("head", "content", F.lit("</s>"))))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("no", F.count("*").over(so_far)).withColumn(
        "end", F.sum(F.length("line").cast("bigint")).over(so_far))
    start = F.col("end") - F.length("line") + F.length("head") + 1
    span = F.when(F.col("role") == learn, F.struct(start.alias("start"), F.length("content").alias("length")))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("no", "line", span.alias("span"), F.col("seen.attachment").alias("attachments")))).alias("turns"))
    attachments = F.filter(F.flatten("turns.attachments"), lambda a: a.isNotNull())
    return whole.select(
        "conv_id", F.array_join("turns.line", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("tokens"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted string."""
    pieces = F.split(formatted, "</s>", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(4)), "[INST]", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "[INST]") + 6)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"].cast("int"), s["length"].cast("int"))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted string of each conversation gives back.

    ``turns`` has plain ``text``. ``turns_sha256`` covers role and text of every
    turn, each followed by a line feed; ``loss_sha256`` what the mask covers.
    """
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("int").alias("units"))
    chats = format_chats(turns.select("conv_id", "turn", "role", F.array(part).alias("parts")))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
