"""Heuristic quality rules over whole texts, compiled into one projection.

``RULES`` is a table of thresholds on ratios of a text's measures. Everything
is a built-in function, so the whole check runs inside the scan's stage with
neither a shuffle nor Python.

Defined results: a null or empty text has no words and fails; other columns,
whatever their names, pass through ``with_quality`` unless it adds a column of
that name, which it then replaces.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.columns import unused
from salesdeck.llm.words import WORD, word_list

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "that", "is", "with", "der", "die", "das", "und", "den",
              "von", "im", "le", "la", "les", "de", "des", "et", "en", "que", "el", "los", "y", "un", "una")
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``numerator / denominator`` must lie within ``low`` and ``high``."""

    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None

    def holds(self, measure: Column) -> Column:
        value = measure[self.numerator].cast("double")
        if self.denominator:
            value = value / F.greatest(measure[self.denominator], F.lit(1))
        low = F.lit(True) if self.low is None else value >= self.low
        return low if self.high is None else low & (value <= self.high)


# A text failing one of these has too little text or mostly repeats itself.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("n_repeat_words", "n_words", high=0.5),
)
RULES = (
    Rule("word_chars", "n_words", low=2, high=15),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.02),
    Rule("n_dup_lines", "n_lines", high=0.5),
)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words covered by windows of ``width`` words that occur more than once.

    Windows are compared by 64-bit hash. Sorting (hash, position) brings equal
    windows together, so the cost is n log n even where all windows repeat.
    """
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            flagged = F.transform(s, lambda x, i: F.when(
                F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)), x["i"]))
            return F.sort_array(F.filter(flagged, lambda p: p.isNotNull()))

        start = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        total = F.aggregate(F.transform(F.array(ordered), positions)[0], start,
                            lambda acc, p: F.struct((acc["n"] + F.least(F.lit(width), p - acc["last"])).alias("n"),
                                                    p.alias("last")), lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(total)

    windows = F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))).otherwise(F.array().cast("array<bigint>"))
    return F.transform(F.array(windows), covered)[0]


def measures(text: Column) -> Column:
    """The counts that rules refer to, as one struct."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    stops = rf"(?<![^\x20\x09-\x0D])(?:{'|'.join(STOP_WORDS)})(?![^\x20\x09-\x0D.,])"

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            (F.length(whole) - F.length(F.regexp_replace(whole, WORD, ""))).cast("bigint").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            F.regexp_count(whole, F.lit(stops)).cast("bigint").alias("n_stop_words"),
            repeated_window_words(words).cast("bigint").alias("n_repeat_words"))

    def with_lines(rows: Column) -> Column:
        return F.struct(F.size(rows).cast("bigint").alias("n_lines"),
                        (F.size(rows) - F.size(F.array_distinct(rows))).cast("bigint").alias("n_dup_lines"))

    # A one-element transform names a value, so that it is computed once.
    by_word = F.transform(F.array(word_list(text)), counted)[0]
    by_line = F.transform(F.array(lines), with_lines)[0]
    return F.transform(F.array(F.struct(by_word.alias("w"), by_line.alias("l"))),
                       lambda m: F.struct(*[m["w"][c].alias(c) for c in (
                           "n_words", "word_chars", "n_symbols", "n_stop_words", "n_repeat_words")],
                           m["l"]["n_lines"].alias("n_lines"), m["l"]["n_dup_lines"].alias("n_dup_lines")))[0]


def with_quality(docs: DataFrame, text: str = "text", base: Sequence[Rule] = BASE_RULES,
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add every measure, ``base_failed`` and ``kept`` to each document."""
    found = unused(docs, "measures")

    def judged(m: Column) -> Column:
        base_ok, ok = F.lit(True), F.lit(True)
        for rule in base:
            base_ok = base_ok & rule.holds(m)
        for rule in rules:
            ok = ok & rule.holds(m)
        return F.struct(m.alias(found), (~base_ok).alias("base_failed"), (base_ok & ok).alias("kept"))

    verdict = F.transform(F.array(measures(F.col(text))), judged)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")
    plain = [c for c in docs.columns if c not in (*names, "base_failed", "kept")]
    # inline() keeps the verdict as one evaluated row instead of copying its
    # expression into every column.
    return (docs.select(*[F.col(f"`{c}`") for c in plain], F.inline(verdict))
            .select(*[F.col(f"`{c}`") for c in plain], *[F.col(found)[n].alias(n) for n in names],
                    "base_failed", "kept"))
