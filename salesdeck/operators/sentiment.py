"""Lexicon sentiment: parse the lexicon and score texts token by token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.text import tokens

# Lexicon scores are held as exact decimals while summing, then cast to double.
SCORE_TYPE = "decimal(20,10)"
# Weight of the summed token scores in a text's sentiment.
TOKEN_WEIGHT = "0.7"


def parse_lexicon(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``score<TAB>term`` lines to one exact score per term.

    The term is the text after the first tab, without the trailing carriage
    return and with every ``#`` removed; case and inner spaces are kept. Lines
    with no tab or an unparseable score are ignored. A term given by several
    lines keeps the greatest score.
    """
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    term = F.replace(F.regexp_replace(F.substr(line, tab + 1), r"\r$", ""), F.lit("#"), F.lit(""))
    score = F.substring_index(line, "\t", 1).try_cast(SCORE_TYPE)
    return (lines.select(term.alias("term"), score.alias("score"), (tab > 0).alias("has_tab"))
            .where(F.col("has_tab") & F.col("score").isNotNull())
            .groupBy("term").agg(F.max("score").alias("score")))


def read_lexicon(lines: DataFrame) -> DataFrame:
    """The lexicon as ``term string, score double``."""
    return parse_lexicon(lines).select("term", F.col("score").cast("double").alias("score"))


def score_texts(docs: DataFrame, id_col: str, text_col: str, lexicon: DataFrame,
                score_col: str) -> DataFrame:
    """Add ``score_col`` = 0.7 x the summed lexicon scores of the text's tokens.

    The score is an exact decimal, so means and roundings of scores are exact;
    jobs cast it to double when they publish it. Repeated tokens count each
    time; tokens that are no lexicon term add 0,
    and a text with no match scores 0. ``lexicon`` is the output of
    :func:`parse_lexicon`. The token stream is joined to the lexicon, which
    Spark broadcasts while its size allows and otherwise joins by term, with
    common words split over tasks, summed per
    document and joined back on the document id; the documents are already
    partitioned by that id, so neither step reshuffles them.
    """
    toks = docs.select(id_col, F.explode(tokens(text_col)).alias("term"))
    sums = (toks.join(lexicon.select("term", "score"), "term", "inner")
            .groupBy(id_col).agg(F.sum("score").alias("_s")))
    weighted = (F.coalesce(F.col("_s"), F.lit(0)) * F.lit(TOKEN_WEIGHT).cast("decimal(2,1)"))
    return (docs.join(sums, id_col, "left")
            .withColumn(score_col, weighted)
            .drop("_s"))
