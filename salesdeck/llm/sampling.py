"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_hash(text: str = "text") -> Column:
    return F.xxhash64(F.col(f"`{text}`"))


def distinct_texts(labels: DataFrame, texts: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` distinct texts of each label,
    those with the smallest hashes.

    ``labels`` holds ``label`` and ``hash`` (:func:`text_hash`), ``texts`` the
    column ``text``. A text counts once however often it is repeated, so copies
    cannot fill the sample. Only hashes are shuffled and compared; then a scan
    picks the chosen texts.
    """
    smallest = Window.partitionBy(label).orderBy("hash")
    chosen = (labels.select(label, "hash").distinct().withColumn("place", F.row_number().over(smallest))
              .where(F.col("place") <= most).drop("place"))
    # At most ``most`` short rows for each label, whatever the size of the corpus.
    return (texts.select("text", text_hash().alias("hash")).join(F.broadcast(chosen), "hash")
            .groupBy(label, "hash").agg(F.min("text").alias("text")).select("text", label))
