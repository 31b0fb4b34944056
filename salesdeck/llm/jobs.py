"""Each text operator over its landed table, with production settings.

Every job takes ``(spark, root)``, where ``root`` holds the landed tables, reads
its table whole and returns one row for each document.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.decontamination import contaminated, find_benchmark
from salesdeck.llm.divergence import source_divergence
from salesdeck.llm.language_id import fit_languages, identify_language
from salesdeck.llm.line_dedup import repeated_lines
from salesdeck.llm.mixing import mix_sources
from salesdeck.llm.quality_rules import with_quality
from salesdeck.llm.sharding import with_shard
from salesdeck.llm.simhash import near_duplicates
from salesdeck.llm.suffix_dedup import repeated_passages
from salesdeck.llm.token_files import read_tokens, with_checksum, write_tokens
from salesdeck.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from salesdeck.session import output_dir

SHARDS = 256
SHINGLE_WORDS, BIT_DISTANCE = 4, 4
TOXIC_FROM = 0.3
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = landed(spark, root, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    found = identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "recognised")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of every document."""
    return with_shard(landed(spark, root, "documents").select("doc_id"), ["doc_id"], SHARDS)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(landed(spark, root, "documents"), SHINGLE_WORDS, BIT_DISTANCE)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weight takes of every document."""
    return mix_sources(landed(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages in every document."""
    found = find_benchmark(landed(spark, root, "documents"), landed(spark, root, "benchmark"))
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), contaminated().alias("contaminated"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages of earlier ones."""
    return repeated_passages(landed(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every document that repeat earlier lines, nearly or exactly."""
    return repeated_lines(landed(spark, root, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learned from the labelled documents outside the fold kept for testing."""
    return fit_toxicity(docs, labels.where(_fold("doc_id", 4) != 2))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is."""
    docs = landed(spark, root, "documents").select("doc_id", "text")
    model = toxicity_model(docs, landed(spark, root, "labels"))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    return with_quality(landed(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The place, number and checksum of every document's token ids, read back
    from the token files that training jobs use."""
    folder = f"{output_dir(spark, 'tokens')}/{uuid.uuid4().hex}"
    write_tokens(landed(spark, root, "documents"), folder, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_ID)
    return with_checksum(read_tokens(spark, folder))


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of sources lie apart, and the terms that set them apart."""
    return source_divergence(landed(spark, root, "documents")).select("lang", "source", "part", "item", "value", "rank")
