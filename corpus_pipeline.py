"""From raw documents to training shards.

Toxic documents, near copies and documents with benchmark passages go, in this
order; then sources are mixed to their target weights and rows get a shard.
Each stage takes all documents that the one before kept, and its result is
written as Parquet and read again.

Defined results, for every stage: null and empty texts and null sources are values
like any other; rows of one id and text are copies of one document, of which the
smallest row stays; rows of one id but different texts are different documents; an
empty table gives an empty table; and columns of any name pass unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm import jobs
from salesdeck.llm.columns import unused
from salesdeck.llm.decontamination import contaminated, find_benchmark
from salesdeck.llm.mixing import mix_sources
from salesdeck.llm.sharding import with_shard
from salesdeck.llm.simhash import near_duplicates
from salesdeck.llm.toxicity import score_toxicity
from salesdeck.session import checkpoint_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """``key``, the hash of id and text, beside the columns that stages read and
    the whole ``row``, which keeps columns of any name apart."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text", "source",
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def _once(rows: DataFrame, *columns: str) -> DataFrame:
    """One row of each key. Copies are combined before the shuffle."""
    return rows.groupBy("key", *columns).agg(F.min("row").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(docs.select("doc_id", "text"), jobs.landed(spark, sf_dir, "labels"))
    score = unused(docs, "toxicity")
    kept = score_toxicity(docs, model, out_col=score).where(F.col(score) < jobs.TOXIC_FROM)
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    rows = _keyed(docs)
    groups = near_duplicates(rows.select(F.struct("doc_id", "key").alias("id"), "text"), jobs.SHINGLE_WORDS,
                             jobs.BIT_DISTANCE, doc_id="id")
    first = groups.groupBy("component").agg(F.min("id").alias("id")).select("id.key")
    return _once(rows.select("key", "row").join(first, "key")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    rows = _keyed(docs)
    found = find_benchmark(rows.select("key", "text"), jobs.landed(spark, sf_dir, "benchmark"), doc_id="key")
    return rows.select("key", "row").join(found.where(contaminated()).select("key"), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    rows = _keyed(docs)
    copies = mix_sources(rows.select("key", "text", "source"), keep=["key"]).groupBy("key").agg(F.sum("copies").alias("copies"))
    taken = _once(rows.select("key", "row").join(copies.where("copies > 0"), "key"), "copies")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that they belong to."""
    return with_shard(docs, ["doc_id"], jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents after all stages, each kept in the shared checkpoint folder."""
    docs = jobs.landed(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
