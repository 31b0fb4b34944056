"""Language identification by nearest centroid.

A text is the TF-IDF vector of its byte n-grams, scaled to length one. Each
language has several centroids, clustered from labelled texts, and a text gets
the language of the centroid with the largest cosine. A text farther from that
centroid than nearly all of its own training texts counts as not recognised.

Fitting takes at most ``per_language`` distinct texts of each language, chosen
by a hash of the text; only their vectors, of fixed size, reach the driver.

Defined results: a null text or one without a letter is ``und`` with score 0;
texts without a label are not learned from. With nothing to learn from, every
text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from salesdeck.llm.columns import with_text_results
from salesdeck.llm.sampling import distinct_texts, text_hash

GRAM_BITS = 13
GRAM_LENGTHS = (1, 2, 3)
CHUNK = 1_000_000  # n-grams counted at once
UNKNOWN = "und"

# ASCII digits, marks and spaces all read as one space.
LETTER_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def gram_counts(text: str) -> np.ndarray:
    """Hashed counts of the n-grams of the lower-cased UTF-8 bytes."""
    counts = np.zeros(2**GRAM_BITS)
    whole = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace"), np.uint8)
    for low in range(0, len(whole), CHUNK):
        data = LETTER_BYTES[whole[low:low + CHUNK + max(GRAM_LENGTHS) - 1]]
        code = np.zeros(len(data), np.uint32)
        for n in range(1, max(GRAM_LENGTHS) + 1):
            code = code[:len(data) - n + 1] * np.uint32(257) + data[n - 1:]
            if n in GRAM_LENGTHS:
                slot = (code[:CHUNK] + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)
                counts += np.bincount(slot, minlength=2**GRAM_BITS)
    return counts


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means from the vectors that lie farthest from each other."""
    centres = [_scaled(vectors.mean(0))]
    while len(centres) < min(k, len(vectors)):
        centres.append(vectors[np.argmin(np.max(vectors @ np.array(centres).T, axis=1))])
    centroids = np.array(centres)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([_scaled(vectors[nearest == c].mean(0)) if (nearest == c).any() else centroids[c]
                              for c in range(len(centroids))])
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    reach: np.ndarray  # smallest cosine at which a centroid recognises a text

    def vector(self, text: str) -> np.ndarray:
        return _scaled(np.log1p(gram_counts(text)) * self.idf)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is near enough."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ self.vector(text)
        best = int(np.argmax(cosines))
        score = float(np.clip(cosines[best], 0, 1))
        return self.languages[best], score, score >= self.reach[best]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400,
                  centroids: int = 4, rejected: float = 0.01) -> LanguageModel:
    """Learn from ``labelled``. ``rejected`` is the share of training texts that
    may lie out of their centroid's reach."""
    known = (labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
             .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    rows = distinct_texts(known.select("lang", text_hash().alias("hash")), known, "lang", per_language)

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number of texts and how many of them use each n-gram."""
        texts, total = np.zeros(2**GRAM_BITS), 0
        for batch in batches:
            for text in batch.column(0):
                texts += gram_counts(text.as_py()) > 0
                total += 1
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([texts.tobytes()], pa.binary())], names=["n", "texts"])

    parts = rows.select("text").coalesce(8).mapInArrow(used, "n bigint, texts binary").collect()
    total = sum(part["n"] for part in parts)
    if not total:
        return LanguageModel(np.zeros(2**GRAM_BITS), np.zeros((0, 2**GRAM_BITS)), [], np.zeros(0))
    idf = np.log((1 + total) / (1 + sum(np.frombuffer(part["texts"]) for part in parts))) + 1

    def clustered(known: pa.Table) -> pa.Table:
        """Centroids of one language, and the smallest cosine that each of them accepts."""
        own = _scaled(np.log1p(np.array([gram_counts(t) for t in sorted(known["text"].to_pylist())])) * idf)
        centres = _clusters(own, centroids)
        cosines = own @ centres.T
        nearest = np.argmax(cosines, axis=1)
        reach = [np.quantile(cosines[nearest == c, c], rejected) if (nearest == c).any() else 1.0 for c in range(len(centres))]
        return pa.table({"lang": [known["lang"][0].as_py()] * len(centres), "reach": pa.array(reach, pa.float64()),
                         "centre": pa.array([c.tobytes() for c in centres], pa.binary())})

    # The driver gets the centroids alone, a few for each language.
    found = rows.select("lang", "text").groupBy("lang").applyInArrow(clustered, "lang string, reach double, centre binary")
    ordered = sorted(found.collect(), key=lambda r: (r["lang"], r["centre"]))
    return LanguageModel(idf, np.array([np.frombuffer(r["centre"]) for r in ordered]), [r["lang"] for r in ordered],
                         np.array([r["reach"] for r in ordered]))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all other columns, if not given) with ``lang_pred``, ``score``
    and ``recognised``; columns already called so are replaced."""
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        StructField("recognised", BooleanType())])
    keep = [c for c in docs.columns if c != text and c not in added.names] if keep is None else keep

    def predicted(texts: pa.Array) -> list[pa.Array]:
        found = [model.predict(t.as_py()) for t in texts]
        return [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

    return with_text_results(docs, text, keep, added, predicted)
