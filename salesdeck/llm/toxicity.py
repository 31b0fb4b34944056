"""Toxicity scores from a small recurrent network, trained in numpy.

Each word enters with a word input and character inputs: how much more often
the word, and the character n-grams inside it, occur in toxic training texts.
A bidirectional gated recurrent network reads overlapping windows of words, an
attention layer pools its states, and a text scores as its worst window.

Only whole texts are labelled, so training alternates between picking the
windows that look worst and fitting the network to them. Word and n-gram
weights for a training text come from the other half of the texts; otherwise
the network would trust words that a single text made look toxic.

Fitting takes at most ``per_class`` distinct texts of each label, none longer than
``longest`` characters, chosen by a hash of the text.

Defined results: a text without words, null included, scores 0. Rows without a
text or label are not learned from; with texts of one label only, all score 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesdeck.llm.columns import with_text_results
from salesdeck.llm.sampling import distinct_texts, text_hash
from salesdeck.llm.wordhash import Words, slices

WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SLOT_BITS = 18
INPUTS = 4
HIDDEN = 8
WINDOW, STRIDE = 32, 24


def _word_slots(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _gram_slots(words: Words) -> np.ndarray:
    """For each byte, the slot of the n-gram from the byte before it on."""
    data = np.where(WORD_BYTES[words.data], words.data, 0).astype(np.uint32)
    padded = np.concatenate([np.zeros(1, np.uint32), data, np.zeros(3, np.uint32)])
    code = np.zeros(len(data), np.uint32)
    for k in range(5):
        code = (code + padded[k:k + len(data)] + np.uint32(1)) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
    return (code >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


def _prepared(texts: list[str | None]) -> Iterator[Words]:
    encoded = ((t or "").encode("utf-8", "replace").lower() for t in texts)
    for part in slices(encoded):
        yield Words(part, WORD_BYTES)


@dataclass(frozen=True)
class Weights:
    """Log-odds of toxic texts for each slot of words and of n-grams."""

    words: np.ndarray
    grams: np.ndarray

    @staticmethod
    def of(texts: list[Words], toxic: np.ndarray, doubt: float = 4.0) -> Weights:
        """``doubt`` is how many texts without evidence each slot starts with."""
        tables = []
        for slots in (_word_slots, _gram_slots):
            seen = np.zeros((2, 2**SLOT_BITS))
            for words, label in zip(texts, toxic):
                inside = slots(words)
                if slots is _gram_slots:
                    inside = inside[WORD_BYTES[words.data]]
                seen[int(label)][np.unique(inside)] += 1
            share = seen / np.maximum(1, np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]))
            rate = doubt / max(1, len(texts))
            tables.append(np.log((share[1] + rate) / (share[0] + rate)).astype(np.float32))
        return Weights(*tables)

    def inputs(self, words: Words) -> np.ndarray:
        """One row for each word: its own weight, and the largest, the mean and
        the smallest weight of its n-grams."""
        if not len(words.starts):
            return np.zeros((0, INPUTS), np.float32)
        grams = self.grams[_gram_slots(words)]
        cuts = np.stack([words.starts, words.ends], 1).ravel()
        most, least, total = (f.reduceat(grams, cuts)[::2] for f in (np.maximum, np.minimum, np.add))
        return np.stack([self.words[_word_slots(words)], most, total / (words.ends - words.starts), least], 1)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window. Windows overlap, and the last one
    of a text may reach beyond it."""
    lengths = np.diff(first)
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(lengths)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return first[text] + within * STRIDE, text


def _batch(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs by step and window, and which of them are words of the text."""
    at = starts[None, :] + np.arange(WINDOW)[:, None]
    real = at < ends[None, :]
    return inputs[np.minimum(at, len(inputs) - 1)] * real[..., None], real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters by name; those of the backward direction end in 1."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.p: dict[str, np.ndarray] = {}
        for d in "01":
            self.p[f"w{d}"] = draw.normal(0, 0.4, (INPUTS, 3 * HIDDEN))
            self.p[f"u{d}"] = draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            self.p[f"b{d}"] = np.zeros(3 * HIDDEN)
        self.p["attend"] = draw.normal(0, 0.3, 2 * HIDDEN)
        self.p["out"] = draw.normal(0, 0.3, 2 * HIDDEN)
        self.p["bias"] = np.zeros(1)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _read(self, x: np.ndarray, d: str, trace: list | None) -> np.ndarray:
        """States of one direction, in the order of the words."""
        w, u, b = (self.p[k + d] for k in "wub")
        steps = range(len(x)) if d == "0" else range(len(x) - 1, -1, -1)
        h, states = np.zeros((x.shape[1], HIDDEN), x.dtype), np.empty((*x.shape[:2], HIDDEN), x.dtype)
        for t in steps:
            a, r = x[t] @ w + b, h @ u
            gates = _sigmoid(a[:, :2 * HIDDEN] + r[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(a[:, 2 * HIDDEN:] + reset * r[:, 2 * HIDDEN:])
            if trace is not None:
                trace.append((t, h, keep, reset, new, r[:, 2 * HIDDEN:]))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        score = np.where(real, states @ self.p["attend"], -1e9)
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        return weight, np.einsum("tb,tbh->bh", weight, states)

    def logits(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(x, d, None) for d in "01"], 2)
        return self._pool(states, real)[1] @ self.p["out"] + self.p["bias"][0]

    def gradient(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss of the windows and its gradient."""
        traces: dict[str, list] = {"0": [], "1": []}
        states = np.concatenate([self._read(x, d, traces[d]) for d in "01"], 2)
        weight, pooled = self._pool(states, real)
        logit = pooled @ self.p["out"] + self.p["bias"][0]
        loss = float(np.mean(np.logaddexp(0, logit) - y * logit))
        off = (_sigmoid(logit) - y) / len(y)
        g = {"out": pooled.T @ off, "bias": np.array([off.sum()])}
        to_pool = off[:, None] * self.p["out"]
        to_weight = np.einsum("bh,tbh->tb", to_pool, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(0))
        g["attend"] = np.einsum("tb,tbh->h", to_score, states)
        to_states = weight[..., None] * to_pool + to_score[..., None] * self.p["attend"]
        for n, d in enumerate("01"):
            u, to_h = self.p["u" + d], np.zeros((x.shape[1], HIDDEN), x.dtype)
            gw, gu, gb = (np.zeros_like(self.p[k + d]) for k in "wub")
            for t, before, keep, reset, new, r in reversed(traces[d]):
                to_h = to_h + to_states[t][:, n * HIDDEN:(n + 1) * HIDDEN]
                to_new = to_h * (1 - keep) * (1 - new * new)
                to_keep = to_h * (before - new) * keep * (1 - keep)
                to_reset = to_new * r * reset * (1 - reset)
                to_a = np.concatenate([to_keep, to_reset, to_new], 1)
                to_r = np.concatenate([to_keep, to_reset, to_new * reset], 1)
                gw += x[t].T @ to_a
                gb += to_a.sum(0)
                gu += before.T @ to_r
                to_h = to_h * keep + to_r @ u.T
            g["w" + d], g["u" + d], g["b" + d] = gw, gu, gb
        return loss, g

    def fit(self, x: np.ndarray, real: np.ndarray, y: np.ndarray, epochs: int, rate: float = 0.01,
            batch: int = 256, seed: int = 0) -> None:
        """Adam over shuffled batches."""
        draw = np.random.default_rng(seed)
        m, v = ({k: np.zeros_like(p) for k, p in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(y))
            for low in range(0, len(y), batch):
                own = order[low:low + batch]
                _, g = self.gradient(x[:, own], real[:, own], y[own])
                step += 1
                for k, p in self.p.items():
                    m[k] += 0.1 * (g[k] - m[k])
                    v[k] += 0.01 * (g[k] * g[k] - v[k])
                    p -= (rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(p.dtype)


@dataclass(frozen=True)
class ToxicityModel:
    weights: Weights | None = None
    network: Network | None = None

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The score of each text's worst window."""
        if self.weights is None or self.network is None:
            return np.zeros(len(texts))
        found = []
        for words in _prepared(texts):
            inputs = self.weights.inputs(words)
            starts, text = _windows(words.first)
            worst = np.full(len(words.first) - 1, -np.inf)
            for low in range(0, len(starts), 4096):
                own = slice(low, low + 4096)
                logit = self.network.logits(*_batch(inputs, starts[own], words.first[text[own] + 1]))
                np.maximum.at(worst, text[own], logit)
            found.append(_sigmoid(worst))
        return np.concatenate(found) if found else np.zeros(0)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 3, epochs: int = 6) -> ToxicityModel:
    """Fit a model to whole texts; half of the windows it learns from are those
    that look worst at the time."""
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel()
    prepared = [Words([t.encode("utf-8", "replace").lower()], WORD_BYTES) for t in texts]
    half = np.arange(len(texts)) % 2
    tables = [Weights.of([w for w, h in zip(prepared, half) if h != side], toxic[half != side]) for side in (0, 1)]
    x, real, text = [], [], []
    for n, words in enumerate(prepared):
        starts, _ = _windows(words.first)
        if len(starts):
            a, b = _batch(tables[half[n]].inputs(words), starts, np.full(len(starts), words.first[-1]))
            x.append(a)
            real.append(b)
            text.append(np.full(len(starts), n))
    x, real, text = np.concatenate(x, 1).astype(np.float32), np.concatenate(real, 1), np.concatenate(text)
    network, draw = Network(), np.random.default_rng(1)
    looks = np.maximum(x[..., 0], x[..., 1]).max(0)
    for step in range(rounds):
        order = np.lexsort((-looks, text))
        rank = np.empty(len(text), np.int64)
        rank[order] = np.arange(len(text)) - np.searchsorted(text[order], text[order])
        clean = toxic[text] == 0
        own = np.flatnonzero((rank == 0) | clean & ((rank < 3) | (draw.random(len(text)) < 0.1)))
        network.fit(x[:, own], real[:, own], toxic[text[own]].astype(np.float32), epochs, seed=step)
        looks = np.concatenate([network.logits(x[:, low:low + 4096], real[:, low:low + 4096])
                                for low in range(0, x.shape[1], 4096)])
    return ToxicityModel(Weights.of(prepared, toxic), network)


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", per_class: int = 1500, longest: int = 20_000) -> ToxicityModel:
    """Learn from the column ``toxic`` (0 or 1) of ``labels``, which names documents
    by ``doc_id``; without ``labels``, ``docs`` has that column itself."""
    texts = docs.where(F.length(F.col(f"`{text}`")) <= longest)
    if labels is None:
        known = texts.select(F.col(f"`{toxic}`").cast("int").alias("toxic"), text_hash(text).alias("hash"))
    else:
        marks = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{toxic}`").cast("int").alias("toxic"))
        known = texts.select(F.col(f"`{doc_id}`").alias("id"), text_hash(text).alias("hash")).join(marks, "id")
    sample = distinct_texts(known.where(F.col("toxic").isin(0, 1)), texts.select(F.col(f"`{text}`").alias("text")),
                            "toxic", per_class)

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        model = train([text for text, _ in rows], np.array([toxic for _, toxic in rows], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    # One task trains, as the sample is bounded; only the model comes to the driver.
    made = sample.select("text", "toxic").repartition(1).mapInArrow(trained, "model binary").first()
    return pickle.loads(made["model"]) if made else ToxicityModel()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None,
                   out_col: str = "score") -> DataFrame:
    """``keep`` (all columns, if not given) with ``out_col``, which replaces a
    column of that name."""
    keep = [c for c in docs.columns if c != out_col] if keep is None else keep
    return with_text_results(docs, text, keep, StructType([StructField(out_col, DoubleType())]),
                             lambda texts: [pa.array(model.scores(texts.to_pylist()), pa.float64())])
