"""Toxicity scores from logistic regression, trained online by FTRL-proximal.

Features are the presence of words, word pairs and pairs that skip one word, hashed to a fixed
number of weights. Every coordinate has its own learning rate, and the L1 term keeps most
weights at exactly zero, so the model that is sent to the workers is small.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.word_memory import WordMemory

_BITS = 20
_WORD = re.compile(r"\w+")
_hashes = WordMemory(lambda word: crc32(word.encode("utf-8", "surrogatepass")))


def features(text: str) -> np.ndarray:
    """Hashed features of a whole text, in order and with repeats."""
    words = _WORD.findall(text.lower())
    h = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint32, count=len(words)) * np.uint32(0x9E3779B1)
    pairs = (h[:-1] ^ (h[1:] >> np.uint32(5))) * np.uint32(0x85EBCA6B)
    skips = (h[:-2] ^ (h[2:] >> np.uint32(9))) * np.uint32(0xC2B2AE35)
    return np.concatenate((h, pairs, skips)) >> np.uint32(32 - _BITS)


@dataclass
class Model:
    bias: float
    weights: np.ndarray  # float32, by feature

    def score(self, text: str) -> float:
        """Probability of the toxic label."""
        found = features(text)
        found = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found].sum(dtype=np.float64), -35, 35))))


def ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 1.0, beta: float = 1.0,
         l1: float = 3.0, l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` passes over (distinct features, label); the last one is the bias."""
    z, n = np.zeros((1 << _BITS) + 1), np.zeros((1 << _BITS) + 1)
    bias = np.array([1 << _BITS])

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        w = (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zs) > l1, w, 0.0)

    for _ in range(epochs):
        for found, label in examples:
            at = np.concatenate((found, bias))
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
    # In parts, as each takes several arrays of its length.
    return np.concatenate([weights(at) for at in np.array_split(np.arange(len(z)), 64)])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> Model:
    """Fit the model on at most ``max_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are left out, and a
    document with several labels counts as toxic if one says so. The bound is what lets one
    task learn the examples in sequence. Without any label every score is 0.5.
    """
    chosen = (labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most max_rows short rows, so that the texts of all other documents needn't move.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropna()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts leave the batch one by one here, too; only their features are held.
        seen = [(np.unique(features(t.as_py())), y.as_py()) for b in batches for t, y in zip(*b.columns)]
        if seen:
            w = ftrl(seen)
            at = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(w[at])], names=["feature", "weight"])

    rows = (examples.select("text", "toxic", F.xxhash64("doc_id", F.lit(1)).alias("_order")).repartition(1)
            .sortWithinPartitions("_order", "text").select("text", "toxic")
            .mapInArrow(learn, "feature int, weight double").collect())
    weights = np.zeros((1 << _BITS) + 1, dtype=np.float32)
    for feature, weight in rows:
        weights[feature] = weight
    return Model(float(weights[-1]), weights[:-1])


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on).

    A null text scores like an empty one. Columns with these names are replaced.
    """
    kept = docs.drop("score", "predicted")
    at = np.flatnonzero(model.weights)
    sent = docs.sparkSession.sparkContext.broadcast((model.bias, at, model.weights[at]))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bias, at, values = sent.value
        weights = np.zeros(1 << _BITS, dtype=np.float32)
        weights[at] = values
        own = Model(bias, weights)
        for texts in batches:
            # Texts leave the batch one by one, so that no second copy of all is held.
            yield pa.array((own.score(t.as_py() or "") for t in texts), pa.float64(), size=len(texts))

    return (kept.withColumn("score", score(F.col(text_col)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
