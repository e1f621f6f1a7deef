"""Text quality scores from a hashed word n-gram logistic regression.

Words and pairs of neighbouring words are hashed into one weight vector,
trained online with follow-the-regularised-leader (FTRL-Proximal) updates.
A text's score is one sparse dot product, so scoring is a single pass in
which tasks share only the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sluice.llm.words import sole_cache

WORD = re.compile(r"\w+|[^\w\s]+")
REPEAT = zlib.crc32(b"\x00repeat")
CACHED_WORDS = 300_000


class WordHashes(dict):
    """Hash of every word met, forgotten as a whole when there are too many."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        code = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return code


HASHES = WordHashes()


def features(text: str | None, bits: int) -> np.ndarray:
    """Slots of a text's words and word pairs, repeats included.

    A word equal to the one before it counts as one common "repeat" word,
    so that texts that say one word over and over resemble each other.
    """
    words = WORD.findall(text) if text else []
    if not words:
        return np.zeros(0, np.int64)
    codes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    codes[1:][codes[1:] == codes[:-1]] = REPEAT
    pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]
    every = np.concatenate((codes, pairs)) * np.uint64(0x9E3779B97F4A7C15)
    return (every >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class QualityModel:
    """Trained weights; slot values are counts over the square root of their number."""

    bits: int
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of good quality; a text without words gets the bias alone."""
        slots = features(text, self.bits)
        margin = self.bias + (self.weights[slots].sum() / np.sqrt(len(slots)) if len(slots) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def train(
    examples: Iterable[tuple[str | None, int]],
    bits: int = 18,
    passes: int = 2,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 1.0,
) -> QualityModel:
    """FTRL-Proximal over (text, label) pairs, in the order given.

    Without examples every score is one half.
    """
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    prepared = []
    for text, label in examples:
        slots, counts = np.unique(features(text, bits), return_counts=True)
        values = np.append(counts / np.sqrt(max(counts.sum(), 1)), 1.0)
        prepared.append((np.append(slots, size), values, label))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for at, values, label in prepared:
            now = weights(at)
            chance = 1 / (1 + np.exp(-np.clip(now @ values, -35, 35)))
            gradient = (chance - label) * values
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * now
            n[at] += gradient**2
    final = weights(slice(None))
    return QualityModel(bits, final[:size].astype(np.float32), float(final[size]))


def training_examples(
    documents: DataFrame, labels: DataFrame, usable: Column, max_examples: int = 6_000
) -> list[tuple[str, int]]:
    """At most ``max_examples`` labelled texts, chosen and ordered by a hash of the id.

    ``usable`` is the condition on labels to learn from.  Null labels are
    passed over.  Only the chosen ids are joined to the documents, so no
    other text is moved.
    """
    pick = F.xxhash64(F.col("doc_id"), F.lit("quality"))
    chosen = (
        labels.filter(usable & F.col("quality").isNotNull())
        .select("doc_id", "quality", pick.alias("pick"))
        .orderBy("pick", "doc_id")
        .limit(max_examples)
    )
    # at most max_examples rows of three numbers
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return [(r["text"], r["quality"]) for r in found.orderBy("pick", "text").collect()]


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability of good quality to every row; null and empty texts are scored too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sole_cache(HASHES)
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return documents.withColumn(into, scored(text))
