"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with the counts of the bytes that
followed them in its training texts.  A byte's code length is that of the
longest context that has seen it, plus an escape for every longer context
that has not (method C: the escape weighs as much as the number of distinct
successors).  Counts are frozen after training, so a byte's code length
depends on its last few bytes only; it is worked out once per context and
looked up for whole batches of texts.  The language with the shortest total
code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
PIECE = 1 << 18


@dataclass
class ContextTrees:
    """The context trees of all languages, merged into one.

    Node 0 is the root.  ``child`` maps node * 256 + byte to the longer
    string's node (0: none).  ``symbol[n, l]`` is the code length in bits,
    in language l, of node n's last byte after the bytes before it;
    ``escape[n, l]`` sums the escapes from context n down to the root.
    ``before`` is the context in which node n's last byte was counted.
    """

    languages: list[str]
    order: int
    child: np.ndarray
    before: np.ndarray
    symbol: np.ndarray
    escape: np.ndarray


def _grams(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte strings of one length, as big-endian numbers, with their counts."""
    codes = []
    for text in texts:
        data = np.frombuffer(text, np.uint8).astype(np.uint64)
        size = len(data) - length + 1
        if size > 0:
            code = np.zeros(size, np.uint64)
            for i in range(length):
                code = (code << np.uint64(8)) | data[i : i + size]
            codes.append(code)
    return np.unique(np.concatenate(codes) if codes else np.zeros(0, np.uint64), return_counts=True)


def train(samples: dict[str, list[bytes]], order: int = 3) -> ContextTrees:
    """Build the merged trees from each language's texts; ``order`` is the longest context."""
    languages = sorted(samples)
    width = len(languages)
    codes, counts = [np.zeros(1, np.uint64)], [np.zeros((1, width))]
    for length in range(1, order + 2):
        found = [_grams(samples[name], length) for name in languages]
        every = np.unique(np.concatenate([f[0] for f in found]))
        table = np.zeros((len(every), width))
        for column, (own, number) in enumerate(found):
            table[np.searchsorted(every, own), column] = number
        codes.append(every)
        counts.append(table)
    starts = np.cumsum([0] + [len(c) for c in codes])
    nodes = starts[-1]

    def index(length: int, code: np.ndarray) -> np.ndarray:
        return starts[length] + np.searchsorted(codes[length], code)

    child = np.zeros(starts[order + 1] * 256, np.int32)
    before = np.zeros(nodes, np.int32)
    symbol, escape = np.zeros((nodes, width), np.float64), np.zeros((nodes, width), np.float64)
    total, distinct = np.zeros((nodes, width)), np.zeros((nodes, width))
    for length in range(1, order + 2):
        parent = index(length - 1, codes[length] >> np.uint64(8))
        own = np.arange(starts[length], starts[length + 1])
        child[parent * 256 + (codes[length] & np.uint64(255)).astype(np.int64)] = own
        before[own] = parent
        np.add.at(total, parent, counts[length])
        np.add.at(distinct, parent, counts[length] > 0)
    weight = total + distinct
    own_escape = np.where(total > 0, np.log2(np.maximum(weight, 1) / np.maximum(distinct, 1)), 0)
    # a byte that no context has seen is one of 256
    escape[0], symbol[0] = own_escape[0], 8.0
    for length in range(1, order + 2):
        own = np.arange(starts[length], starts[length + 1])
        shorter = index(length - 1, codes[length] & np.uint64((1 << (8 * (length - 1))) - 1)) if length > 1 else 0
        escape[own] = own_escape[own] + escape[shorter]
        seen, context = counts[length], before[own]
        direct = np.log2(np.maximum(weight[context], 1) / np.maximum(seen, 1))
        symbol[own] = np.where(seen > 0, direct, own_escape[context] + symbol[shorter])
    return ContextTrees(
        languages, order, child, before, symbol.astype(np.float32), escape.astype(np.float32)
    )


def code_lengths(trees: ContextTrees, texts: list[bytes]) -> np.ndarray:
    """Bits that each language needs for each text (texts x languages)."""
    out = np.zeros((len(texts), len(trees.languages)))
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= PIECE):
            size += len(texts[end])
            end += 1
        if size:
            out[start:end] = _code_lengths(trees, texts[start:end])
        start = end
    return out


def _code_lengths(trees: ContextTrees, texts: list[bytes]) -> np.ndarray:
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts), np.uint8)
    first = starts[lengths > 0]
    # suffix[i]: node of the string of the current length that ends at byte i, 0 if none
    suffix = trees.child[data].copy()
    longest, context = suffix.copy(), np.zeros(len(data), np.int32)
    for length in range(2, trees.order + 2):
        previous = np.concatenate((np.zeros(1, np.int32), suffix[:-1]))
        previous[first] = 0
        np.copyto(context, previous, where=previous > 0)
        suffix = trees.child[previous.astype(np.int64) * 256 + data]
        suffix[previous == 0] = 0
        np.copyto(longest, suffix, where=suffix > 0)
    bits = trees.symbol[longest] + (trees.escape[context] - trees.escape[trees.before[longest]])
    unseen = longest == 0
    if unseen.any():
        bits[unseen] = trees.symbol[0] + trees.escape[context[unseen]]
    out = np.zeros((len(texts), len(trees.languages)))
    out[lengths > 0] = np.add.reduceat(bits, first, axis=0, dtype=np.float64)
    return out


def training_sample(
    documents: DataFrame, usable, per_language: int = 1000, text: str = "text", lang: str = "lang"
) -> dict[str, list[bytes]]:
    """At most ``per_language`` different whole texts of each language, chosen by a hash of the text.

    ``usable`` is the condition on rows to learn from; null and empty texts
    and null languages are passed over.
    """
    rows = documents.filter(usable & F.col(lang).isNotNull() & (F.col(text) != "")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("pick"), F.col(text).alias("text")
    )
    # one number for each language; it is about a fifth more than asked for, to be cut exactly below
    sizes = rows.select("lang", "pick").distinct().groupBy("lang").count().collect()
    if not sizes:
        return {}
    limit = F.lit(2.0**64)
    for name, number in sizes:
        limit = F.when(F.col("lang") == name, 1.2 * 2.0**64 * per_language / number).otherwise(limit)
    drawn = rows.filter(F.col("pick").cast("double") + 2.0**63 < limit)
    sampled = drawn.dropDuplicates(["lang", "pick"]).orderBy("pick")
    out: dict[str, list[bytes]] = {}
    for name, _, content in sampled.collect():
        texts = out.setdefault(name, [])
        if len(texts) < per_language:
            texts.append(content.encode())
    return out


def predict_language(documents: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add lang_pred and score (the winner's posterior probability, equal priors) to every row.

    A null text, or one without a letter, is ``und`` with score 0; so is
    every text when nothing was learned.  Equal code lengths go to the
    language that comes first by name.
    """
    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf(kind)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            known = np.array([bool(t and LETTER.search(t)) for t in batch], bool)
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            if model.languages and known.any():
                bits = code_lengths(model, [t.encode() for t, k in zip(batch, known) if k])
                best[known] = bits.argmin(1)
                score[known] = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return documents.withColumn("__language", predicted(text)).withColumns(
        {"lang_pred": F.col("__language.lang_pred"), "score": F.col("__language.score")}
    ).drop("__language")
