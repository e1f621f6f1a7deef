"""Packing tokenised documents into fixed-length training sequences.

Every document is cut into full sequences and one remainder.  The lengths
of all pieces form a table of at most one row per token count, so the
packing is planned on counts alone: minimum bin slack fills one sequence at
a time with the multiset of remaining lengths that comes closest to its
capacity, found by a subset-sum over a bitset, and repeats that pattern as
often as the counts allow.  The plan then places each piece by its rank
among the pieces of its length, whatever the number of documents.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sluice.llm.words import sole_cache
from sluice.scratch import Scratch

CAPACITY = 4096
CACHED_WORDS = 1_000_000
END_ID = 2
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, place long"
)
# words whose tokens are those of their lower-cased letters, then those of their punctuation
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]*)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition; by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    The tokenizer never joins characters across white space, so a text's
    ids are those of its words, and most words of a text were met before.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(definition)
        # plain pieces skip normalising and splitting: the merges take their bytes, written as letters
        self.merges = self.whole.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {
            code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x100) if code not in (0xD7, 0xF7)
        }

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if not plain:
            ids = _packed(self.whole.encode(word, add_special_tokens=False).ids)
        elif plain[2] or not word.islower():
            ids = self[plain[1].lower()]
            if plain[2]:
                ids += self[plain[2]]
        else:
            written = word if word.isascii() else word.translate(self.letters)
            ids = _packed([token.id for token in self.merges.tokenize(written)])
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


TOKENS: dict[int, WordTokens] = {}


def word_tokens(definition: str) -> WordTokens:
    """One cache per tokenizer and Python worker."""
    key = zlib.crc32(definition.encode())
    if key not in TOKENS:
        TOKENS[key] = WordTokens(definition)
    return TOKENS[key]


def tokenised_pieces(documents: DataFrame, definition: str) -> DataFrame:
    """Cut every document's ids (with the end id) into pieces of at most one sequence.

    ``task`` and ``place`` number the pieces of each length in the order in
    which one task met them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    names = [c.split()[0] for c in PIECES.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, met = sole_cache(word_tokens(shared.value)), TaskContext.get().partitionId(), {}
        end = _packed([END_ID])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = (tokens.ids(text) if text else b"") + end
                total = len(ids) // 4
                for start in range(0, total, CAPACITY):
                    piece = ids[4 * start : 4 * (start + CAPACITY)]
                    length = len(piece) // 4
                    place = met[length] = met.get(length, -1) + 1
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, task, place))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths that wastes least of one sequence.

    It holds the largest length left.  A sum is wasteless at the capacity
    or at a power of two, where sequences are not padded.
    """
    largest = max(counts)
    room = capacity - largest
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        most = min(counts[length] - (length == largest), room // length)
        if most <= 0:
            continue
        steps.append((length, most, reach))
        left, size = most, 1
        while left:
            size = min(size, left)
            reach |= (reach << (length * size)) & mask
            left -= size
            size *= 2
        if reach >> room & 1:
            break
    best = reach.bit_length() - 1
    if best != room:
        powers = [1 << p for p in range(capacity.bit_length()) if largest <= 1 << p <= capacity]
        best = next((p - largest for p in reversed(powers) if reach >> (p - largest) & 1), best)
    fill = {largest: 1}
    for length, most, before in reversed(steps):
        used = next(k for k in range(most + 1) if best >= k * length and before >> (best - k * length) & 1)
        if used:
            fill[length] = fill.get(length, 0) + used
            best -= used * length
    return fill


@dataclass
class PackingPlan:
    """Runs of pieces of one length: where each run starts, and how it fills sequences."""

    base: np.ndarray
    first: np.ndarray
    each: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces with these lengths and ranks."""
        ordinal = self.base[length] + rank
        run = np.searchsorted(self.first, ordinal, side="right") - 1
        within = ordinal - self.first[run]
        return (
            self.sequence[run] + within // self.each[run],
            self.offset[run] + within % self.each[run] * self.length[run],
        )


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Plan all sequences from the number of pieces of each length."""
    base = np.zeros(capacity + 2, np.int64)
    for length, number in counts.items():
        base[length + 1] = number
    base = np.cumsum(base)
    left, used, runs, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        fill = best_fill(left, capacity)
        times = min(left[length] // number for length, number in fill.items())
        offset = 0
        for length, number in fill.items():
            runs.append((base[length] + used[length], number, length, sequence, offset))
            offset += length * number
            used[length] += number * times
            left[length] -= number * times
            if not left[length]:
                del left[length]
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return PackingPlan(base, *columns)


def pack(documents: DataFrame, definition: str, scratch: Scratch) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset.  A null or empty text is the end id alone; repeated rows are
    packed one by one; an empty table gives an empty result.
    """
    pieces, _ = scratch.save(tokenised_pieces(documents, definition))
    shares = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        "length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    # at most one row for each length up to a sequence's
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = documents.sparkSession.sparkContext.broadcast(plan_packing(counts))

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    at = pieces.join(shares, ["length", "task"]).withColumn("at", placed("length", F.col("before") + F.col("place")))
    return at.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset"
    )
