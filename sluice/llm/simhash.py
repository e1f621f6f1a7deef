"""SimHash near-duplicates by multi-index hashing.

A document's fingerprint holds, bit by bit, the majority of its shingles'
hashes, so small edits flip few bits.  Fingerprints within a few bits are
found by cutting them into segments: if two differ in at most k bits, then
in some segment they differ by no more than that segment's small radius.
Each fingerprint therefore looks up, per segment, every value of a small
Hamming ball, and each match is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sluice.llm.components import connected_components
from sluice.scratch import Scratch

HASH_SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text; 0 when it is null or has no word.

    Words are separated by ASCII white space and A-Z is lower-cased; a text
    shorter than a shingle is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest = xxhash.xxh64_digest
    raw = b"".join([digest(joined[i:j], HASH_SEED) for i, j in zip(first.tolist(), last.tolist())])
    rows = np.frombuffer(raw, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(rows), 8192):
        ones += np.unpackbits(rows[start : start + 8192], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(rows)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Add the column ``simhash`` (long) to every row."""

    @F.pandas_udf(LongType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("simhash", of(text))


SEGMENTS = 3


def segment_plan(max_distance: int, segments: int = SEGMENTS) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment.

    The radii plus one sum to ``max_distance + 1``: were each segment's
    distance above its radius, the total would exceed the maximum.
    """
    segments = min(segments, max_distance + 1)
    spare, shift, plan = max_distance + 1 - segments, 0, []
    for i in range(segments):
        width = (64 - shift) // (segments - i)
        plan.append((shift, width, spare // segments + (i < spare % segments)))
        shift += width
    return plan


def _keys(max_distance: int, ball: bool, segments: int):
    """Array of lookup keys (segment number above the segment's bits) of column ``fp``."""
    keys = []
    for number, (shift, width, radius) in enumerate(segment_plan(max_distance, segments)):
        own, tag = F.col("fp"), 0
        if width < 64:
            own = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
            tag = number << 58
        for size in range(radius + 1 if ball else 1):
            for bits in combinations(range(width), size):
                keys.append(own.bitwiseXOR(F.lit(tag + sum(1 << b for b in bits))))
    return F.array(*keys)


def near_links(distinct: DataFrame, max_distance: int, scratch: Scratch, segments: int = SEGMENTS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints ``fp`` within ``max_distance`` bits.

    First every fingerprint is tied to the smallest one of its segment
    buckets when close enough.  That merges a dense group of near copies at
    linear cost, so the lookups that follow return only pairs from groups
    not yet joined, never all pairs of a large group.
    """
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_distance
    exact = distinct.select("fp", F.explode(_keys(max_distance, False, segments)).alias("key"))
    leaders = exact.groupBy("key").agg(F.min("fp").alias("other"))
    tied, _ = scratch.save(
        exact.join(leaders, "key").filter((F.col("fp") != F.col("other")) & near).select("fp", "other").distinct()
    )
    grouped = distinct.join(
        connected_components(tied, scratch).withColumnRenamed("node", "fp"), "fp", "left"
    ).select("fp", F.coalesce("component", "fp").alias("part"))
    grouped, _ = scratch.save(grouped)
    table = grouped.select(
        F.explode(_keys(max_distance, False, segments)).alias("key"), F.col("fp").alias("other"), F.col("part").alias("rest")
    )
    probes = grouped.select(F.explode(_keys(max_distance, True, segments)).alias("key"), "fp", "part")
    found = probes.join(
        table, (probes["key"] == table["key"]) & (F.col("part") != F.col("rest")) & near
    ).select("fp", "other")
    return tied.union(found)


def near_duplicates(
    documents: DataFrame, scratch: Scratch, shingle_words: int, max_distance: int, doc_id: str = "doc_id",
    segments: int = SEGMENTS,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, simhash, component_id), one row per input row; the
    component is named by its smallest document id.  Texts without words
    share fingerprint 0 and are linked like any others; an empty table gives
    an empty result.

    The number of ``segments`` changes the work, never the groups.  At 4 bits,
    three look up 45 keys for each fingerprint, which meets one in 47,000 of
    all others by chance; two look up 562 keys, and it meets one in 7 million.
    Two are less work from some 25 million different fingerprints on.
    """
    printed, _ = scratch.save(
        fingerprints(documents.select(doc_id, "text"), shingle_words).select(F.col(doc_id).alias("doc_id"), "simhash")
    )
    distinct, _ = scratch.save(
        printed.groupBy(F.col("simhash").alias("fp")).agg(F.min("doc_id").alias("first"))
    )
    parts = connected_components(near_links(distinct.select("fp"), max_distance, scratch, segments), scratch)
    named = distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(smallest, "component").select(F.col("fp").alias("simhash"), "component_id")
    return printed.join(ids, "simhash").select("doc_id", "simhash", "component_id")
