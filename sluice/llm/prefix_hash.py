"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds S[i] = sum of c[j] * B**j over j < i, modulo
the prime 2**31 - 1.  Any two spans are compared through S in constant
time, longest common extensions follow by binary search, and one
vectorised pass gives the hash of every fixed-width span, from which a
document's fingerprint keeps a small sketch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.scratch import Scratch

PRIME = (1 << 31) - 1
BASES = (1_000_003, 69_069_069)
SPAN = 16
SLOTS = 64
EMPTY = 0xFFFF
_M = np.uint64(PRIME)
_S = np.uint64(31)


def _fold(x: np.ndarray) -> np.ndarray:
    """A smaller number equal to x modulo 2**31 - 1."""
    high = x >> _S
    high += x & _M
    return high


def _reduce(x: np.ndarray) -> np.ndarray:
    """x modulo 2**31 - 1, for x below 2**62."""
    x = _fold(_fold(x))
    np.subtract(x, _M, out=x, where=x >= _M)
    return x


class Powers:
    """Powers of a base modulo the prime, extended on demand."""

    def __init__(self, base: int):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), PRIME))
            self.values = np.concatenate((self.values, _reduce(self.values * step)))
        return self.values[:n]


POWERS = tuple(Powers(b) for b in BASES)
INVERSES = tuple(Powers(pow(b, -1, PRIME)) for b in BASES)


class PrefixHashes:
    """Prefix arrays of one text under both bases."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.prefix = tuple(
            np.concatenate((np.zeros(1, np.uint64), np.cumsum(_fold(codes * p.upto(len(codes))))))
            for p in POWERS
        )

    def spans(self, width: int, base: int = 0) -> np.ndarray:
        """Hash of every span of ``width`` characters, wherever it starts."""
        sums = self.prefix[base]
        return _reduce(_fold(_fold(sums[width:] - sums[:-width])) * INVERSES[base].upto(self.length - width + 1))

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Position-free hash of text[start:end]; equal spans have equal hashes."""
        return tuple(
            int(s[end] - s[start]) % PRIME * int(inverse.upto(start + 1)[start]) % PRIME
            for s, inverse in zip(self.prefix, INVERSES)
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common run from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def sketch(hashes: PrefixHashes) -> np.ndarray:
    """Smallest mixed span hash in each of 64 slots (16 bits; all ones: no span fell there).

    A text shorter than a span counts as one span; an empty text has none.
    """
    if not hashes.length:
        return np.full(SLOTS, EMPTY, np.uint16)
    spans = hashes.spans(min(SPAN, hashes.length))
    mixed = spans * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    lowest = np.full(SLOTS, np.uint64(1 << 58), np.uint64)
    np.minimum.at(lowest, (mixed & np.uint64(SLOTS - 1)).astype(np.intp), mixed >> np.uint64(6))
    # what is kept must not depend on how small a long text's minimum is
    kept = ((lowest * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(40)) % np.uint64(EMPTY)
    return np.where(lowest == np.uint64(1 << 58), EMPTY, kept).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of spans that two texts have in common (0 to 1).

    Equal slots estimate the overlap of the span sets, J; the shared part of
    either text is 2J / (1 + J).  Two texts without spans are alike.
    """
    used = (a != EMPTY) | (b != EMPTY)
    if not used.any():
        return 1.0
    overlap = float((a[used] == b[used]).mean())
    return 2 * overlap / (1 + overlap)


def as_text(values: np.ndarray) -> str:
    return values.astype(">u2").tobytes().hex()


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, common_start long"
)
# a range's last document waits for the first one of the next range
EDGE = "range int, first_text string, last_text string"
KINDS = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}


class Printed:
    """A text with its prefix hashes and sketch."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.hashes = PrefixHashes(self.text)
        self.sketch = sketch(self.hashes)


def _compared(doc_id: int, own: Printed, following: Printed) -> tuple:
    """The result row of a document, given the next one."""
    half = len(own.text) // 2
    edited = Printed(own.text[: len(own.text) - half] + following.text[:half])
    return (
        doc_id, len(own.text), hashlib.sha256(edited.text.encode("utf-8", "surrogatepass")).hexdigest(),
        as_text(own.sketch), as_text(edited.sketch), likeness(own.sketch, edited.sketch),
        likeness(own.sketch, following.sketch), own.hashes.common_extension(0, edited.hashes, 0),
    )


def _batches(rows: Iterator[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    fields = [c.split() for c in schema.split(", ")]
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, KINDS[kind]) for c, (_, kind) in zip(zip(*part), fields)], [name for name, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _compare_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of a sorted range of documents (doc_id, text), and its edge."""

    def results() -> Iterator[tuple]:
        first = last = held = None
        for doc_id, text in _rows(batches):
            printed = Printed(text)
            if held:
                yield (*_compared(last, held, printed), None, None, None)
            else:
                first = printed.text
            last, held = doc_id, printed
        if held:
            yield (last, *[None] * 7, TaskContext.get().partitionId(), first, held.text)

    return _batches(results(), f"{RESULT}, {EDGE}")


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (_compared(doc_id, Printed(text), Printed(following)) for doc_id, text, following in _rows(batches))
    return _batches(rows, RESULT)


def document_fingerprints(documents: DataFrame, scratch: Scratch, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy and with the next document.

    The edited copy ends in the start of the next document by doc_id (after
    the last: the first).  Null texts count as empty; rows that repeat an id
    are ordered by their text, so the result does not depend on the input's
    order.  ``common_start`` is the longest common start of a text and its
    edited copy, in characters.  An empty table gives an empty result.

    Spark cuts the documents into sorted ``ranges``, one for each task.  Only
    the last document of a range needs a text from another, so each range
    passes on its first text; just the ranges' numbers reach the driver.
    """
    spark = documents.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        ranges, "doc_id").sortWithinPartitions("doc_id", "text")
    compared, _ = scratch.save(in_order.mapInArrow(_compare_range, f"{RESULT}, {EDGE}"))
    inside = compared.filter("range is null").select(*[c.split()[0] for c in RESULT.split(", ")])
    edges = compared.filter("range is not null")
    used = sorted(r[0] for r in edges.select("range").collect())
    if not used:
        return inside
    following = spark.createDataFrame(list(zip(used, [*used[1:], used[0]])), "range int, next int")
    firsts = edges.select(F.col("range").alias("next"), F.col("first_text").alias("following"))
    pairs = edges.join(following, "range").join(firsts, "next").select("doc_id", "last_text", "following")
    return inside.union(pairs.mapInArrow(_compare_edges, RESULT))
