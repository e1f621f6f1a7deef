"""Finding benchmark passages in training documents by q-gram filtering.

If a passage of m characters occurs with at most k edits, the two share at
least m - q + 1 - k*q of their q-grams, all close to one diagonal.  So
regions rich in benchmark q-grams are located first; shared q-grams are then
counted per passage in overlapping diagonal bands; and bands that reach the
bound are verified by a banded alignment.  Benchmarks are taken in blocks of
bounded size, each compared with all documents in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 10
EDIT_RATE = 0.05
BLOCK_CHARS = 4_000_000
PIECE_CHARS = 1 << 19
TABLE_BITS = 22
WINDOW = 64
# a q-gram that a passage holds so often (rulers, padding) is counted by whole bands
OFTEN = 16
PAIRS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
MATCHES = "doc_id long, item_id long, start long, length long, edits long"


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split()) if text else ""


def gram_codes(text: str, q: int = Q) -> np.ndarray:
    """Hash of the q-gram at every character."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = len(chars) - q + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    codes = chars[:size].copy()
    for i in range(1, q):
        codes *= MIX
        codes += chars[i : i + size]
    return codes


def edit_budget(length: int, q: int = Q, rate: float = EDIT_RATE) -> int:
    """Edits allowed in a passage: a share of its length, and few enough for the q-gram bound to hold."""
    return max(0, min(int(rate * length), (length - q) // q))


@dataclass
class PassageIndex:
    """The q-grams of one block of benchmark passages.

    ``codes`` is sorted; ``items`` and ``offsets`` say where each code occurs.
    A code that one passage holds OFTEN times or more stands in ``repeated``
    instead, with a column for each such passage: code, item, first and last
    offset, and number of occurrences.
    """

    ids: list[int]
    texts: list[str]
    codes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    repeated: np.ndarray
    budgets: np.ndarray
    bounds: np.ndarray
    density: int
    reach: int

    @classmethod
    def of(cls, passages: list[tuple[int, str]]) -> PassageIndex:
        grams = [gram_codes(text) for _, text in passages]
        codes = np.concatenate(grams)
        sizes = np.array([len(g) for g in grams])
        items = np.repeat(np.arange(len(grams)), sizes)
        offsets = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        lengths = np.array([len(text) for _, text in passages])
        budgets = np.array([edit_budget(n) for n in lengths.tolist()])
        bounds = np.maximum(1, sizes - budgets * Q)
        # an occurrence spans so many windows, one of which holds its share of the common q-grams
        spans = -(-(lengths + budgets) // WINDOW) + 1
        order = np.lexsort((offsets, items, codes))
        codes, items, offsets = codes[order], items[order], offsets[order]
        first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (items[1:] != items[:-1])))
        number = np.diff(np.append(first, len(codes)))
        often, rare = number >= OFTEN, np.repeat(number < OFTEN, number)
        low = first[often]
        last = low + number[often] - 1
        repeated = np.stack([codes[low].view(np.int64), items[low], offsets[low], offsets[last], number[often]])
        return cls(
            [i for i, _ in passages], [t for _, t in passages], codes[rare], items[rare], offsets[rare], repeated,
            budgets, bounds, int(max(1, (bounds // spans).min())), int((lengths + budgets).max()),
        )

    def slots(self) -> np.ndarray:
        """Table of the hash slots that hold a q-gram."""
        table = np.zeros(1 << TABLE_BITS, np.uint8)
        for codes in (self.codes, self.repeated[0].view(np.uint64)):
            table[(codes * MIX) >> np.uint64(64 - TABLE_BITS)] = 1
        return table

    def bands(self, region: str) -> tuple[np.ndarray, np.ndarray]:
        """(keys, shared): the q-grams that a region shares with each passage in each diagonal band.

        A key is item << 40 | band.  Bands are twice as wide as the edits can
        drift, each overlapping the next by half.  A repeated q-gram counts in
        full in every band that it can reach, which is never too little.
        """
        codes = gram_codes(region)
        zero = len(region) + self.reach
        first = np.searchsorted(self.codes, codes, "left")
        number = np.searchsorted(self.codes, codes, "right") - first
        keys, shared = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        pairs = np.cumsum(number)
        cuts = np.searchsorted(pairs, np.arange(PAIRS, pairs[-1] if len(pairs) else 0, PAIRS)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(codes)]):
            own = number[low:high]
            at = np.repeat(np.arange(low, high), own)
            entry = np.arange(len(at)) - np.repeat(np.cumsum(own) - own, own) + np.repeat(first[low:high], own)
            items = self.items[entry]
            band = (at - self.offsets[entry] + zero) // (2 * self.budgets[items] + 1)
            part = np.unique(np.concatenate([items << 40 | band, items << 40 | np.maximum(band - 1, 0)]), return_counts=True)
            keys.append(part[0])
            shared.append(part[1])
        for code, item, start, end, occurrences in self.repeated[:, np.isin(self.repeated[0], codes.view(np.int64))].T.tolist():
            at = np.flatnonzero(codes.view(np.int64) == code) + zero
            width = 2 * int(self.budgets[item]) + 1
            low, high = np.maximum((at - end) // width - 1, 0), (at - start) // width
            open_bands = np.bincount(low, minlength=high[-1] + 2) - np.bincount(high + 1, minlength=high[-1] + 2)
            reached = np.flatnonzero(np.cumsum(open_bands))
            keys.append(item << 40 | reached)
            shared.append(np.full(len(reached), occurrences))
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        return keys, np.bincount(place, np.concatenate(shared), len(keys)).astype(np.int64)


def banded_edits(passage: str, region: str, shift: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Best alignment of a passage within a region, near one diagonal.

    Position i of the passage is compared with positions i + shift to
    i + shift + width of the region; the region's ends are free.  Returns
    (edits, start, end) in the region, or None above the budget.
    """
    p = np.frombuffer(passage.encode("utf-32-le", "surrogatepass"), np.uint32)
    r = np.frombuffer(region.encode("utf-32-le", "surrogatepass"), np.uint32)
    size = width + 1
    padded = np.zeros(len(r) + 2 * (size + len(p)) + abs(shift), np.uint32)
    lead = size + len(p) + max(0, -shift)
    padded[lead : lead + len(r)] = r
    steps, far = np.arange(size), len(p) + len(r)
    # cost[d]: edits of passage[:i] against the region up to i + shift + d
    at = shift + steps
    cost = np.where((at >= 0) & (at <= len(r)), 0, far)
    start = at.copy()
    for i, char in enumerate(p):
        window = padded[lead + i + shift : lead + i + shift + size]
        at = i + 1 + shift + steps
        best, origin = cost + (window != char), start
        above = np.append(cost[1:] + 1, far)
        take = above < best
        best, origin = np.where(take, above, best), np.where(take, np.append(start[1:], 0), origin)
        best = np.where((at >= 0) & (at <= len(r)), best, far)
        lowest = np.minimum.accumulate(best - steps)
        source = np.maximum.accumulate(np.where(best - steps == lowest, steps, 0))
        cost, start = lowest + steps, origin[source]
    end = int(cost.argmin())
    if cost[end] > budget:
        return None
    return int(cost[end]), int(start[end]), int(len(p) + shift + end)


def matches(index: PassageIndex, text: str, rich: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(item, start, length, edits) of the passages in a text, given its rich positions."""
    # join what lies within a passage's reach of a rich window into regions
    cuts = np.flatnonzero(np.diff(rich) > index.reach)
    found = {}
    for low, high in zip(rich[np.append(0, cuts + 1)].tolist(), rich[np.append(cuts, len(rich) - 1)].tolist()):
        begin = max(0, low - index.reach)
        region = text[begin : high + WINDOW + Q + index.reach]
        keys, shared = index.bands(region)
        for key in keys[shared >= index.bounds[keys >> 40]].tolist():
            item, number = key >> 40, key & ((1 << 40) - 1)
            passage, budget = index.texts[item], int(index.budgets[item])
            width = 2 * budget + 1
            shift = number * width - len(region) - index.reach - budget
            exact = region.find(passage, max(0, shift), shift + 2 * width + budget + len(passage))
            if exact >= 0:
                hit = (0, exact, exact + len(passage))
            else:
                hit = banded_edits(passage, region, shift, 2 * width + 2 * budget, budget)
            if hit:
                edits, start, end = hit
                place = (item, (begin + start) // max(1, len(passage)))
                if place not in found or edits < found[place][3]:
                    found[place] = (item, begin + start, end - start, edits)
    return sorted(found.values(), key=lambda m: (m[1], m[0]))


def find_passages(index: PassageIndex, table: np.ndarray, texts: list[str]) -> Iterator[tuple[int, tuple]]:
    """(text number, match) for all texts, which are scanned joined together."""
    joined = "\x00".join(texts)
    codes = gram_codes(joined)
    if not len(codes):
        return
    hits = table[(codes * MIX) >> np.uint64(64 - TABLE_BITS)]
    windows = np.add.reduceat(hits, np.arange(0, len(hits), WINDOW), dtype=np.int64)
    rich = np.flatnonzero(windows >= index.density) * WINDOW
    if not len(rich):
        return
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    # a window may reach into the following texts, and hold short ones whole
    first = np.searchsorted(starts, rich, "right") - 1
    last = np.minimum(np.searchsorted(starts, rich + WINDOW - 1, "right") - 1, len(texts) - 1)
    touched = np.bincount(first, minlength=len(starts)) - np.bincount(last + 1, minlength=len(starts))
    for number in np.flatnonzero(np.cumsum(touched)).tolist():
        own = rich[np.searchsorted(last, number) : np.searchsorted(first, number, "right")] - starts[number]
        for match in matches(index, texts[number], np.maximum(own, 0)):
            yield number, match


def passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Benchmark passages, normalised, in blocks of bounded size."""
    block, size = [], 0
    rows = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        text = normalised(text)
        if len(text) >= Q:
            block.append((item, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark passage found in a document: doc_id, item_id, start, length, edits.

    Positions count characters of the normalised text.  A passage may
    differ by 5 % of its characters.  Null and empty documents match
    nothing; passages of under ten characters are too short to tell a leak
    and are passed over; repeated rows are reported each.
    """
    spark = documents.sparkSession
    names = [c.split()[0] for c in MATCHES.split(", ")]
    found = spark.createDataFrame([], MATCHES)
    for block in passage_blocks(benchmark):
        shared = spark.sparkContext.broadcast(PassageIndex.of(block))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            table = index.slots()
            for batch in batches:
                ids, texts, rows, start, size = batch.column(0).to_pylist(), [], [], 0, 0
                for at, text in enumerate(batch.column(1)):
                    texts.append(normalised(text.as_py()))
                    size += len(texts[-1])
                    if size >= PIECE_CHARS or at == len(ids) - 1:
                        for number, (item, *match) in find_passages(index, table, texts):
                            rows.append((ids[start + number], index.ids[item], *match))
                        texts, start, size = [], at + 1, 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        found = found.union(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MATCHES))
    return found


def without_leaks(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage was found, unchanged; null ids stay."""
    return documents.join(matches.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
