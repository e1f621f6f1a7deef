"""Hard negatives for contrastive training, from exact integer inner products.

Anchors and candidates are dealt into blocks of bounded size, and every
pair of blocks meets in one group.  There, tiles are multiplied by Strassen's
recursion: seven half-size products instead of eight, odd sides padded with
zeros, all sums in 64-bit integers.  What a block has to offer an anchor is
kept in small heaps, one for its positives and one for each positive's
window of negatives, and the heaps of all blocks are merged by anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.scratch import Scratch

SCALE = 256
COMPONENT_LIMIT = 1 << 22
BLOCK_ROWS = 1 << 18
LEAST_BLOCK_ROWS = 1 << 11
TILE_ANCHORS, TILE_CANDIDATES = 256, 4096
LEAF = 32
EXACT_DOUBLE = 1 << 53
NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices (modulo 2**64, should it overflow)."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * k
        if largest < EXACT_DOUBLE:  # doubles hold every partial sum exactly
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def first_of_each(group: np.ndarray, score: np.ndarray, ident: np.ndarray, size: int) -> np.ndarray:
    """Positions of each group's ``size`` best entries: highest scores, ties by smaller id."""
    order = np.lexsort((ident, ~score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, np.int64)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < size]


class Heaps:
    """The best entries of many numbered groups; heaps of other tiles can be merged in."""

    def __init__(self, size: int):
        self.size = size
        self.group = self.score = self.ident = np.zeros(0, np.int64)

    def merge(self, group: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        group, score, ident = (np.concatenate(pair) for pair in
                               ((self.group, group), (self.score, score), (self.ident, ident)))
        kept = first_of_each(group, score, ident, self.size)
        self.group, self.score, self.ident = group[kept], score[kept], ident[kept]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _tiles(anchors: pa.Table, candidates: pa.Table):
    """(anchor rows, candidate rows, scores) of every pair of tiles in two blocks."""
    left, right = _matrix(anchors["components"]), _matrix(candidates["components"])
    width = min(left.shape[1], right.shape[1])  # what one side lacks counts as zeros
    for a in range(0, len(left), TILE_ANCHORS):
        for c in range(0, len(right), TILE_CANDIDATES):
            rows, columns = slice(a, a + TILE_ANCHORS), slice(c, c + TILE_CANDIDATES)
            yield rows, columns, strassen(left[rows, :width], right[columns, :width].T)


def _positives(size: int):
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps = Heaps(size)
        ids, labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
        other_ids, other_labels = (candidates[c].to_numpy() for c in ("vec_id", "label"))
        for rows, columns, scores in _tiles(anchors, candidates):
            for label in np.unique(labels[rows]).tolist():
                own = np.flatnonzero(labels[rows] == label)
                same = np.flatnonzero(other_labels[columns] == label)
                if not len(same):
                    continue
                found = scores[np.ix_(own, same)]
                found[ids[rows][own, None] == other_ids[columns][same]] = NONE
                if len(same) > size:
                    least = np.partition(found, -size, axis=1)[:, -size, None]
                    at, to = np.nonzero((found >= least) & (found != NONE))
                else:
                    at, to = np.nonzero(found != NONE)
                heaps.merge(own[at] + rows.start, found[at, to], other_ids[columns][same[to]])
        return pa.table({"anchor_id": ids[heaps.group], "positive_id": heaps.ident, "positive_score": heaps.score})

    return best


def _negatives(size: int, low: int, high: int):
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps = Heaps(size)
        positives = anchors["positives"].combine_chunks()
        number = positives.value_lengths().to_numpy(zero_copy_only=False)
        offset = np.r_[0, np.cumsum(number)]
        each = positives.flatten()
        positive_ids, positive_scores = (each.field(c).to_numpy() for c in ("positive_id", "positive_score"))
        least, most = -(-low * positive_scores // 100), high * positive_scores // 100
        widest = np.array([
            (least[a:b].min(), most[a:b].max()) for a, b in zip(offset[:-1], offset[1:])
        ], np.int64).reshape(-1, 2)
        ids, labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
        other_ids, other_labels = (candidates[c].to_numpy() for c in ("vec_id", "label"))
        for rows, columns, scores in _tiles(anchors, candidates):
            within = (scores >= widest[rows, :1]) & (scores <= widest[rows, 1:])
            within &= labels[rows, None] != other_labels[columns]
            at, to = np.nonzero(within)
            found, ident, anchor = scores[at, to], other_ids[columns][to], at + rows.start
            for place in range(int(number[rows].max(initial=0))):
                positive = np.minimum(offset[anchor] + place, len(least) - 1)
                fits = (place < number[anchor]) & (found >= least[positive]) & (found <= most[positive])
                heaps.merge(positive[fits], found[fits], ident[fits])
        return pa.table({
            "anchor_id": np.repeat(ids, number)[heaps.group], "positive_id": positive_ids[heaps.group],
            "positive_score": positive_scores[heaps.group],
            "negative_id": heaps.ident, "negative_score": heaps.score,
        })

    return best


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, components) of the usable rows, one for each id, in whole numbers.

    A component is floor(256 x), held within 2**22 either way so that no
    score can overflow.
    """
    x = lambda c: c.cast("double")
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(x(c)) & (F.abs(x(c)) < float("inf")))
    whole = F.transform("embedding", lambda c: F.greatest(
        F.least(F.floor(x(c) * SCALE), F.lit(COMPONENT_LIMIT)), F.lit(-COMPONENT_LIMIT)).cast("int"))
    rows = embeddings.filter("vec_id is not null and label is not null and embedding is not null").filter(usable)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       whole.alias("components")).groupBy("vec_id").agg(
        F.min(F.struct("label", "components")).alias("v")).select("vec_id", "v.label", "v.components")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    scratch: Scratch,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """For each anchor and positive, the best other-label rows scoring ``low`` to ``high`` % of the positive.

    ``embeddings`` holds vec_id, embedding and label; ``is_anchor`` is a
    condition on vec_id.  An anchor's positives are its best rows of the
    same label.  Higher scores come first, equal ones by smaller vec_id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    Rows with a null id or label, a null vector, or a null or non-finite
    component take no part.  Of rows that repeat an id, the one with the
    smallest label and vector counts.  A shorter vector goes on in zeros.
    An anchor without positives, or with empty windows, has no rows.
    """
    spark = embeddings.sparkSession
    vectors, _ = scratch.save(integer_vectors(embeddings))
    anchors = vectors.filter(is_anchor)
    total, chosen = vectors.count(), anchors.count()
    # enough blocks for all cores, and none larger than a task can hold
    blocks = max(-(-total // BLOCK_ROWS), min(-(-total // LEAST_BLOCK_ROWS), 2 * spark.sparkContext.defaultParallelism), 1)
    anchor_blocks = max(-(-chosen // BLOCK_ROWS), 1)
    block = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    dealt = vectors.select("*", block(blocks).alias("block"), every(anchor_blocks).alias("anchor_block"))

    def meet(rows: DataFrame, best, schema: str) -> DataFrame:
        spread = rows.select("*", block(anchor_blocks).alias("anchor_block"), every(blocks).alias("block"))
        keys = ["anchor_block", "block"]
        return spread.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(best, schema)

    def merged(heaps: DataFrame, keys: list[str], score: str, ident: str, size: int) -> DataFrame:
        # at most ``size`` rows from each block
        order = Window.partitionBy(*keys).orderBy(F.desc(score), ident)
        return heaps.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)

    near = meet(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    lists = merged(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known, _ = scratch.save(anchors.join(lists, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))
    found = meet(known, _negatives(negatives, low, high), "anchor_id long, positive_id long, positive_score long, "
                 "negative_id long, negative_score long")
    return merged(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
