"""Hard negatives against comparing every pair, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import hard_negatives
from sluice.scratch import Scratch

SCHEMA = "vec_id long, embedding array<float>, label int, block string, components string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 65), (100, 64, 130), (40, 0, 50)])
@pytest.mark.parametrize("size", [300, 1 << 27])
def test_products_are_exact(shape, size):
    m, k, n = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-size, size, (m, k)), rng.integers(-size, size, (k, n))
    assert (hard_negatives.strassen(a, b) == (a.astype(object) @ b.astype(object) if k else 0)).all()


def made_up_vectors() -> list[tuple]:
    """Made-up vectors around a few centres, with copies, ties, odd lengths and unusable rows."""
    rng = random.Random(9)
    centres = [[rng.uniform(-1, 1) for _ in range(9)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 4]], rng.choice([i % 4, 1])) for i in range(300)]
    rows += [(300 + i, [0.5] * 9, i % 2) for i in range(40)] + [(350, [], 1), (351, [1.0, 0.5], 1), (352, [1e30] * 9, 1)]
    rows += [(360, None, 1), (370, [0.5] * 9, None), (380, [math.nan] * 9, 1), (390, [math.inf] * 9, 1), (400, [None, 1.0], 1)]
    return rows + [(None, [1.0] * 9, 1), rows[0], rows[10]]


def test_every_pair_is_considered(spark, monkeypatch):
    rows = made_up_vectors()
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            limit = hard_negatives.COMPONENT_LIMIT
            whole = [max(-limit, min(limit, math.floor(256 * float(np.float32(x))))) for x in vector]
            usable[i] = (label, whole + [0] * (9 - len(whole)))
    wanted = set()
    for anchor in (i for i in usable if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[anchor][1], v)), i) for i, (_, v) in usable.items() if i != anchor)
        same = [(s, i) for s, i in scores if usable[i][0] == usable[anchor][0]][:5]
        other = [(-s, i) for s, i in scores if usable[i][0] != usable[anchor][0]]
        for score, positive in ((-s, i) for s, i in same):
            fits = [(s, i) for s, i in other if 50 * score <= 100 * s <= 95 * score][:3]
            wanted |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fits, 1)}
    for name, size in (("TILE_ANCHORS", 7), ("TILE_CANDIDATES", 33), ("LEAST_BLOCK_ROWS", 64), ("BLOCK_ROWS", 20)):
        monkeypatch.setattr(hard_negatives, name, size)
    table = spark.createDataFrame([(*r, "taken", "taken") for r in rows], SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, Scratch(spark, "test")).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_an_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 10 == 0, Scratch(spark, "test")).collect() == []
