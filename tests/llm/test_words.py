"""Word hashes of whole columns."""

import random

import numpy as np
import pyarrow as pa

from sluice.llm.words import SLICE_BYTES, text_slices, word_hashes


def test_hashes_tell_words_apart_as_splitting_does():
    rng = random.Random(3)
    letters = "ab \t\n\x0b\x0cé \x00"
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(2000)]
    texts += [None, "", " ", "x" * 300, "x" * 301 + " " + "x" * 300, "x" * 16, "x" * 17, None]
    column = pa.array(["left out", *texts, "left out"])[1:-1]
    hashes, bounds = word_hashes(column)
    words = [(text or "").encode().split() for text in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in words]
    flat = [w for own in words for w in own]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_columns_without_words():
    for column in (pa.array([], pa.string()), pa.array([None, ""], pa.string())):
        hashes, bounds = word_hashes(column)
        assert len(hashes) == 0 and bounds.tolist() == [0] * (len(column) + 1)


def test_slices_keep_every_row_in_order():
    texts = [None, "a" * SLICE_BYTES, "", "b" * (3 * SLICE_BYTES), *["c" * (SLICE_BYTES // 3)] * 7, None]
    batches = [pa.record_batch({"id": pa.array(range(len(texts))), "text": pa.array(texts)})] * 2
    slices = list(text_slices(iter(batches)))
    assert [i for s in slices for i in s.column("id").to_pylist()] == [*range(len(texts))] * 2
    assert all(s.num_rows == 1 or sum(len(t or "") for t in s.column("text").to_pylist()) < 4 * SLICE_BYTES for s in slices)
    assert not list(text_slices(iter([batches[0].slice(0, 0)])))[0].num_rows
