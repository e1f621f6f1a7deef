"""Hashes of all words of a column of texts, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
LONG_WORD = 256
SLICE_BYTES = 1 << 21


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the number of words before each text (and after the last).

    Words lie between runs of ASCII white space and are taken unchanged;
    null texts have none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else [0]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # eight more bytes, so that a word's last block can be read whole
    raw = np.zeros(size + 8, np.uint8)
    raw[:size] = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = (raw[:size] != 32) & (raw[:size] - np.uint8(9) > 4)
    cut = np.zeros(size + 1, bool)
    cut[bounds] = True
    first = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    lengths = np.flatnonzero(inside[:-1] & (cut | ~inside[1:])) - first
    blocks = np.ndarray(size + 1, "<u8", buffer=raw, strides=(1,))
    hashes = lengths.astype(np.uint64)
    left, done = np.flatnonzero(lengths <= LONG_WORD), 0
    while len(left):
        spare = np.maximum(8 - (lengths[left] - done), 0).astype(np.uint64)
        mixed = (hashes[left] * MIX ^ blocks[first[left] + done] & ALL >> spare * np.uint64(8)) * MIX
        hashes[left] = mixed ^ mixed >> np.uint64(32)
        done += 8
        left = left[lengths[left] > done]
    for word in np.flatnonzero(lengths > LONG_WORD).tolist():
        hashes[word] = xxhash.xxh3_64_intdigest(raw[first[word] : first[word] + lengths[word]].tobytes())
    return hashes, np.searchsorted(first, bounds)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text (one row at least), to bound memory."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(size)]):
            yield batch.slice(low, high - low)


IN_USE: list[dict] = []


def sole_cache(cache: dict) -> dict:
    """``cache``, once the one that another operator filled in this Python worker is emptied.

    Workers are reused from job to job, and would otherwise keep the words of every operator.
    """
    if IN_USE and IN_USE[0] is not cache:
        IN_USE[0].clear()
    IN_USE[:] = [cache]
    return cache
