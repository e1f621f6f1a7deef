"""Stupid-backoff language-model scores.

A word after two others scores c(gram) / c(history).  Where the rest of the
corpus lacks the gram, the word backs off to the shorter one at 0.4 times its
score, down to c(word) / N.  A document's own words are taken off all counts
first, so a text is never measured by itself.  Its score is the mean log10
over its words; the start of a text stands before its first word.

Documents are gathered into pieces.  A piece asks once for the corpus count
of each of its distinct grams, so a gram that every document holds costs no
more than one entry for each piece, and no partition receives more than its
share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import MIX, text_slices, word_hashes
from sluice.scratch import Scratch

BACKOFF = 0.4
START = np.uint64(0)
PIECE_ROWS = 200_000
PIECE_BYTES = 1 << 22
PART_GRAMS = 3_000_000
# the grams are shuffled in so many turns, each of which frees its disk space before the next
TURNS = 3


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(pairs, histories, words, bounds): hashes for every word of a column of texts."""
    words, bounds = word_hashes(texts)
    histories = np.append(START, words[:-1])[: len(words)]
    histories[bounds[:-1][bounds[:-1] < len(words)]] = START
    return (histories * MIX + words) * MIX, histories, words, bounds


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _exploded(texts: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row for each distinct gram of a document: the row, its hashes and how often it occurs.

    The first of ``columns`` (pair, history, word) is the gram.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(parts):
            return _batch(dict(zip(("row", *columns, "n"), map(np.concatenate, zip(*parts)))))

        held, size = [], 0
        for batch in text_slices(batches):
            pairs, histories, words, bounds = _grams(batch.column(1))
            hashes = {"pair": pairs, "history": histories, "word": words}
            for row, low, high in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own, first, number = np.unique(hashes[columns[0]][low:high], return_index=True, return_counts=True)
                others = [hashes[c][low:high][first] for c in columns[1:]]
                held.append((np.full(len(own), row), *[h.view(np.int64) for h in (own, *others)], number.astype(np.int32)))
                size += len(own)
                if size >= PIECE_ROWS:
                    yield batch_of(held)
                    held, size = [], 0
        if size:
            yield batch_of(held)

    schema = ", ".join(["row long", *[f"{c} long" for c in columns], "n int"])
    return texts.select("row", "text").mapInArrow(explode, schema)


def _own_row(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.xxhash64("doc_id", "text"))


def _packed(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        for batch in batches:
            stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _pieces(documents: DataFrame) -> DataFrame:
    """Documents gathered into rows of about PIECE_BYTES of text: (piece, n_words, docs)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, size, words = TaskContext.get().partitionId() << 32, [], 0, 0

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"piece": [first], "n_words": [words], "docs": [_packed(held)]})

        for batch in text_slices(batches):
            held.append(batch)
            size += batch.column(1).nbytes
            words += len(word_hashes(batch.column(1))[0])
            if size >= PIECE_BYTES:
                yield piece()
                first, held, size, words = first + 1, [], 0, 0
        if held:
            yield piece()

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(gather, "piece long, n_words long, docs binary")


def _piece_grams(docs: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(ids, bounds, first, grams) of a piece; grams has a row each for words, pairs and triples.

    A text's first word ends no triple; the start of the text is in its place.
    """
    table = pa.ipc.open_stream(docs).read_all().combine_chunks()
    pairs, _, words, bounds = _grams(pa.concat_arrays(table.column(1).chunks))
    first = np.zeros(len(words), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    triples = (np.append(START, pairs[:-1])[: len(words)] * MIX + words) * MIX
    triples[first] = START
    return table.column(0), bounds, first, np.stack((words, pairs, triples))


def _least_bytes(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.min_scalar_type(int(numbers.max()))).tobytes()


def _numbers(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}").astype(np.int64)


def _corpus_counts(pieces: DataFrame, parts: int, turn: int) -> DataFrame:
    """(piece, part, size, seen): corpus counts of a piece's distinct grams, in the order of their hashes.

    The hashes are split into TURNS * parts ranges, of which each turn takes ``parts``.
    """
    low = turn * parts

    def part_of(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(32)) * np.uint64(TURNS * parts) >> np.uint64(32)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, docs in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = _piece_grams(docs.as_buffer())[3].ravel()
                part = part_of(grams)
                grams, number = np.unique(grams[(part >= low) & (part < low + parts)], return_counts=True)
                cuts = np.searchsorted(part_of(grams), np.arange(low, low + parts + 1, dtype=np.uint64)).tolist()
                own = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:]), low) if a < b]
                if not own:
                    continue
                yield pa.RecordBatch.from_pydict({
                    "piece": [piece] * len(own), "part": pa.array([k for k, _, _ in own], pa.int32()),
                    "grams": [grams[a:b].tobytes() for _, a, b in own],
                    "n": [_least_bytes(number[a:b]) for _, a, b in own],
                })

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, own_parts, grams, number = [], [], [], []
        for batch in batches:
            pieces += batch.column(0).to_pylist()
            own_parts += batch.column(1).to_pylist()
            for own, n in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                grams.append(np.frombuffer(own, np.uint64))
                number.append(_numbers(n, len(grams[-1])))
        if not pieces:
            return
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        seen = np.bincount(at, np.concatenate(number)).astype(np.int64)
        ends = np.cumsum([len(g) for g in grams]).tolist()
        for low in range(0, len(pieces), 1000):
            rows = range(low, min(low + 1000, len(pieces)))
            yield pa.RecordBatch.from_pydict({
                "piece": [pieces[i] for i in rows], "part": pa.array([own_parts[i] for i in rows], pa.int32()),
                "size": [len(grams[i]) for i in rows],
                "seen": [_least_bytes(seen[at[ends[i] - len(grams[i]) : ends[i]]]) for i in rows],
            })

    asked = pieces.select("piece", "docs").mapInArrow(ask, "piece long, part int, grams binary, n binary")
    return asked.repartitionById(parts, F.col("part") - low).mapInArrow(answer, "piece long, part int, size long, seen binary")


def score_documents(documents: DataFrame, scratch: Scratch, part_grams: int = PART_GRAMS) -> DataFrame:
    """Score every document under the counts of all others: (doc_id, n_words, score).

    A word that no other document holds counts as seen once.  Null texts and
    texts without a word have n_words 0 and a null score; every row is a
    document of its own, also one that repeats another.  ``part_grams``
    changes how the work is dealt, not the scores.
    """
    spark = documents.sparkSession
    pieces, _ = scratch.save(_pieces(documents))
    total = pieces.agg(F.sum("n_words")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-3 * total // (TURNS * part_grams)))
    answers = []
    for turn in range(TURNS):
        answers.append(scratch.save(_corpus_counts(pieces, parts, turn))[0])
        scratch.release()
    counts = reduce(DataFrame.union, answers)

    def score(piece: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("part")
        seen = [_numbers(s, n) for s, n in zip(counts.column("seen").to_pylist(), counts.column("size").to_pylist())]
        ids, bounds, first, grams = _piece_grams(piece.column("docs")[0].as_buffer())
        sizes = np.diff(bounds)
        means = np.zeros(len(sizes))
        if len(first):
            distinct, at = np.unique(grams, return_inverse=True)
            at = at.reshape(grams.shape)
            text = np.repeat(np.arange(len(sizes)), sizes)
            _, place, own = np.unique(text * len(distinct) + at, return_inverse=True, return_counts=True)
            words, pairs, triples = np.concatenate(seen)[at] - own[place.reshape(grams.shape)]
            # how often the words before occur elsewhere; before a first word, how many other texts there are
            one, two = np.where(first, triples, np.roll(words, 1)), np.roll(pairs, 1)
            others = np.maximum(total - sizes[text], 1)
            share = BACKOFF * np.maximum(words, 1) / others
            share = np.where(pairs > 0, pairs / np.maximum(one, 1), share)
            share = np.where(first, share, np.where(triples > 0, triples / np.maximum(two, 1), BACKOFF * share))
            means = np.bincount(text, np.log10(share), len(sizes)) / np.maximum(sizes, 1)
        return pa.table({"doc_id": ids, "n_words": sizes, "score": pa.array(means, mask=sizes == 0)})

    together = pieces.select("piece", "docs").groupBy("piece").cogroup(counts.groupBy("piece"))
    return together.applyInArrow(score, "doc_id long, n_words long, score double")


def score_against(documents: DataFrame, corpus: DataFrame) -> DataFrame:
    """Score documents by word pairs under another corpus's counts, backing off for pairs that it lacks.

    Returns (doc_id, score) for every document with a word; a word that the
    corpus lacks counts as seen once.
    """
    parts = ("pair", "history", "word")
    pairs = _exploded(_own_row(corpus), parts).groupBy(*parts).agg(F.sum("n").alias("n"))
    after = pairs.groupBy("history").agg(F.sum("n").alias("after"))
    known = pairs.join(after, "history").select("pair", (F.col("n") / F.col("after")).alias("share"))
    words = pairs.groupBy("word").agg(F.sum("n").alias("seen"))
    total = pairs.agg(F.sum("n").alias("all"))
    texts = _own_row(documents).dropDuplicates(["row"])
    wanted = _exploded(texts, parts).join(known, "pair", "left").join(words, "word", "left")
    size = float(total.first()["all"] or 1)
    share = F.coalesce("share", BACKOFF * F.coalesce("seen", F.lit(1)) / F.lit(size))
    scores = wanted.groupBy("row").agg((F.sum(F.col("n") * F.log10(share)) / F.sum("n")).alias("score"))
    return texts.select("row", "doc_id").join(scores, "row").select("doc_id", "score")
