"""Removing passages that repeat across or within documents.

Any two equal windows of words share the phrase with the smallest hash
among their phrases, so comparing only those selected phrases is enough to
tell which phrases recur.  Recurring phrases are compiled into Aho-Corasick
automata, one for each shard of documents and holding just the phrases that
shard can contain; the shard's documents stream through it to locate every
occurrence.  Windows around an occurrence are then matched across the
corpus, and all but the first of equal windows are cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import sole_cache
from sluice.scratch import Scratch

WINDOW_WORDS = 20
PHRASE_WORDS = 6
LETTERS = 2
SHARD_WORDS = 1_000_000
CACHED_WORDS = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hash of every word met, forgotten as a whole when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


HASHES = WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """Words between runs of ASCII white space, unchanged."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    size = max(0, len(codes) - length + 1)
    out = codes[:size].copy()
    for i in range(1, length):
        out *= MIX
        out += codes[i : i + size]
    out ^= out >> np.uint64(32)
    return out * MIX


def selected_phrases(phrases: np.ndarray, span: int) -> np.ndarray:
    """For every window of ``span`` phrases, the position of its smallest (the first of equals)."""
    if len(phrases) < span:
        return np.zeros(0, np.int64)
    lowest, place, width = phrases, np.arange(len(phrases)), 1
    while width < span:
        step = min(width, span - width)
        later = lowest[step:] < lowest[:-step]
        place = np.where(later, place[step:], place[:-step])
        lowest = np.where(later, lowest[step:], lowest[:-step])
        width += step
    return place


def _own_row(documents: DataFrame) -> DataFrame:
    """(row, doc_id, text): ``row`` tells apart rows that repeat an id with another text."""
    return documents.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long"), "text")


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's selected phrases with their first position, twice if they recur in it."""
    sole_cache(HASHES)
    for batch in batches:
        hashes, places = [], []
        for text in batch.column(1):
            phrases = run_hashes(word_codes(split_words(text.as_py())), PHRASE_WORDS)
            at = np.unique(selected_phrases(phrases, WINDOW_WORDS - PHRASE_WORDS + 1))
            own, first, number = np.unique(phrases[at], return_index=True, return_counts=True)
            hashes.append(np.repeat(own, np.minimum(number, 2)).view(np.int64))
            places.append(np.repeat(at[first], np.minimum(number, 2)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(hashes, pa.int64()), _lists(places, pa.int32())],
                                         ["row", "phrases", "places"])


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays), kind))


def letters(codes: np.ndarray) -> str:
    """Word codes as text, LETTERS characters a word.

    An automaton looks through a node's branches one by one, so the alphabet
    has to be small: sixteen characters.
    """
    shifts = np.arange(60, 60 - 4 * LETTERS, -4, dtype=np.uint64)
    return ((codes[:, None] >> shifts & np.uint64(15)) + np.uint64(65)).astype(np.uint8).tobytes().decode("ascii")


def locate(shard: list[tuple[np.ndarray, list[int]]]) -> Iterator[np.ndarray]:
    """Starts of the windows whose selected phrase recurs, for each (word codes, places) of a shard.

    The phrases at all ``places`` go into one automaton, and every document
    of the shard is searched for all of them.  The automaton sees a part of
    each word's code; should two phrases agree in it, a window is looked at
    once more than needed, and the full codes decide.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    texts = [letters(codes) for codes, _ in shard]
    for text, (_, places) in zip(texts, shard):
        for place in places:
            automaton.add_word(text[LETTERS * place : LETTERS * (place + PHRASE_WORDS)])
    automaton.make_automaton()
    for text, (codes, _) in zip(texts, shard):
        ends = np.fromiter((end + 1 for end, _ in automaton.iter(text)), np.int64)
        recurs = np.zeros(len(codes), bool)
        recurs[ends[ends % LETTERS == 0] // LETTERS - PHRASE_WORDS] = True
        phrases = run_hashes(codes, PHRASE_WORDS)
        yield np.flatnonzero(recurs[selected_phrases(phrases, WINDOW_WORDS - PHRASE_WORDS + 1)])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts and hashes of the windows that may recur, from (row, doc_id, text, places)."""

    def flush(rows, shard):
        starts = list(locate(shard))
        hashes = [run_hashes(codes, WINDOW_WORDS)[at].view(np.int64) for (codes, _), at in zip(shard, starts)]
        row, doc_id = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(row, pa.int64()), pa.array(doc_id, pa.int64()),
             _lists([s.astype(np.int32) for s in starts], pa.int32()), _lists(hashes, pa.int64())],
            ["row", "doc_id", "starts", "windows"],
        )

    sole_cache(HASHES)
    rows, shard, size = [], [], 0
    for batch in batches:
        for row, doc_id, text, places in zip(*batch.columns):
            codes = word_codes(split_words(text.as_py()))
            rows.append((row.as_py(), doc_id.as_py()))
            shard.append((codes, places.as_py()))
            size += len(codes)
            if size >= SHARD_WORDS:
                yield flush(rows, shard)
                rows, shard, size = [], [], 0
    if rows:
        yield flush(rows, shard)


def repeated_windows(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """(row, starts, firsts) of every document that is the first with its text.

    ``starts`` are the windows that may recur and ``firsts`` those of them
    that occur nowhere earlier.  Documents order by id; rows with an equal
    id by a hash of their text.
    """
    texts = _own_row(documents)
    whole = F.struct(F.xxhash64("text"), F.hash("text"), F.length("text"))
    originals, _ = scratch.save(
        texts.filter("text is not null").groupBy(whole.alias("whole"))
        .agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    )
    selected, selected_path = scratch.save(
        texts.select("row", "text").mapInArrow(_phrases, "row long, phrases array<long>, places array<int>")
    )
    each = selected.select("row", F.explode(F.arrays_zip("phrases", "places")).alias("p")).select(
        "row", F.col("p.phrases").alias("phrase"), F.col("p.places").alias("place")
    )
    recurring = each.groupBy("phrase").agg(F.count("*").alias("n")).filter("n > 1").select("phrase")
    places, places_path = scratch.save(
        each.join(recurring, "phrase").groupBy("row").agg(F.collect_set("place").alias("places"))
        .join(originals, "row", "left_semi")
    )
    scratch.release()
    scratch.drop(selected_path)
    found, _ = scratch.save(
        texts.join(places, "row").select("row", "doc_id", "text", "places")
        .mapInArrow(_windows, "row long, doc_id long, starts array<int>, windows array<long>")
    )
    scratch.release()
    scratch.drop(places_path)
    firsts = (
        found.select("row", "doc_id", F.explode(F.arrays_zip("starts", "windows")).alias("w"))
        .groupBy("w.windows").agg(F.min(F.struct("doc_id", "row", "w.starts")).alias("first"))
        .groupBy("first.row").agg(F.collect_list("first.starts").alias("firsts"))
    )
    out, _ = scratch.save(
        originals.join(found.select("row", "starts").dropDuplicates(["row"]), "row", "left").join(firsts, "row", "left")
    )
    scratch.release()
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut repeated words, from (kept columns..., text, original, starts, firsts)."""
    for batch in batches:
        *_, texts, original, starts, firsts = batch.columns
        out = []
        for text, is_original, start, first in zip(texts, original, starts, firsts):
            words = split_words(text.as_py())
            removed = np.zeros(len(words) + 1, np.int64)
            if not is_original.as_py():
                again = np.arange(max(0, len(words) - WINDOW_WORDS + 1))
            elif start.is_valid:
                again = np.setdiff1d(start.values.to_numpy(), first.values.to_numpy() if first.is_valid else [])
            else:
                again = np.zeros(0, np.int64)
            again = again.astype(np.int64)
            np.add.at(removed, again, 1)
            np.add.at(removed, again + WINDOW_WORDS, -1)
            gone = np.cumsum(removed[:-1]) > 0
            cut = int(gone.sum())
            kept = b" ".join(words if not cut else [w for w, g in zip(words, gone.tolist()) if not g])
            out.append((len(words), cut, kept.decode("utf-8", "surrogatepass"), hashlib.sha256(kept).hexdigest()))
        columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
        if out:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-4], *columns],
                [*batch.schema.names[:-4], "n_words", "n_removed", "kept_text", "kept_sha256"],
            )


def cut_repeats(documents: DataFrame, scratch: Scratch, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut every word covered by a 20-word window that also starts earlier in the corpus.

    Returns the columns ``keep`` with n_words, n_removed, kept_text (the
    words left, joined by one space) and kept_sha256 for every row.  A null
    text has no words; texts under 20 words stay whole; rows that repeat
    both id and text count as one document.  An empty table gives an empty
    result.
    """
    info = repeated_windows(documents, scratch).withColumn("original", F.lit(True))
    rows = documents.withColumn("__row", F.xxhash64("doc_id", "text"))
    joined = rows.join(info, rows["__row"] == info["row"], "left").select(
        *[rows[c] for c in keep], rows["text"].alias("__text"),
        F.coalesce(info["original"], F.lit(False)).alias("__original"), info["starts"].alias("__starts"),
        info["firsts"].alias("__firsts"),
    )
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*keep).schema.fields)
    return joined.mapInArrow(
        _cut, f"{kinds}, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
