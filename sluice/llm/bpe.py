"""Byte-pair encoding and decoding by guess and check.

A word's tokens are first guessed by taking the longest token that fits,
again and again.  A guess is right exactly if merging the letters of any two
neighbouring tokens gives those two tokens back; all pairs of all words are
checked at once in arrays.  Only words with a pair that fails go through
the merges one by one.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from sluice.llm.words import text_slices

PART_LETTERS = 1 << 20
KNOWN_WORDS = 200_000
NEVER = np.int64(1) << 40
# Words of these letters need no Unicode tables to be lower-cased and split.
ORDINARY = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class PairMerges:
    """The merges of a vocabulary, as arrays that tell which neighbouring tokens stay apart."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        size = max(vocabulary.values(), default=0) + 1
        self.made, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        pairs = np.empty(len(merges), np.int64)
        unclear = np.zeros(size, bool)
        for rank, merge in enumerate(merges):
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = vocabulary[first], vocabulary[second], vocabulary[first + second]
            pairs[rank] = a << 32 | b
            unclear[whole] |= self.made[whole] >= 0
            self.made[whole], self.left[whole], self.right[whole] = rank, a, b
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        # a token whose own letters merge into something else can be part of no right guess
        self.sound = ~unclear
        merged = np.flatnonzero(self.made >= 0)
        whole = self._apart(self.left[merged], self.right[merged], 2 * self.made[merged])
        for token, fits in sorted(zip(merged.tolist(), whole.tolist()), key=lambda t: self.made[t[0]]):
            self.sound[token] &= fits and self.sound[self.left[token]] and self.sound[self.right[token]]

    def _merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.rank[at], NEVER)

    def _apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no merge before ``until`` crosses the border of each pair.

        Both tokens are taken apart again, latest merge first.  At every
        stage the two tokens at the border must not merge before the next
        merge takes one of them away; of equal merges the leftmost comes
        first, hence times are twice the rank, plus one to the right.
        """
        apart, rows = np.ones(len(left), bool), np.arange(len(left))
        while len(rows) and len(self.pairs):
            crossed = 2 * self._merge_rank(left, right) < until
            apart[rows[crossed]] = False
            on_left, on_right = self.made[left], self.made[right]
            going = ~crossed & (np.maximum(on_left, on_right) >= 0)
            rows, left, right, on_left, on_right = (x[going] for x in (rows, left, right, on_left, on_right))
            later = on_left > on_right
            until = np.where(later, 2 * on_left, 2 * on_right + 1)
            left, right = np.where(later, self.right[left], left), np.where(later, right, self.left[right])
        return apart

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the letters of each pair of tokens merge into just these two tokens."""
        return self.sound[left] & self.sound[right] & self._apart(left, right, np.full(len(left), NEVER))


class WordCoder:
    """Encodes white-space separated words with a byte-level tokenizer that never merges across white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        described = json.loads(definition)
        model = described["model"]
        suffix = model["end_of_word_suffix"] or ""
        special = "|".join(re.escape(token["content"]) for token in described["added_tokens"])
        self.special = re.compile(special or r"(?!)")
        self.inner = model["vocab"]
        self.last = {t[: len(t) - len(suffix)]: i for t, i in self.inner.items() if t.endswith(suffix)}
        # the lengths of the tokens that begin with the same three letters, longest first
        lengths: dict[str, set[int]] = {}
        for token in self.inner.keys() - {t for t in self.inner if suffix and t.endswith(suffix)}:
            lengths.setdefault(token[:3], set()).add(len(token))
        self.lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}
        self.longest = max(map(len, self.last), default=0)
        self.merges = PairMerges(self.inner, model["merges"])
        # the vocabulary writes every byte as a letter
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.known: dict[str, bytes] = {}

    def guess(self, piece: str) -> list[int]:
        """The longest tokens that fit, from left to right; none if a letter has no token."""
        out, at, size, inner, last = [], 0, len(piece), self.inner, self.last
        while True:
            if size - at <= self.longest and (found := last.get(piece[at:])) is not None:
                out.append(found)
                return out
            # a token shorter than its start's three letters is found under its own letters
            for start in (piece[at : at + 3], piece[at : at + 2], piece[at]):
                for length in self.lengths.get(start, ()):
                    if at + length < size and (found := inner.get(piece[at : at + length])) is not None:
                        break
                else:
                    continue
                break
            else:
                return []
            out.append(found)
            at += length

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of pieces that are merged apart, written in byte letters."""
        guesses = [self.guess(piece) for piece in pieces]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        piece = np.repeat(np.arange(len(guesses)), sizes)
        border = np.flatnonzero(piece[1:] == piece[:-1])
        wrong = sizes == 0
        wrong[piece[border[~self.merges.compatible(tokens[border], tokens[border + 1])]]] = True
        merge = self.whole.model.tokenize
        for at in np.flatnonzero(wrong).tolist():
            guesses[at] = [token.id for token in merge(pieces[at])]
        ids = np.fromiter(chain.from_iterable(guesses), "<u4").tobytes()
        ends = np.cumsum([0, *map(len, guesses)]) * 4
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def pieces(self, word: str) -> list[str]:
        if ORDINARY.fullmatch(word):
            lower = word.lower()
            found = PIECE.findall(lower)
            return found if lower.isascii() else [piece.translate(self.letters) for piece in found]
        normal = self.whole.normalizer.normalize_str(word)
        return [piece for piece, _ in self.whole.pre_tokenizer.pre_tokenize_str(normal)]

    def learn(self, words: set[str]) -> None:
        """Encode the words not met yet; beyond KNOWN_WORDS, forget those met before."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known = {word: known[word] for word in words & known.keys()}
        split, number = {}, {}
        for word in words - known.keys():
            if self.special.search(word):
                known[word] = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                split[word] = [number.setdefault(piece, len(number)) for piece in self.pieces(word)]
        coded = self.encode_pieces(list(number))
        for word, places in split.items():
            known[word] = coded[places[0]] if len(places) == 1 else b"".join([coded[p] for p in places])
        self.known = known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of every text, as little-endian 32-bit numbers."""
        if sum(len(text or "") for text in texts) > 2 * PART_LETTERS:
            return [b"".join(self.encode([part])[0] for part in parts(text or "")) for text in texts]
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        self.learn({word for words in split for word in words})
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def parts(text: str) -> Iterator[str]:
    """A long text in parts of about PART_LETTERS, cut at spaces."""
    start = 0
    while len(text) - start > PART_LETTERS:
        end = text.find(" ", start + PART_LETTERS)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


CODERS: dict[int, WordCoder] = {}


def word_coder(definition: str) -> WordCoder:
    """One coder for each tokenizer and Python worker."""
    key = zlib.crc32(definition.encode())
    if key not in CODERS:
        CODERS[key] = WordCoder(definition)
    return CODERS[key]


def encode(documents: DataFrame, definition: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Replace the column ``text`` by its token ids, as little-endian unsigned 32-bit numbers.

    The ids are those of the tokenizers library without special tokens
    added; ones that a text spells out are kept.  A null or empty text has
    no ids.  All other columns and rows stay, repeated ones too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    schema = StructType([f for f in documents.schema.fields if f.name not in (text, into)]
                        + [StructField(into, BinaryType())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(shared.value)
        for batch in text_slices(batches, text):
            ids = pa.array(coder.encode(batch.column(text).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, schema.names[:-1]), ids], schema.names)
        coder.known = {}

    return documents.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, definition: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for: their tokens, special ones too, joined by one space.

    This is how a tokenizer without a decoder of its own writes its ids.
    Null ids give an empty text.
    """
    if json.loads(definition)["decoder"] is not None:
        raise ValueError("only tokenizers without a decoder are supported")
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    schema = StructType([f for f in encoded.schema.fields if f.name != into] + [StructField(into, StringType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = word_coder(shared.value).whole
        tokens = pa.array([whole.id_to_token(i) for i in range(whole.get_vocab_size())], pa.large_string())
        for batch in text_slices(batches, ids):
            raw = [value or b"" for value in batch.column(ids).to_pylist()]
            flat = tokens.take(pa.array(np.frombuffer(b"".join(raw), "<u4")))
            ends = pa.array(np.cumsum([0, *(len(value) // 4 for value in raw)]), pa.int64())
            text = pc.binary_join(pa.LargeListArray.from_arrays(ends, flat), pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, schema.names[:-1]), text.cast(pa.string())], schema.names)

    return encoded.mapInArrow(decoded, schema)
