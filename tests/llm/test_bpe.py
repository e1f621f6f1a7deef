"""Encoding and decoding against the tokenizers library, on made-up words and odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import bpe, packing

ODD = [
    None, "", " ", "\n\n", "a", "don't WE'LL 's", "<|endoftext|>", "x<|startoftext|>y <|endoftext|", "a" * 5000,
    "-" * 300 + "|" * 99, "É́cole STRASSE straße ΟΔΟΣ İzmir ½ ①", "漢字かな🙂‍🙂 é é x", "\x00\x1f\x85word",
]


@pytest.fixture(scope="module")
def definition():
    return packing.tokenizer_json()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def words(letters: str, number: int, longest: int) -> list[str]:
    rng = random.Random(11)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(number)]


@pytest.mark.parametrize("letters", ["aeinorst", "aab", "AbÉçñß'.,-!12 \n", "σΣé́漢🙂 x<|>"])
def test_ids_equal_the_librarys(definition, library, letters):
    texts = words(letters, 5000, 30)
    wanted = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert bpe.WordCoder(definition).encode(texts) == wanted


def test_pairs_stay_apart_exactly_if_merging_their_letters_gives_them_back(definition):
    coder, rng = bpe.WordCoder(definition), random.Random(5)
    inner = [(t, i) for t, i in coder.inner.items() if not t.endswith("</w>")]
    pairs = [(rng.choice(inner), rng.choice(list(coder.last.items()))) for _ in range(5000)]
    apart = coder.merges.compatible(*(np.array([p[k][1] for p in pairs]) for k in (0, 1)))
    merged = [[t.id for t in coder.whole.model.tokenize(a + b)] for (a, _), (b, _) in pairs]
    assert apart.tolist() == [ids == [a, b] for ids, ((_, a), (_, b)) in zip(merged, pairs)]
    assert 0 < apart.sum() < len(pairs)


def test_documents_are_encoded_and_decoded_whole(spark, definition, library, monkeypatch):
    long = " ".join(words("aeinorst", 3000, 12))
    rows = [(i, t, "kept", "kept") for i, t in enumerate([*ODD, long, long])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, decoded string").repartition(3)
    found = bpe.decode(bpe.encode(documents, definition), definition).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(rows[row["doc_id"]][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["lang"] == "kept"
    monkeypatch.setattr(bpe, "PART_LETTERS", 500)  # long texts go in parts
    assert bpe.WordCoder(definition).encode([long, "x"])[0] == np.array(library.encode(long).ids, "<u4").tobytes()


def test_an_empty_table_gives_an_empty_result(spark, definition):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(empty, definition), definition).collect() == []
