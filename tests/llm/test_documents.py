"""Operators over document texts, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import decontaminate, language_id, lm_scores, packing, prefix_hash, quality, repeats, simhash
from sluice.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, score string, component string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "vé") for b in ("r", "s", "nt", "dol", "Q,")]


def made_up_texts() -> list[str | None]:
    """Made-up texts with copies, near copies, shared and repeated passages, and odd rows."""
    rng = random.Random(7)
    say = lambda n: [rng.choice(VOCABULARY) + str(rng.randrange(30)) for _ in range(n)]
    shared, texts = say(40), [None, "", "  \n ", "word", "word", "a b\tc\x0bd\x0ce"]
    for n in (3, 19, 20, 21, 60, 200):
        own = say(n)
        texts += [" ".join(own), " ".join(own), "\n".join(own[: n // 2] + shared + own[n // 2 :])]
    near = say(400)
    for _ in range(6):
        copy = list(near)
        copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(["again"] * 70), " ".join(say(30) * 3), " ".join(say(9000))]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", "taken", "taken") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(made_up_texts())}


def split(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_repeated_passages_are_cut(spark, documents, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = split(text)
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (len(words), sum(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    rows = repeats.cut_repeats(documents, Scratch(spark, "test")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected
    assert any(e[1] for e in expected.values())


def test_near_duplicates_equal_all_pairs(spark, documents, texts):
    prints = {}
    for i, text in texts.items():
        words = split(text.translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
    rows = simhash.near_duplicates(documents, Scratch(spark, "test"), 4, 4).collect()
    assert {r["doc_id"]: (r["simhash"] % 2**64, r["component_id"]) for r in rows} == {
        i: (prints[i], group[i]) for i in texts
    }


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_segment_radii_cover_every_distance(distance):
    plan = simhash.segment_plan(distance)
    assert sum(width for _, width, _ in plan) == 64
    assert sum(radius + 1 for _, _, radius in plan) == distance + 1


def test_dense_group_of_fingerprints_is_one_component(spark):
    base = 0x5A5A_1234_9876_0F0F
    prints = [base ^ (1 << a) ^ (1 << b) for a in range(0, 60, 2) for b in range(1, 60, 4)]
    distinct = spark.createDataFrame([(p,) for p in {*prints, 0, -1}], "fp long")
    edges = simhash.near_links(distinct, 4, Scratch(spark, "test"))
    parts = simhash.connected_components(edges, Scratch(spark, "test"))
    assert parts.select("component").distinct().count() == 1
    assert parts.count() == len(set(prints))


def test_segments_change_no_group(spark, documents):
    groups = [sorted(simhash.near_duplicates(documents, Scratch(spark, "test"), 4, 4, segments=n).collect()) for n in (2, 3)]
    assert groups[0] == groups[1]


def test_documents_without_an_id_are_no_near_duplicates(spark):
    text = "one text that all of these rows hold"
    documents = spark.createDataFrame([(1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, documents.filter("doc_id is null or doc_id = 1").collect()))


def test_packing_round_trip(spark, documents, texts):
    from tokenizers import Tokenizer

    definition = packing.tokenizer_json()
    tokenizer = Tokenizer.from_str(definition)
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids + [2] for i, t in texts.items()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents, definition, Scratch(spark, "test")).collect():
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(own) == r["length"] and r["doc_tokens"] == len(ids[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], r["length"]))
    for runs in [*sequences.values(), *pieces.values()]:
        at = 0
        for start, length in sorted(runs):
            assert start == at
            at += length
    assert all(sum(n for _, n in runs) <= packing.CAPACITY for runs in sequences.values())
    assert set(pieces) == set(texts)


def test_best_fill_reaches_what_brute_force_reaches():
    rng = random.Random(3)
    for _ in range(200):
        counts = Counter(rng.randrange(1, 60) for _ in range(rng.randrange(1, 9)))
        fill = packing.best_fill(counts, 64)
        assert all(fill[n] <= counts[n] for n in fill) and max(counts) in fill
        sums = {max(counts)}
        for n in (counts - Counter([max(counts)])).elements():
            sums |= {s + n for s in sums if s + n <= 64}
        whole = [s for s in sums if s & (s - 1) == 0]
        total = sum(n * k for n, k in fill.items())
        assert total == (64 if 64 in sums else max(whole) if whole else max(sums))


def spans_of(text: str) -> set[str]:
    width = min(prefix_hash.SPAN, len(text))
    return {text[i : i + width] for i in range(len(text) - width + 1)} if text else set()


@pytest.mark.parametrize("ranges", [1, 4, 100])
def test_fingerprints_compare_texts(spark, documents, texts, ranges):
    found = prefix_hash.document_fingerprints(documents, Scratch(spark, "test"), ranges).collect()
    rows = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows)
    errors = []
    order = sorted(texts)
    assert sorted(rows) == order
    for at, i in enumerate(order):
        text, following = texts[i], texts[order[(at + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(text)
        same = next((k for k, (a, b) in enumerate(zip(text, edited)) if a != b), min(len(text), len(edited)))
        assert rows[i]["common_start"] == same
        if text:
            own, other = spans_of(text), spans_of(edited)
            errors.append(abs(rows[i]["near_edited"] - 2 * len(own & other) / (len(own) + len(other))))
        for j in order:
            if texts[j] == text:
                assert rows[j]["fingerprint"] == rows[i]["fingerprint"]
    assert np.mean(errors) < 0.08 and max(errors) < 0.35


def test_spans_are_equal_exactly_when_their_hashes_are():
    a, b = prefix_hash.PrefixHashes("xxabcabcé"), prefix_hash.PrefixHashes("abcabcéz")
    assert a.span(2, 5) == a.span(5, 8) == b.span(0, 3)
    assert a.span(2, 5) != a.span(3, 6)
    assert a.common_extension(2, b, 0) == 7 and a.common_extension(0, b, 0) == 0


def test_passages_with_edits_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(n))
    passages = [say(rng.randrange(8, 50)) for _ in range(12)]
    rows, expected = [(900, None), (901, ""), (902, say(3000))], set()
    for i, passage in enumerate(passages * 4):
        chars = list(decontaminate.normalised(passage))
        for _ in range(decontaminate.edit_budget(len(chars)) if i >= 12 else 0):
            at = rng.randrange(len(chars))
            chars[at : at + 1] = rng.choice([[], ["z"], ["z", chars[at]]])
        rows.append((i, f"{say(20)} {''.join(chars).upper()}\n{say(30)}"))
        expected.add((i, i % 12))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame([*enumerate(passages), (98, None), (99, "short")], "item_id long, text string")
    found = decontaminate.benchmark_matches(documents, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert {r["doc_id"] for r in decontaminate.without_leaks(documents, found).collect()} == {900, 901, 902}


def test_shared_grams_are_never_counted_too_low():
    rng = random.Random(9)
    passages = [(0, "-" * 90), (1, "a title " + "-=" * 60 + " and the end"), (2, "".join(rng.choices("abc", k=200)))]
    index = decontaminate.PassageIndex.of(passages)
    region = "".join(rng.choices("abc", k=300)) + "-" * 150 + passages[2][1] + "-=" * 80 + passages[1][1]
    counts = Counter()
    for item, text in passages:
        width = 2 * int(index.budgets[item]) + 1
        for at, offset in ((a, b) for a in range(len(region) - 9) for b in range(len(text) - 9)):
            if region[at : at + 10] == text[offset : offset + 10]:
                band = (at - offset + len(region) + index.reach) // width
                counts.update({(item, band, offset), (item, max(band - 1, 0), offset)})
    least = Counter((item, band) for item, band, _ in counts)
    keys, shared = index.bands(region)
    found = {(k >> 40, k & ((1 << 40) - 1)): n for k, n in zip(keys.tolist(), shared.tolist())}
    assert least and all(found[band] >= n for band, n in least.items())


def test_long_runs_of_one_character_stay_small():
    # a ruler of dashes, as tables in plain text have it
    passages = ["-" * 2000, "who made glue, and when was that?"]
    index = decontaminate.PassageIndex.of([*enumerate(passages)])
    tracemalloc.start()
    found = {item for _, (item, *_) in decontaminate.find_passages(
        index, index.slots(), ["-" * 160_000, f"{passages[1]} {'-' * 160_000}", "- " * 50_000])}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {0, 1} and peak < 100e6


def test_short_texts_between_others_are_searched(spark):
    # questions made up for this test
    passages = ["who made glue?", "name two rivers", "what is a vole?", "how old is tin?", "where do eels go?"]
    documents = spark.createDataFrame([*enumerate(passages), (9, "nothing")], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([*enumerate(passages)], "item_id long, text string")
    found = decontaminate.benchmark_matches(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(5)]


def test_language_code_lengths_equal_the_definition():
    samples = {"a": [b"the cat the hat", b"then"], "b": [b"le chat le chapeau", b"la"]}
    trees = language_id.train(samples, order=2)
    texts = [b"the cha", b"", b"q\xc3\xa9", b"le"]
    counts = {name: defaultdict(Counter) for name in samples}
    for name, own in samples.items():
        for text in own:
            for i in range(len(text)):
                for k in range(min(i, 2) + 1):
                    counts[name][text[i - k : i]][text[i]] += 1

    def bits(name, text):
        total = 0.0
        for i in range(len(text)):
            for k in range(min(i, 2), -1, -1):
                after = counts[name].get(text[i - k : i])
                if after and text[i] in after:
                    total += math.log2((sum(after.values()) + len(after)) / after[text[i]])
                    break
                if after:
                    total += math.log2((sum(after.values()) + len(after)) / len(after))
            else:
                total += 8
        return total

    expected = [[bits(name, t) for name in trees.languages] for t in texts]
    assert np.allclose(language_id.code_lengths(trees, texts), expected, atol=1e-3)


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat", "en"), (2, "le chat", "fr"), (3, None, "en"), (4, "12 !", None), (5, "", "fr")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train(language_id.training_sample(documents, F.lit(True)))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_language(documents, trees).collect()}
    assert got == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}
    nothing = language_id.training_sample(documents.limit(0), F.lit(True))
    assert nothing == {}


def test_language_sample_holds_each_text_once(spark):
    rows = [(i, "the same text" if i < 2000 else f"text {i}", "en") for i in range(2050)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language_id.training_sample(documents, F.lit(True), per_language=100)
    assert sorted(sample["en"]) == sorted({text.encode() for _, text, _ in rows})


def test_quality_model_separates_held_out_texts():
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(VOCABULARY) for _ in range(40))
    bad = lambda: " ".join(rng.choice(VOCABULARY) + "###" for _ in range(40))
    model = quality.train([(good(), 1) if i % 2 else (bad(), 0) for i in range(200)])
    assert all(model.score(good()) > 0.5 > model.score(bad()) for _ in range(20))
    assert 0 <= model.score(None) == model.score("") <= 1
    assert quality.train([]).score("any text") == 0.5


def grams_of(words: list[str]) -> Counter:
    padded = [None, *words]
    return Counter(tuple(padded[i : i + n]) for n in (1, 2, 3) for i in range(len(padded) - n + 1))


@pytest.mark.parametrize("part_grams", [lm_scores.PART_GRAMS, 500])
def test_lm_scores_equal_counts_of_the_other_documents(spark, documents, texts, part_grams, monkeypatch):
    monkeypatch.setattr(lm_scores, "PIECE_BYTES", part_grams)
    every = sum((grams_of(split(t)) for t in texts.values() if split(t)), Counter())
    total = sum(len(split(t)) for t in texts.values())
    rows = lm_scores.score_documents(documents, Scratch(spark, "test"), part_grams).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        words = split(texts[r["doc_id"]])
        assert r["n_words"] == len(words)
        if not words:
            assert r["score"] is None
            continue
        own = grams_of(words)

        def share(gram):
            if len(gram) == 1:
                return max(every[gram] - own[gram], 1) / (total - len(words))
            seen = every[gram] - own[gram]
            return seen / (every[gram[:-1]] - own[gram[:-1]]) if seen else 0.4 * share(gram[1:])

        padded = [None, *words]
        logs = [math.log10(share(tuple(padded[max(0, i - 2) : i + 1]))) for i in range(1, len(padded))]
        assert r["score"] == pytest.approx(sum(logs) / len(words))


def test_words_found_nowhere_else_score_below_prose(spark):
    # the last text is random letters, made up for this test
    rows = [(1, "the cat sat on the mat"), (2, "the dog sat on the mat"), (3, "xq zzv kkw pfj qqx wvz")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in lm_scores.score_documents(documents, Scratch(spark, "test")).collect()}
    assert scores[3] < min(scores[1], scores[2]) - 1


def test_unseen_pairs_back_off(spark):
    corpus = spark.createDataFrame([(1, "a b a c")], "doc_id long, text string")
    asked = spark.createDataFrame([(5, "a b"), (6, "b c")], "doc_id long, text string")
    scores = {r[0]: r[1] for r in lm_scores.score_against(asked, corpus).collect()}
    assert scores[5] == pytest.approx((math.log10(1) + math.log10(1 / 2)) / 2)
    assert scores[6] == pytest.approx((math.log10(0.4 * 1 / 4) + math.log10(0.4 * 1 / 4)) / 2)


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    definition = packing.tokenizer_json()
    for result in (
        repeats.cut_repeats(none, Scratch(spark, "test")), simhash.near_duplicates(none, Scratch(spark, "test"), 4, 4),
        packing.pack(none, definition, Scratch(spark, "test")), prefix_hash.document_fingerprints(none, Scratch(spark, "test"), 4),
        lm_scores.score_documents(none, Scratch(spark, "test")), quality.score_quality(none, quality.train([])),
        language_id.predict_language(none, language_id.train({"a": [b"b"]})),
        decontaminate.benchmark_matches(documents, none.select(F.col("doc_id").alias("item_id"), "text")),
    ):
        assert result.collect() == []
