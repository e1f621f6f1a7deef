"""Every stage of the corpus pipeline and all of them together, on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from sluice.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_removed string, `row` string"


def say(rng: random.Random, number: int) -> str:
    return " ".join(rng.choice(["ka", "lo", "mi", "ne", "tu"]) + str(rng.randrange(400)) for _ in range(number))


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents: prose, junk, copies, a shared passage and a benchmark passage."""
    rng = random.Random(2)
    shared, leaked = say(rng, 60), say(rng, 40)
    texts = [say(rng, 150) for _ in range(60)]
    texts += [" ".join(rng.choice(["%%", "$$", "buy"]) for _ in range(80)) + f" {i}" for i in range(40)]
    texts += [texts[0], say(rng, 30) + " " + shared, say(rng, 30) + " " + shared, say(rng, 50) + " " + leaked, None, ""]
    rows = [(i, t, "xx", "s", len(t or ""), "taken", "taken") for i, t in enumerate(texts)]
    root = new_work_dir(spark, "test-corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_keeps_what_it_should(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns, start = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        rows = docs.collect()
        kept[name] = {r["doc_id"]: r["text"] for r in rows}
        assert all(r["n_chars"] == len(r["text"] or "") and r["n_removed"] == "taken" for r in rows)
        docs = spark.createDataFrame(rows, docs.schema)
    assert set(range(60)) <= set(kept["quality"]) and not set(range(60, 100)) & set(kept["quality"])
    assert set(kept["quality"]) - set(kept["near_duplicates"]) <= {100, 105} and 100 not in kept["near_duplicates"]
    assert len(kept["repeated_passages"][102].split()) == 30
    assert kept["repeated_passages"][101] == start[101]
    assert set(kept["repeated_passages"]) - set(kept["benchmark_leaks"]) == {103}


def test_the_whole_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} >= set(range(60)) and 103 not in {r["doc_id"] for r in packed}


def test_an_empty_table_goes_through_every_stage(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).collect() == []
