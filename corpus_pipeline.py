"""Corpus preparation: from raw documents to packed training sequences.

Each stage is a function (spark, docs, sf_dir) that returns a DataFrame;
``run`` writes every stage's result as Parquet and hands it to the next.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontaminate, packing, quality, repeats, simhash
from sluice.llm.queries import QUALITY_THRESHOLD, SIMHASH_MAX_DISTANCE, SIMHASH_SHINGLE_WORDS
from sluice.scratch import Scratch
from sluice.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = quality.train(quality.training_examples(docs, labels, F.lit(True)))
    scored = quality.score_quality(docs, model, into="__score")
    return scored.filter(F.col("__score") >= QUALITY_THRESHOLD).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and all without an id."""
    named = docs.filter("doc_id is not null")
    groups = simhash.near_duplicates(
        named, Scratch(spark, "near-duplicates"), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    kept = groups.filter("doc_id = component_id").select("doc_id").distinct()
    chosen = named.join(kept, "doc_id", "left_semi").select(docs.columns)
    return chosen.union(docs.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier part of the same one, already holds.

    Documents without such a passage keep their text as it is.
    """
    # the cut adds columns of its own, so those of the documents take other names meanwhile
    names = {c: c if c in ("doc_id", "text") else f"__kept_{i}" for i, c in enumerate(docs.columns)}
    named = docs.toDF(*names.values())
    cut = repeats.cut_repeats(named, Scratch(spark, "repeats"), keep=tuple(named.columns))
    changed = F.col("n_removed") > 0
    out = {c: F.col(name) for c, name in names.items()}
    out["text"] = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    if "n_chars" in names:
        letters = F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)
        out["n_chars"] = F.when(changed, letters).otherwise(out["n_chars"])
    return cut.select(*[column.alias(c) for c, column in out.items()])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontaminate.without_leaks(docs, decontaminate.benchmark_matches(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences."""
    return packing.pack(docs, packing.tokenizer_json(), Scratch(spark, "packing"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scratch = Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs, _ = scratch.save(stage(spark, docs, sf_dir))
    return docs
