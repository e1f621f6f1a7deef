"""Training-data queries: each applies one operator to a whole table.

Every function takes (spark, root), where ``root`` holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    bpe, decontaminate, filter_audit, html_text, language_id, lm_scores, packing, prefix_hash, quality, repeats, simhash,
    url_filter,
)
from sluice.llm.url_filter import UrlRule
from sluice.scratch import Scratch
from sluice.sources.tables import table_path

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _fold(doc_id: str, folds: int):
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars)."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document: (doc_id, held_out, lang_pred, score).

    The trees learn from labelled documents of three folds of four; the
    fourth is held out.
    """
    documents = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    trees = language_id.train(language_id.training_sample(documents, ~held_out))
    return language_id.predict_language(documents.select("doc_id", "text"), trees).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: (doc_id, fingerprint, component_id)."""
    found = simhash.near_duplicates(
        _table(spark, root, "documents"), Scratch(spark, "simhash"), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's address: (page_id, host, path, rule, verdict)."""
    pages = _table(spark, root, "pages")
    judged = url_filter.judge_urls(
        pages.select("page_id", "url"), URL_RULES, url_filter.page_links(pages), Scratch(spark, "urls")
    )
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return prefix_hash.document_fingerprints(_table(spark, root, "documents"), Scratch(spark, "fingerprints"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents: (doc_id, item_id, start, length, edits)."""
    return decontaminate.benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeated passages are cut: (doc_id, n_words, n_removed, kept_sha256)."""
    cut = repeats.cut_repeats(_table(spark, root, "documents"), Scratch(spark, "repeats"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted).

    The model learns from labels of four folds of five; the fifth is held out.
    """
    documents = _table(spark, root, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    model = quality.train(quality.training_examples(documents, _table(spark, root, "labels"), ~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every tokenised document and its place in a training sequence."""
    return packing.pack(_table(spark, root, "documents"), packing.tokenizer_json(), Scratch(spark, "packing"))


def document_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stupid-backoff score of every document under the counts of all the others."""
    return lm_scores.score_documents(_table(spark, root, "documents"), Scratch(spark, "lm-scores"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to: (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    definition = packing.tokenizer_json()
    encoded = bpe.encode(_table(spark, root, "documents").select("doc_id", "text"), definition)
    return bpe.decode(encoded, definition).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each order, for each source, with the good and toxic documents lost."""
    scratch, labels = Scratch(spark, "filter-audit"), _table(spark, root, "labels")
    documents, failing = filter_audit.judge_documents(_table(spark, root, "documents"), scratch)
    labelled = {"good": labels.filter("quality = 1"), "toxic": labels.filter("toxic = 1")}
    return filter_audit.audit_filters(documents, failing, labelled, "ABCDE", scratch).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley")
