"""How a set of document filters interact, whatever the order they run in.

Every filter leaves one table of the ids that fail it, and every label one
table of the ids that carry it.  Ids that lie in the same of these tables
share their fate under every order, so the documents are first grouped by
them.  For each filter and each set of filters run before it, a left-anti
join with the failing groups then gives the survivors, and a left-semi join
what the filter removes from them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.scratch import Scratch

# maximal runs of anything but ASCII white space
WORD_BREAK = r"[ \t-\r]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails filter A (short), B (repetitive), C (capitals) or D (symbols)."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def judge_documents(documents: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """One row for each document, and the ids that fail each of the filters A to E.

    The first table holds row, doc_id and part (the source, empty for null);
    the second filter and row, stored apart for each filter.  E fails a text
    that a smaller doc_id also has.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        F.xxhash64("doc_id", text).alias("row"), F.col("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in text_failures(text).items()])).alias("fails"),
    )
    judged, _ = scratch.save(judged)
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = judged.join(firsts, "digest").filter("doc_id > first").select(F.lit("E").alias("filter"), "row")
    failing = judged.select(F.explode("fails").alias("filter"), "row").union(copies).distinct()
    stored, _ = scratch.save(failing, partition_by=["filter"])
    return judged.select("row", "doc_id", "part"), stored


def audit_filters(
    documents: DataFrame, failing: DataFrame, labelled: Mapping[str, DataFrame], filters: str, scratch: Scratch
) -> DataFrame:
    """What each filter does at each step of every order of ``filters`` (one letter each).

    ``documents`` has row, doc_id and part; ``failing`` filter and row;
    ``labelled`` names tables of doc_ids, whose losses are counted.  Rows
    that repeat id and text are counted one by one, and an id that a table
    holds more than once counts once.

    Returns part, filter_order, step, filter, kept, removed, redundant,
    unique_fails, lost_<name> for each label, and shapley: what the filter
    removes, summed over all orders.  Every part has a row for every step;
    an empty table gives an empty result.
    """
    held = failing.groupBy("row").agg(F.array_sort(F.collect_set("filter")).alias("fails"))
    grouped = documents.join(held, "row", "left")
    marks = []
    for name, ids in labelled.items():
        carries = ids.select("doc_id").distinct().withColumn(f"__{name}", F.lit(1))
        grouped, marks = grouped.join(carries, "doc_id", "left"), [*marks, f"__{name}"]
    # at most one row for each part and set of filters
    grouped = grouped.groupBy("part", F.concat_ws("", "fails").alias("fails")).agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in marks])
    groups, _ = scratch.save(grouped)
    failing_groups = groups.select("fails").distinct().select(
        F.col("fails").alias("group"), F.explode(F.split("fails", "")).alias("by")).filter("by != ''")

    spark = documents.sparkSession
    steps = [("".join(order), k + 1, order[k], "".join(sorted(order[:k])))
             for order in permutations(sorted(filters)) for k in range(len(filters))]
    orders = spark.createDataFrame(steps, "filter_order string, step int, filter string, earlier string")
    prefixes = [F.struct(F.lit(f).alias("filter"), F.lit(e).alias("earlier"))
                for f, e in sorted({(f, e) for _, _, f, e in steps})]

    # survivors of the earlier filters, and of those what the filter removes
    reached = groups.select("*", F.inline(F.array(*prefixes)))
    survivors = reached.join(
        failing_groups, (F.col("fails") == F.col("group")) & F.col("earlier").contains(F.col("by")), "left_anti")
    removed = survivors.join(
        failing_groups, (F.col("fails") == F.col("group")) & (F.col("filter") == F.col("by")), "left_semi")
    fails = reached.join(
        failing_groups, (F.col("fails") == F.col("group")) & (F.col("filter") == F.col("by")), "left_semi")
    keys, zero = ["part", "filter", "earlier"], F.lit(0)
    counted = (
        survivors.select(*keys, F.col("n").alias("before"), zero.alias("removed"), zero.alias("failed"),
                         *[zero.alias(m) for m in marks])
        .unionByName(removed.select(*keys, zero.alias("before"), F.col("n").alias("removed"), zero.alias("failed"), *marks))
        .unionByName(fails.select(*keys, zero.alias("before"), zero.alias("removed"), F.col("n").alias("failed"),
                                  *[zero.alias(m) for m in marks]))
        .unionByName(reached.select(*keys, *[zero.alias(c) for c in ("before", "removed", "failed", *marks)]))
        .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("before", "removed", "failed", *marks)])
    )
    counted, _ = scratch.save(counted)
    alone = counted.filter(F.length("earlier") == len(filters) - 1).select(
        "part", "filter", F.col("removed").alias("unique_fails"))
    audit = counted.join(F.broadcast(orders), ["filter", "earlier"])  # a row for each step of each order
    shapley = audit.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return audit.join(alone, ["part", "filter"]).join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "filter", (F.col("before") - F.col("removed")).alias("kept"), "removed",
        (F.col("failed") - F.col("removed")).alias("redundant"), "unique_fails",
        *[F.col(f"__{name}").alias(f"lost_{name}") for name in labelled], "shapley")
