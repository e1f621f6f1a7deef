"""Lookup conformance, enrichment, orphan counting and source consolidation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_to_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    authority: Mapping[str, str],
    unmatched_key: str,
    matched_flag: str | None = None,
) -> DataFrame:
    """Left-join a trusted lookup that is unique on ``key``.

    ``authority`` maps a column of ``df`` to the lookup column that
    overrides it when matched (else the row's own value stays).  An
    unmatched key becomes ``unmatched_key``.  Row count never changes.
    Adaptive execution broadcasts the lookup when it measures it as small.
    """
    right = lookup.select(
        F.col(key).alias("__lk"), F.lit(True).alias("__matched"),
        *[F.col(src).alias(f"__lk_{dst}") for dst, src in authority.items()],
    )
    joined = df.join(right, df[key] == right["__lk"], "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out = {key: F.when(matched, F.col(key)).otherwise(F.lit(unmatched_key))}
    for dst in authority:
        out[dst] = F.when(matched, F.col(f"__lk_{dst}")).otherwise(F.col(dst))
    result = joined.withColumns(out)
    if matched_flag:
        result = result.withColumn(matched_flag, matched)
    return result.drop("__lk", "__matched", *[f"__lk_{d}" for d in authority])


def enrich_left(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    matched_flag: str | None = None,
) -> DataFrame:
    """Add ``columns`` of ``other`` (unique on ``keys``); NULL when absent."""
    right = other.select(*keys, *columns, F.lit(True).alias("__matched"))
    joined = df.join(right, list(keys), "left")
    if matched_flag:
        joined = joined.withColumn(matched_flag, F.coalesce(F.col("__matched"), F.lit(False)))
    return joined.drop("__matched")


def orphan_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group: str,
    left_out: str,
    right_out: str,
) -> DataFrame:
    """Rows of each side whose key is missing on the other, per ``group``.

    Both sides are first reduced to row counts per key, then one full
    outer join of those counts answers both directions.  ``group`` must
    be one of ``keys``.
    """
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("__r"))
    both = lc.join(rc, list(keys), "full_outer")
    return both.groupBy(group).agg(
        F.sum(F.when(F.col("__r").isNull(), F.col("__l")).otherwise(0)).cast("bigint").alias(left_out),
        F.sum(F.when(F.col("__l").isNull(), F.col("__r")).otherwise(0)).cast("bigint").alias(right_out),
    )


def consolidate_sources(
    tables: Sequence[DataFrame],
    key: str,
    columns: Sequence[str],
    missing_values: Sequence[str] = (),
) -> DataFrame:
    """Full-outer-join tables on ``key`` and take each column in table order.

    A column present in several tables is the first non-missing value in
    table order (NULL is always missing; ``missing_values`` adds more,
    such as 'unknown', which then wins only when no table has a value).
    Columns present in one table come from it.  With one table this is a
    projection.
    """
    aliased = []
    for i, t in enumerate(tables):
        aliased.append(t.select(*[F.col(c).alias(f"__t{i}_{c}") for c in t.columns]))
    joined = aliased[0]
    key_expr = F.col(f"__t0_{key}")
    for i, t in enumerate(aliased[1:], start=1):
        joined = joined.join(t, key_expr == F.col(f"__t{i}_{key}"), "full_outer")
        key_expr = F.coalesce(key_expr, F.col(f"__t{i}_{key}"))

    def pick(c: str):
        sources = [F.col(f"__t{i}_{c}") for i, t in enumerate(tables) if c in t.columns]
        if not sources:
            raise ValueError(f"no table has column {c!r}")
        if len(sources) == 1 or not missing_values:
            return F.coalesce(*sources) if len(sources) > 1 else sources[0]
        miss = [F.lit(v) for v in missing_values]
        known = [F.when(~s.isin(*miss), s) for s in sources]
        return F.coalesce(*known, *[F.when(s.isin(*miss), s) for s in sources])

    return joined.select(*[pick(c).alias(c) for c in columns])
