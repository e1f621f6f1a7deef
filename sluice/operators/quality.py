"""Data-quality checks, gates, key validation and quarantine.

Row checks of one table are fused into a single aggregate per group
(for example per year); each uniqueness check adds one grouped count.
Only the small per-check summary ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import UNKNOWN
from sluice.operators.cleaning import enum_condition


@dataclass(frozen=True)
class Check:
    """One named data-quality rule.

    kind: ``not_null`` | ``length`` (arg n) | ``accepted`` (arg values) |
    ``range`` (arg (lo, hi)) | ``min_rows`` (arg (predicate Column, n)) |
    ``unique``.  NULL passes ``length``, ``accepted`` and ``range``.
    """

    name: str
    kind: str
    column: str | None = None
    arg: object = None


def _violation(check: Check) -> Column:
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "length":
        return F.coalesce(F.length(c) != F.lit(check.arg), F.lit(False))
    if check.kind == "accepted":
        return F.coalesce(~c.isin(list(check.arg)), F.lit(False))
    if check.kind == "range":
        lo, hi = check.arg
        return F.coalesce(~c.between(F.lit(lo), F.lit(hi)), F.lit(False))
    raise ValueError(f"not a row check: {check.kind}")


RESULT_COLUMNS = ["test_table", "group_key", "check_name", "kind", "measure", "status"]


def run_checks(
    df: DataFrame,
    table: str,
    checks: Sequence[Check],
    group_col: str | None = None,
) -> DataFrame:
    """Evaluate every check per group; one result row per (group, check).

    ``measure`` is the violation count, or the usable row count for
    ``min_rows``.  ``group_key`` is the group value (NULL when ungrouped).
    Every check runs, whatever the others find.
    """
    group = [F.col(group_col)] if group_col else []
    gkey = F.col(group_col) if group_col else F.lit(None)
    row_checks = [c for c in checks if c.kind not in ("unique", "min_rows")]
    min_checks = [c for c in checks if c.kind == "min_rows"]
    aggs = [F.count_if(_violation(c)).alias(f"__v{i}") for i, c in enumerate(row_checks)]
    aggs += [F.count_if(F.coalesce(c.arg[0], F.lit(False))).alias(f"__m{i}") for i, c in enumerate(min_checks)]
    parts: list[DataFrame] = []
    if aggs:
        summary = (df.groupBy(*group) if group else df).agg(*aggs)
        structs = [
            F.struct(F.lit(c.name).alias("check_name"), F.lit(c.kind).alias("kind"),
                     F.col(f"__v{i}").cast("bigint").alias("measure"),
                     F.when(F.col(f"__v{i}") == 0, "PASS").otherwise("FAIL").alias("status"))
            for i, c in enumerate(row_checks)
        ] + [
            F.struct(F.lit(c.name).alias("check_name"), F.lit(c.kind).alias("kind"),
                     F.col(f"__m{i}").cast("bigint").alias("measure"),
                     F.when(F.col(f"__m{i}") >= F.lit(c.arg[1]), "PASS").otherwise("FAIL").alias("status"))
            for i, c in enumerate(min_checks)
        ]
        parts.append(
            summary.select(gkey.alias("group_key"), F.inline(F.array(*structs)))
        )
    for c in checks:
        if c.kind != "unique":
            continue
        keys = [*([group_col] if group_col else []), c.column]
        counted = df.groupBy(*keys).count()
        repeated = counted.groupBy(*group).agg(F.count_if(F.col("count") > 1).alias("measure")) if group \
            else counted.agg(F.count_if(F.col("count") > 1).alias("measure"))
        # Groups present in the table but with no repeats still get a row.
        parts.append(repeated.select(
            gkey.alias("group_key"), F.lit(c.name).alias("check_name"), F.lit(c.kind).alias("kind"),
            F.col("measure").cast("bigint").alias("measure"),
            F.when(F.col("measure") == 0, "PASS").otherwise("FAIL").alias("status"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table).alias("test_table"), *[F.col(c) for c in RESULT_COLUMNS[1:]])


def gate_outcome(results: DataFrame, gate_col: str = "test_table") -> DataFrame:
    """PASS/FAIL per (gate, group) with the sorted names of failed checks."""
    return results.groupBy(gate_col, "group_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("status") == "FAIL", F.col("check_name")))).alias("failed_checks"),
    ).withColumn("status", F.when(F.size("failed_checks") == 0, "PASS").otherwise("FAIL"))


class GateFailed(RuntimeError):
    """Raised once per failed gate, naming every failed check."""

    def __init__(self, gate: str, group, failed: Sequence[str]):
        self.gate, self.group, self.failed = gate, group, list(failed)
        super().__init__(f"gate {gate} ({group}) failed: {', '.join(self.failed)}")


# --- keys -----------------------------------------------------------------


def key_is_unknown(keys: Sequence[str], sentinel: str = UNKNOWN) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull() | (F.col(k) == F.lit(sentinel))
    return cond


def key_counts(df: DataFrame, keys: Sequence[str], out: str = "__key_rows") -> DataFrame:
    """Rows per key value (partial aggregation keeps hot keys cheap)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def key_violations(df: DataFrame, keys: Sequence[str], sentinel: str = UNKNOWN) -> DataFrame:
    """Key values that repeat or hold an unknown/NULL part, with row counts."""
    counted = key_counts(df, keys, "row_count")
    return counted.filter((F.col("row_count") > 1) | key_is_unknown(keys, sentinel))


def reject_bad_keys(df: DataFrame, keys: Sequence[str], sentinel: str = UNKNOWN) -> DataFrame:
    """Drop every row of a repeated key and every row with an unknown key part.

    The bad keys are found by an aggregate and removed with an anti join,
    so nothing is collected to the driver however many keys are bad.
    """
    bad = key_violations(df, keys, sentinel).select(*keys)
    known = df.filter(~key_is_unknown(keys, sentinel))
    return known.join(bad, [known[k].eqNullSafe(bad[k]) for k in keys], "left_anti")


@dataclass(frozen=True)
class QuarantineRules:
    keys: tuple[str, ...]
    enums: Mapping[str, Sequence[str]] = field(default_factory=dict)


def quarantine_split(df: DataFrame, rules: QuarantineRules, sentinel: str = UNKNOWN) -> DataFrame:
    """Every input row with ``accepted`` and the ordered list of ``reasons``.

    Reasons: ``enum:<column>`` per validated column outside its list (NULL
    fails), ``key_repeated`` when the key occurs more than once among the rows
    without such a reason, as only those would be published,
    ``key_unknown`` when a key part is unknown or NULL.  Accepted rows have
    no reason; accepted plus quarantined rows equal the input.
    """
    keys = list(rules.keys)
    counts = key_counts(df.filter(enum_condition(rules.enums)), keys)
    joined = df.join(counts, [df[k].eqNullSafe(counts[k]) for k in keys], "left").select(
        df["*"], counts["__key_rows"])
    reasons = [
        F.when(~enum_condition({c: v}), F.lit(f"enum:{c}")) for c, v in rules.enums.items()
    ] + [
        F.when(F.col("__key_rows") > 1, F.lit("key_repeated")),
        F.when(key_is_unknown(keys, sentinel), F.lit("key_unknown")),
    ]
    flagged = joined.withColumn("reasons", F.array_compact(F.array(*reasons)))
    return flagged.withColumn("accepted", F.size("reasons") == 0).drop("__key_rows")
