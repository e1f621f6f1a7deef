"""Per-entity roll-ups that must stay safe on hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def share_rollup(
    lines: DataFrame,
    keys: Sequence[str],
    name_col: str,
    share_col: str,
    low: float = 0.90,
    high: float = 1.10,
    names_out: str = "dim_name_list",
    total_out: str = "total_share",
) -> DataFrame:
    """Name list and share total per key, keeping totals in ``[low, high]``.

    Totals come first, from a partial aggregate that costs one row per key
    and task.  Names are collected only for keys whose total passes: an
    account whose shares do not add up (a timeshare with thousands of
    owners) is dropped before any list is built.  Lines are shuffled once,
    for that choice, and rolled up where they lie; adaptive execution splits
    a skewed key.  Keys whose total is NULL (no valid share) drop out.  A
    kept key with no non-NULL name gets an empty list.
    """
    lo = F.lit(str(low)).cast("decimal(10,2)")
    hi = F.lit(str(high)).cast("decimal(10,2)")
    # a structure equals another, NULLs included
    shares = lines.select(F.struct(*keys).alias("__key"), F.col(name_col).alias("__name"), F.col(share_col).alias("__share"))
    passing = shares.groupBy("__key").agg(F.sum("__share").alias("__total")).filter(F.col("__total").between(lo, hi))
    per_name = shares.join(passing, "__key", "left_semi").groupBy("__key", "__name").agg(F.sum("__share").alias("__s"))
    return per_name.groupBy("__key").agg(
        F.sort_array(F.collect_list("__name")).alias(names_out), F.sum("__s").cast("decimal(10,2)").alias(total_out)
    ).select("__key.*", names_out, total_out)
