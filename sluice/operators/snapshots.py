"""Choosing which landed lines count when files overlap.

A re-issued (corrected) file restates the lines of the keys it holds.
Per key, only lines of the latest landed file holding that key count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_file_lines(
    df: DataFrame,
    key_exprs: dict[str, Column],
    columns: Sequence[str],
    loaded_col: str = "loaded_at",
    repeats: bool = False,
) -> DataFrame:
    """Keep lines of the latest-landed file per key, then drop exact repeats.

    ``key_exprs`` maps helper column names to key expressions (NULL keys
    form their own group).  The result has these and ``columns``.  The other
    columns of a line only tell it from its repeats, for which a digest of
    them is enough, so wide lines are not shuffled whole.  With ``repeats``
    they stay, and only the columns that the caller goes on to use are shuffled.

    The latest load time per key comes from a partial (map-side combined)
    aggregate, so a hot key costs one row in the shuffle.  The lines are then
    shuffled once, for the join on their key; repeats have the same key, so
    they are found where they lie.  Adaptive execution splits a skewed key.
    """
    key = F.struct(*[e.alias(name) for name, e in key_exprs.items()])  # a structure equals another, NULLs included
    others = [c for c in df.columns if c not in {*columns, loaded_col}]
    rest = F.unhex(F.md5(F.to_json(F.struct(*others)))) if others else F.lit(None)
    keyed = df.select(key.alias("__key"), *columns, F.col(loaded_col).alias("__loaded"), rest.alias("__rest"))
    latest = keyed.groupBy("__key").agg(F.max("__loaded").alias("__loaded"))
    # the load time is compared apart, so that lines are placed by their key alone
    latest = latest.select(F.col("__key").alias("__of"), F.col("__loaded").alias("__latest"))
    kept = keyed.join(latest, (F.col("__key") == F.col("__of")) & (F.col("__loaded") >= F.col("__latest")), "left_semi")
    return (kept if repeats else kept.dropDuplicates()).select("__key.*", *columns)


def loaded_before(df: DataFrame, cutoff: str | None, loaded_col: str = "loaded_at") -> DataFrame:
    """Lines whose file landed strictly before ``cutoff`` (all when None)."""
    if cutoff is None:
        return df
    dtype = dict(df.dtypes)[loaded_col]
    return df.filter(F.col(loaded_col) < F.lit(cutoff).cast(dtype))


def loaded_since(df: DataFrame, cutoff: str, loaded_col: str = "loaded_at") -> DataFrame:
    """The lines that ``loaded_before`` leaves out, those without a load time included."""
    loaded = F.col(loaded_col)
    return df.filter((loaded >= F.lit(cutoff).cast(dict(df.dtypes)[loaded_col])) | loaded.isNull())
