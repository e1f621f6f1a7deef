"""How the formats of text columns change from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def text_format(value: Column) -> Column:
    """A text with every run of letters as ``a`` and every digit as ``9``; NULL stays NULL."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")


def format_drift(lines: DataFrame, file: str = "src_file", landed: str = "loaded_at") -> DataFrame:
    """Per file and text column, how many lines have a format that no earlier file had, and how far the mix moved.

    A file is compared with all lines of the files that landed strictly
    before it.  ``format_shift`` is 0 for equal mixes of formats and 1 for
    mixes with nothing in common; the first files have nothing to compare
    with and get NULLs.  Lines are counted by file, column and format before
    anything is moved, so the rest works on those counts.
    """
    columns = [f.name for f in lines.schema.fields if isinstance(f.dataType, StringType) and f.name != file]
    each = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), text_format(F.col(c)).alias("format")) for c in columns]))
    counts = lines.select(file, each).groupBy(file, "column_name", "format").agg(F.count("*").alias("n"))
    # a row for each file: its landing and how many lines had landed before
    files = lines.groupBy(file).agg(F.min(landed).alias("__landed"), F.count("*").alias("lines"))
    files = files.withColumn("__turn", F.dense_rank().over(Window.orderBy("__landed")))
    before = Window.orderBy("__turn").rangeBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("__earlier", F.sum("lines").over(before))

    same = Window.partitionBy("column_name", "format").orderBy("__turn").rangeBetween(Window.unboundedPreceding, -1)
    met = counts.join(files, file).withColumn("__met", F.coalesce(F.sum("n").over(same), F.lit(0)))
    # shares add up to 1 on both sides, so half their distance is 1 less what they have in common
    common = F.least(F.col("n") / F.col("lines"), F.col("__met") / F.col("__earlier"))
    compared = F.col("__earlier").isNotNull()
    return met.groupBy(file, "column_name", "lines", "__earlier").agg(
        F.sum(F.when(F.col("__met") == 0, F.col("n")).otherwise(0)).alias("__new"), F.sum(common).alias("__common")
    ).select(file, "column_name", "lines", F.when(compared, F.col("__new")).alias("new_format_lines"),
             F.when(compared, F.greatest(1 - F.col("__common"), F.lit(0.0))).alias("format_shift"))
