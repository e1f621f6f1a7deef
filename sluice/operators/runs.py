"""Runs of unchanged state per entity over a yearly panel.

An entity's rows are ordered by period; a run is a maximal sequence of
consecutive rows with one state.  Both windows and the collapse share one
exchange on the entity and one sort, so the whole step costs one shuffle.
The panel holds at most one row per entity and period, so a window
partition is bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_flags(
    df: DataFrame,
    entity: str,
    period: str,
    state: str,
    flag_out: str = "change_flag",
    run_out: str = "run_id",
) -> DataFrame:
    """1 where the state differs from the entity's previous row, else 0.

    The first row is 0.  ``run_out`` is the running sum of the flags, so
    runs are numbered from 0 in period order.
    """
    ordered = Window.partitionBy(entity).orderBy(period)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_prev = df.withColumn("__prev", F.lag(state, 1).over(ordered))
    prev = F.col("__prev")
    flag = F.when(prev.isNull() | (prev == F.col(state)), F.lit(0)).otherwise(F.lit(1))
    flagged = with_prev.withColumn(flag_out, flag.cast("int")).drop("__prev")
    return flagged.withColumn(run_out, F.sum(flag_out).over(running).cast("bigint"))


def collapse_runs(
    flagged: DataFrame,
    entity: str,
    period: str,
    state: str,
    run_col: str = "run_id",
    start_out: str = "start_date",
    end_out: str = "end_date",
) -> DataFrame:
    """One row per run: its state and its first and last period (inclusive)."""
    return flagged.groupBy(entity, run_col).agg(
        F.first(state).alias(state),
        F.min(period).alias(start_out),
        F.max(period).alias(end_out),
    )


def run_ordinals(runs: DataFrame, entity: str, end_col: str = "end_date", out: str = "run_ordinal") -> DataFrame:
    """Number each entity's runs by end ascending from 0 (its change count)."""
    w = Window.partitionBy(entity).orderBy(end_col)
    return runs.withColumn(out, (F.row_number().over(w) - 1).cast("int"))
