"""Keeping the housing history and runs up to date.

* ``merge_year_into_history``: upsert one year into a stored history,
  rewriting only that year's partition.
* ``yearly_history_loop``: build the history one year at a time, each
  gated and merged before the next; a stopped loop resumes at the first
  year its run log does not show as done.
* ``correct_late_files``: after late (corrected) files land, rebuild only
  the years they have lines of and the runs of accounts that changed.
* ``create_reports_once``: publish reports only where absent.
* ``run_housing_job``: land files, build history, runs and reports.

Spark cannot overwrite a table it is reading, so every rewrite of a
stored partition first stages the new rows in a fresh folder.  The
stores are single-writer and a rewrite is not atomic.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.plans import housing as H
from sluice.plans.audit import AuditLog
from sluice.sinks import Warehouse, require_unique_keys
from sluice.operators.snapshots import loaded_before, loaded_since
from sluice.plans.change_feed import arrivals, update_history, update_runs

HISTORY = ("silver", "history")
RUNS = ("gold", "bracket_runs")


def _read_history(wh: Warehouse) -> DataFrame | None:
    if not wh.exists(*HISTORY):
        return None
    return wh.read(*HISTORY, _empty_history_schema())


def _write_history_partitions(wh: Warehouse, rows: DataFrame, label: str) -> DataFrame:
    staged = wh.stage(rows.select(*H.HISTORY_COLUMNS), label)
    wh.overwrite(staged, *HISTORY, partition_by=[H.YEAR], partitions_only=True)
    return _read_history(wh)


def year_rows(raw_property, raw_owners, pages, wh: Warehouse, params: H.HousingParams,
              years, log: AuditLog | None = None, zip_lookup: DataFrame | None = None) -> H.HistoryBuild:
    """Gated joined rows of the given years (not written to the history)."""
    return H.build_history(raw_property, raw_owners, pages, wh, replace(params, years=tuple(years)),
                           log=log, write=False, zip_lookup=zip_lookup)


def merge_year(wh: Warehouse, source: DataFrame, year) -> DataFrame:
    """Upsert ``source`` (rows of one year) into the stored history."""
    source = require_unique_keys(source.select(*H.HISTORY_COLUMNS), [H.ACCOUNT, H.YEAR])
    current = _read_history(wh)
    target = None if current is None else current.filter(F.col(H.YEAR) == F.lit(year))
    merged = H.merge_year(target, source)
    return _write_history_partitions(wh, merged, "merge")


def merge_year_into_history(raw_property, raw_owners, pages, wh: Warehouse, params: H.HousingParams,
                            year: int, cutoff: str) -> DataFrame:
    """History of files landed before ``cutoff``, then ``year`` from all files merged in."""
    H.build_history(raw_property, raw_owners, pages, wh, replace(params, files_before=cutoff))
    src = year_rows(raw_property, raw_owners, pages, wh, replace(params, run_id=f"{params.run_id}-merge"),
                    [year]).history
    return merge_year(wh, src, f"{year}-01-01")


def yearly_history_loop(raw_property, raw_owners, pages, wh: Warehouse, params: H.HousingParams) -> DataFrame:
    """One gated merge per year, in year order, resuming after a stop."""
    log = AuditLog(wh, params.run_id)
    lookup = None
    for y in sorted(params.years):
        done = log.rows["run_log"].get((params.run_id, "joined_silver", str(y)))
        if done is not None and done["status"] in ("SUCCESS", "FAILURE"):
            continue
        if lookup is None:
            lookup = H.publish_zip_lookup(pages, wh, params, log)
        build = year_rows(raw_property, raw_owners, pages, wh, params, [y], log=log, zip_lookup=lookup)
        if build.passing_years:
            merge_year(wh, build.history, f"{y}-01-01")
        log.flush()
    hist = _read_history(wh)
    if hist is None:
        return wh.spark.createDataFrame([], _empty_history_schema())
    return hist


def _empty_history_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField(H.ACCOUNT, T.StringType()), T.StructField(H.YEAR, T.DateType()),
        T.StructField("dim_zip_code", T.StringType()), T.StructField("dim_city", T.StringType()),
        T.StructField("dim_street", T.StringType()), T.StructField("dim_state_class", T.StringType()),
        T.StructField("m_building_area", T.LongType()), T.StructField("m_land_area", T.LongType()),
        T.StructField("m_total_market_value", T.LongType()),
        T.StructField("dim_name_list", T.ArrayType(T.StringType())),
    ])


def publish_runs(wh: Warehouse, history: DataFrame, params: H.HousingParams) -> DataFrame:
    return wh.overwrite(H.bracket_runs(history, params.brackets), *RUNS)


def correct_late_files(raw_property, raw_owners, pages, wh: Warehouse, params: H.HousingParams,
                       cutoff: str) -> DataFrame:
    """Bring history and runs up to date after files landed at or after ``cutoff``.

    Earlier files count as one first landing.  Later ones rebuild only the
    years they have lines of, and only accounts whose history changed get
    new runs; all others keep their stored ones.  Running it again changes
    nothing.
    """
    early = (loaded_before(raw_property, cutoff), loaded_before(raw_owners, cutoff))
    # both updates learn from one search of the raw tables what has landed when
    arrived = arrivals(raw_property, raw_owners, wh, params)
    first_late = wh.spark.sql("SELECT CAST(? AS TIMESTAMP_NTZ)", args=[cutoff]).first()[0]
    in_early = [a for a in arrived if a.landed_at and a.landed_at < first_late]
    for lines, known in ((early, in_early), ((raw_property, raw_owners), arrived)):
        update_history(*lines, pages, wh, params, each_landing=False, arrived=known)
        runs = update_runs(wh, params)
    return runs


REPORTS = ("current_bracket_counts", "stability_report", "bracket_change_report")


def build_reports(runs: DataFrame, params: H.HousingParams) -> dict[str, DataFrame]:
    return {
        "current_bracket_counts": H.current_bracket_counts(runs, params.as_of),
        "stability_report": H.stability_report(runs, params.as_of, params.brackets, params.durations),
        "bracket_change_report": H.bracket_change_report(runs, params.as_of, params.brackets),
    }


def add_later_files(first: H.HistoryBuild, raw_property, raw_owners, pages, wh: Warehouse, params: H.HousingParams,
                    cutoff: str) -> DataFrame:
    """The history of all files, where ``first`` was built from those landed before ``cutoff``.

    Later files change only the years they have lines of.  Just these are
    cleaned and gated again; the clean rows of all other years still hold.
    """
    years, later = H.landed_years(loaded_since(raw_property, cutoff), loaded_since(raw_owners, cutoff), params.years)
    lines = {table: Counter(first.raw_rows[table]) + Counter(found) for table, found in later.items()}
    build = H.build_history(raw_property, raw_owners, pages, wh, replace(params, years=tuple(y.year for y in years)),
                            write=False, zip_lookup=first.zip_lookup, landed=(years, lines))
    unchanged = sorted(set(first.passing_years) - set(years))
    clean = []
    for table, before, now in (("property", first.property_clean, build.property_clean),
                               ("owners", first.owner_clean, build.owner_clean)):
        passing = now.filter(F.col(H.YEAR).isin(build.passing_years))
        if build.passing_years:
            wh.overwrite(passing, "silver", table, [H.YEAR], partitions_only=True)
        clean.append(before.filter(F.col(H.YEAR).isin(unchanged)).unionByName(passing))
    history = H.join_history_rows(*clean, first.zip_lookup)
    return wh.overwrite(history, *HISTORY, [H.YEAR]).select(*H.HISTORY_COLUMNS)


def create_reports_once(raw_property, raw_owners, pages, wh: Warehouse, params: H.HousingParams,
                        first_cutoff: str) -> dict[str, DataFrame]:
    """Two runs (files before ``first_cutoff``, then all files); reports only written when absent."""
    def publish(history: DataFrame) -> dict[str, DataFrame]:
        reports = build_reports(publish_runs(wh, history, params), params)
        return {name: wh.create_once(df, "gold", name)[0] for name, df in reports.items()}

    first = H.build_history(raw_property, raw_owners, pages, wh, replace(params, files_before=first_cutoff))
    publish(first.history)
    return publish(add_later_files(first, raw_property, raw_owners, pages, wh, replace(params, files_before=None),
                                   first_cutoff))


@dataclass(frozen=True)
class LandingPaths:
    """Where landed files arrive, per raw table."""

    property_files: str
    owner_files: str


def run_housing_job(spark, landing: LandingPaths, pages: DataFrame, wh: Warehouse,
                    params: H.HousingParams) -> dict[str, DataFrame]:
    """Land new files, then rebuild history, runs and the three reports.

    Landing appends each new file exactly once (a rerun or restart adds
    nothing twice); the rest is recomputed from the raw tables, so a rerun
    with no new files rewrites identical tables.
    """
    from sluice.streaming.landing import OWNER_SCHEMA, PROPERTY_SCHEMA, land_files

    raw_p = land_files(spark, landing.property_files, PROPERTY_SCHEMA,
                       wh.path("bronze", "property_rolls"), wh.path("_checkpoints", "property_rolls"))
    raw_o = land_files(spark, landing.owner_files, OWNER_SCHEMA,
                       wh.path("bronze", "owner_lines"), wh.path("_checkpoints", "owner_lines"))
    build = H.build_history(raw_p, raw_o, pages, wh, params)
    runs = publish_runs(wh, build.history, params)
    out = {"history_backfill": build.history, "bracket_runs": runs}
    for name, df in build_reports(runs, params).items():
        out[name] = wh.overwrite(df, "gold", name)
    out["stability_report"] = out["stability_report"].orderBy("sort_order")
    return out
