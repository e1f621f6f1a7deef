"""A stored housing history that follows the landed files, and what each landing changed in it.

All lines that landed at one time are one landing.  A landing can change
only the years it has lines of, so just those years are built anew, each as
it stands after that landing, and compared with how it stood before.

The tables only ever grow.  An update writes the new state of its years and
the changes under a batch of its own, and a small commit row per landing and
year makes them count.  What a stopped update left behind is never read, and
the next update starts from the last commit, so no change is lost or
repeated.  Older states stay readable, as ``history(wh, landed_by=...)``.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.joins import enrich_left
from sluice.operators.quality import run_checks
from sluice.plans import housing as H
from sluice.sinks import Warehouse
from sluice.sources.tables import schema_of

LANDED, BATCH = "landed_at", "batch"
STATES, CHANGES, COMMITS = ("feed", "history_states"), ("feed", "history_changes"), ("feed", "commits")
KEY = [H.ACCOUNT, H.YEAR]
VALUE = "m_total_market_value"
TEXT, NUMBER, DATE, TIME = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()
STATE_SCHEMA = schema_of(
    dim_account_number=TEXT, dim_year_date=DATE, dim_zip_code=TEXT, dim_city=TEXT, dim_street=TEXT,
    dim_state_class=TEXT, m_building_area=NUMBER, m_land_area=NUMBER, m_total_market_value=NUMBER,
    dim_name_list=T.ArrayType(TEXT), landed_at=TIME, batch=TEXT)
CHANGE_SCHEMA = schema_of(
    landed_at=TIME, dim_account_number=TEXT, dim_year_date=DATE, change=TEXT, changed_columns=T.ArrayType(TEXT),
    old_market_value=NUMBER, new_market_value=NUMBER, batch=TEXT)
COMMIT_SCHEMA = schema_of(batch=TEXT, landed_at=TIME, year=T.IntegerType())


@dataclass(frozen=True)
class Snapshot:
    """One year as it stands after one landing."""

    landed_at: datetime.datetime
    year: int | None
    batch: str = ""


@dataclass(frozen=True)
class Arrival:
    """A landing that has lines of a year in one of the two raw tables."""

    table: str
    landed_at: datetime.datetime | None
    year: int | None


def commits(wh: Warehouse) -> list[Snapshot]:
    """Every committed snapshot, oldest first: at most one for each landed file and year."""
    if not wh.exists(*COMMITS):
        return []
    rows = wh.read(*COMMITS, COMMIT_SCHEMA).collect()
    return sorted((Snapshot(r[LANDED], r["year"], r[BATCH]) for r in rows), key=lambda s: s.landed_at)


def history(wh: Warehouse, landed_by: datetime.datetime | None = None) -> DataFrame:
    """The stored history now, or as it stood once everything up to ``landed_by`` had landed."""
    latest = {s.year: s for s in commits(wh) if s.year and (landed_by is None or s.landed_at <= landed_by)}
    if not latest:
        return wh.spark.createDataFrame([], STATE_SCHEMA).select(*H.HISTORY_COLUMNS)
    chosen = F.lit(False)
    for s in latest.values():
        chosen |= ((F.col(H.YEAR) == F.lit(datetime.date(s.year, 1, 1))) & (F.col(BATCH) == s.batch)
                   & (F.col(LANDED) == F.lit(s.landed_at).cast("timestamp_ntz")))
    return wh.read(*STATES, STATE_SCHEMA).filter(chosen).select(*H.HISTORY_COLUMNS)


def changes(wh: Warehouse, batches: Sequence[str] | None = None) -> DataFrame:
    """All committed changes, or those of some batches."""
    committed = {s.batch for s in commits(wh)}
    wanted = committed if batches is None else committed & set(batches)
    if not wanted:
        return wh.spark.createDataFrame([], CHANGE_SCHEMA).drop(BATCH)
    return wh.read(*CHANGES, CHANGE_SCHEMA).filter(F.col(BATCH).isin(sorted(wanted))).drop(BATCH)


def arrivals(raw_property: DataFrame, raw_owners: DataFrame, wh: Warehouse, params: H.HousingParams) -> list[Arrival]:
    """What has landed since the last commit and, if anything has, what landed before it."""
    H.require_columns(raw_property, H.PROPERTY_REQUIRED, "property")
    H.require_columns(raw_owners, H.OWNER_REQUIRED, "owners")

    def found(table: str, raw: DataFrame, year) -> DataFrame:
        known = F.when(year.isin([str(y) for y in params.years]), year.cast("int"))
        return raw.select(F.lit(table).alias("table"), F.col("loaded_at").cast("timestamp_ntz").alias(LANDED),
                          known.alias("year"))

    both = found("property", raw_property, H.property_year(raw_property)).union(
        found("owners", raw_owners, H.owner_year(raw_owners))).distinct()  # files x years
    done = commits(wh)
    if not done:
        return [Arrival(*r) for r in both.collect()]
    last = F.lit(done[-1].landed_at).cast("timestamp_ntz")
    new = both.filter(F.col(LANDED) > last).collect()
    return [Arrival(*r) for r in (*new, *both.filter(F.col(LANDED) <= last).collect())] if new else []


def _new_snapshots(arrived: Sequence[Arrival], after: datetime.datetime | None) -> list[Snapshot]:
    """The landings since ``after`` with the years they have lines of (none: no year at all)."""
    new = {Snapshot(a.landed_at, a.year) for a in arrived if after is None or (a.landed_at and a.landed_at > after)}
    return sorted(new, key=lambda s: (s.landed_at, s.year or 0))


def _complete_since(arrived: Sequence[Arrival]) -> dict[int, datetime.datetime]:
    """When each year first had lines of both tables; until then it has no history."""
    first: dict[int, dict[str, datetime.datetime]] = {}
    for a in arrived:
        if a.year and a.landed_at:
            tables = first.setdefault(a.year, {})
            tables[a.table] = min(a.landed_at, tables.get(a.table, a.landed_at))
    return {year: max(tables.values()) for year, tables in first.items() if len(tables) == 2}


def _as_landed(raw: DataFrame, year, snapshots: DataFrame) -> DataFrame:
    """Each line once for every snapshot that it is part of."""
    lines = raw.withColumn("__year", year)
    return lines.join(F.broadcast(snapshots), (F.col("__year") == F.col("__of"))
                      & (F.col("loaded_at").cast("timestamp_ntz") <= F.col(LANDED))).drop("__year", "__of", "__next")


def _snapshot_rows(raw_property: DataFrame, raw_owners: DataFrame, lookup: DataFrame, snapshots: DataFrame,
                   wh: Warehouse, params: H.HousingParams) -> DataFrame:
    """History rows of every snapshot whose year passes both of its gates."""
    prop = wh.stage(H.clean_property(
        _as_landed(raw_property, H.property_year(raw_property), snapshots), params.years, [LANDED]), "feed-property")
    owners = wh.stage(H.clean_owners(
        _as_landed(raw_owners, H.owner_year(raw_owners), snapshots), params.years, [LANDED]), "feed-owners")
    at = F.struct(LANDED, H.YEAR)
    gates = (run_checks(prop.withColumn("at", at), "property", H.property_checks(params.min_rows), "at")
             .unionByName(run_checks(owners.withColumn("at", at), "owners", H.owner_checks(params.min_rows), "at")))
    passing = gates.groupBy("group_key").agg(
        F.count_distinct("test_table").alias("tables"), F.count_if(F.col("status") == "FAIL").alias("failed")
    ).filter("tables = 2 and failed = 0").select("group_key.*")
    joined = enrich_left(H.conform_zip(prop, lookup), owners, [*KEY, LANDED], ["dim_name_list"])
    return joined.join(passing, [LANDED, H.YEAR], "left_semi").select(*H.HISTORY_COLUMNS, LANDED)


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two states that differ, by account, year and landing; NULLs are equal."""
    keys = [*KEY, LANDED]
    values = sorted(set(H.HISTORY_COLUMNS) - set(KEY))
    old = before.select(*keys, F.struct(*values).alias("old"))
    new = after.select(*keys, F.struct(*values).alias("new"))
    both = old.join(new, keys, "full_outer")
    differ = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.withColumn("change", kind).withColumn(
        "changed_columns", F.when(F.col("change") == "update", differ).otherwise(F.array().cast("array<string>"))
    ).filter("change != 'update' or size(changed_columns) > 0").select(
        LANDED, *KEY, "change", "changed_columns",
        F.col(f"old.{VALUE}").alias("old_market_value"), F.col(f"new.{VALUE}").alias("new_market_value"))


def update_history(raw_property: DataFrame, raw_owners: DataFrame, pages: DataFrame, wh: Warehouse,
                   params: H.HousingParams, landings_per_batch: int | None = None,
                   each_landing: bool = True, arrived: Sequence[Arrival] | None = None) -> list[str]:
    """Bring the stored history up to date and record the changes; returns the batches written.

    All new landings go in one batch, or ``landings_per_batch`` at a time.
    With ``each_landing`` off a batch counts as one landing, its last: a
    first load needs no account of how it came about.  A rerun without new
    files writes nothing.  ``arrived`` are the ``arrivals`` of these lines,
    for a caller that has looked them up.
    """
    if arrived is None:
        arrived = arrivals(raw_property, raw_owners, wh, params)
    done = commits(wh)
    new = _new_snapshots(arrived, done[-1].landed_at if done else None)
    landings = sorted({s.landed_at for s in new})
    if not landings:
        return []
    lookup = H.publish_zip_lookup(pages, wh, params)
    since = _complete_since(arrived)
    size, written = landings_per_batch or len(landings), []
    for first in range(0, len(landings), size):
        group = landings[first : first + size]
        part = [s for s in new if s.landed_at in group]
        if not each_landing:
            part = [Snapshot(group[-1], year) for year in {s.year for s in part}]
        written.append(_write_batch(part, since, raw_property, raw_owners, lookup, wh, params))
    return written


def _write_batch(part: list[Snapshot], since: dict[int, datetime.datetime], raw_property: DataFrame,
                 raw_owners: DataFrame, lookup: DataFrame, wh: Warehouse, params: H.HousingParams) -> str:
    batch = uuid.uuid4().hex[:12]
    times: dict[int, list] = {}
    for s in part:
        if s.year:
            times.setdefault(s.year, []).append(s.landed_at)
    if times:
        following = [(str(year), at, after) for year, all_ in times.items()
                     for at, after in zip(sorted(all_), [*sorted(all_)[1:], None])]
        snapshots = wh.spark.createDataFrame(
            following, f"__of string, {LANDED} timestamp_ntz, __next timestamp_ntz")
        complete = wh.spark.createDataFrame(
            [s for s in following if int(s[0]) in since and s[1] >= since[int(s[0])]], snapshots.schema)
        rows = _snapshot_rows(raw_property, raw_owners, lookup, complete, wh, params)
        stored = history(wh)
        (rows.withColumn(BATCH, F.lit(batch)).write.mode("append")
         .partitionBy(BATCH, H.YEAR).parquet(wh.path(*STATES)))
        states = wh.read(*STATES, STATE_SCHEMA).filter(F.col(BATCH) == batch)

        # each state is what the year's next landing finds; the stored one is what the first finds
        year = F.date_format(H.YEAR, "yyyy")
        firsts = wh.spark.createDataFrame(
            [(str(y), min(all_)) for y, all_ in times.items()], f"__of string, {LANDED} timestamp_ntz")
        found = stored.join(F.broadcast(firsts), year == F.col("__of")).select(*H.HISTORY_COLUMNS, LANDED)
        moved = snapshots.filter("__next is not null").withColumnRenamed(LANDED, "__at")
        passed = states.join(F.broadcast(moved), (year == F.col("__of")) & (F.col(LANDED) == F.col("__at"))).select(
            *H.HISTORY_COLUMNS, F.col("__next").alias(LANDED))
        (compare(found.unionByName(passed), states).withColumn(BATCH, F.lit(batch)).write.mode("append")
         .partitionBy(BATCH).parquet(wh.path(*CHANGES)))
    # one file, so that the whole batch counts at once
    rows = [(batch, s.landed_at, s.year) for s in part]
    wh.append(wh.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1), *COMMITS)
    return batch


def update_runs(wh: Warehouse, params: H.HousingParams) -> DataFrame:
    """Bracket runs of the stored history; only accounts changed since the last call are worked out again.

    Runs are stored by the batch they are up to date with.  Accounts without
    a change keep their stored runs.
    """
    batches = list(dict.fromkeys(s.batch for s in commits(wh)))
    if not batches:
        return H.bracket_runs(history(wh), params.brackets)
    built = [i for i, b in enumerate(batches) if wh.complete("feed", f"runs-{b}")]
    if built and built[-1] == len(batches) - 1:
        return wh.read("feed", f"runs-{batches[-1]}").select(*H.RUN_COLUMNS)
    if built:
        stored = wh.read("feed", f"runs-{batches[built[-1]]}")
        touched = changes(wh, batches[built[-1] + 1 :]).select(H.ACCOUNT).distinct()
        fresh = H.bracket_runs(history(wh).join(touched, H.ACCOUNT, "left_semi"), params.brackets)
        runs = stored.join(touched, H.ACCOUNT, "left_anti").select(*H.RUN_COLUMNS).unionByName(fresh)
    else:
        runs = H.bracket_runs(history(wh), params.brackets)
    return wh.overwrite(runs, "feed", f"runs-{batches[-1]}").select(*H.RUN_COLUMNS)
