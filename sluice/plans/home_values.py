"""Questions asked of the housing history: who counts, what values do next, how long brackets last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.brackets import HOUSING_BRACKETS, BracketCuts, bracket_of
from sluice.functions.text import is_exact_digits
from sluice.plans import housing as H
from sluice.sinks import Warehouse

VALUE = "m_total_market_value"

# --- why a home is or is not counted ------------------------------------------------

# The rules a line passes through, in order; a line's status is the first that stops it.
STATUSES = ("other_class", "bad_zip", "year_failed", "no_value", "unknown_zip", "counted")


def home_report_status(raw_property: DataFrame, passing_years: Sequence, zip_lookup: DataFrame,
                       years: Sequence[int]) -> DataFrame:
    """For every account and year of the rolls, whether the home is counted and, if not, the rule that stops it.

    ``passing_years`` are the years (as dates) that passed their gates.  Every
    line keeps its account through the whole job.  Of an account's lines in
    one year, the one that gets furthest decides, so repeats need not be found.
    """
    lines = H.typed_property(raw_property, years, repeats=True).filter(F.col(H.YEAR).isNotNull())
    passed = F.col(H.YEAR).isin(list(passing_years)) if passing_years else F.lit(False)
    stopped = [
        ~F.col("dim_state_class").isin(list(H.STATE_CLASS_NAMES)),
        ~F.col("__five_digits"),
        ~passed,
        F.coalesce(F.col(VALUE) == 0, F.lit(True)),
        F.col("dim_zip_code") == H.ZIP_SENTINEL,  # what the lookup does not know became the sentinel
    ]
    furthest = F.lit(len(stopped))
    for place, stop in reversed(list(enumerate(stopped))):
        furthest = F.when(stop, place).otherwise(furthest)
    judged = lines.withColumn("__five_digits", is_exact_digits("dim_zip_code", 5))
    known = H.conform_zip(judged, zip_lookup)
    reached = known.groupBy(H.ACCOUNT, H.YEAR).agg(F.max(furthest).alias("__place"))
    names = F.array(*[F.lit(s) for s in STATUSES])
    return reached.select(H.ACCOUNT, H.YEAR, names[F.col("__place")].alias("status"))


# --- forecasts ----------------------------------------------------------------------

# Groups of homes whose values move together, the closest first.
GROWTH_GROUPS = (("dim_zip_code", "dim_state_class"), ("dim_zip_code",), ())
LEAST_HOMES = 200


def yearly_changes(history: DataFrame) -> DataFrame:
    """Each home's value over its own value of the calendar year before, where it has both."""
    kept = H.exclude_sentinels(history)
    before = kept.select(H.ACCOUNT, F.add_months(H.YEAR, 12).alias(H.YEAR), F.col(VALUE).alias("__before"))
    return kept.join(before, [H.ACCOUNT, H.YEAR]).withColumn("change", F.col(VALUE) / F.col("__before"))


def next_year_values(history: DataFrame, targets: Sequence[int], brackets: BracketCuts = HOUSING_BRACKETS,
                     groups: Sequence[Sequence[str]] = GROWTH_GROUPS, least_homes: int = LEAST_HOMES) -> DataFrame:
    """The value and bracket expected in each target year of every home on the rolls the year before.

    A home's last value moves by the median yearly change of its group, over
    all years before the target.  A group with fewer than ``least_homes``
    changes is too small to tell, and the next larger one speaks for it; where
    nothing is known at all, the value stays.
    """
    columns = list(dict.fromkeys(c for group in groups for c in group))
    levels = F.array(*[F.struct(F.lit(i).alias("level"), *[
        (F.col(c) if c in group else F.lit(None).cast("string")).alias(f"__{c}") for c in columns
    ]) for i, group in enumerate(groups)])
    target = F.explode(F.array(*[F.lit(t) for t in targets])).alias("target")
    seen = yearly_changes(history).select("*", target).filter(F.year(H.YEAR) < F.col("target"))
    growth = seen.select("target", "change", F.inline(levels)).groupBy(
        "target", "level", *[f"__{c}" for c in columns]
    ).agg(F.count("*").alias("n"), F.percentile_approx("change", 0.5, 10_000).alias("growth"))
    growth = growth.filter((F.col("n") >= least_homes) | (F.col("level") == len(groups) - 1))

    last = H.exclude_sentinels(history).select("*", target).filter(F.year(H.YEAR) == F.col("target") - 1)
    found = []
    for level, group in enumerate(groups):
        of_level = growth.filter(F.col("level") == level).select(
            "target", *[F.col(f"__{c}").alias(c) for c in group], F.col("growth").alias(f"__growth{level}"))
        last = last.join(of_level, ["target", *group], "left")
        found.append(F.col(f"__growth{level}"))
    predicted = F.greatest(F.round(F.col(VALUE) * F.coalesce(*found, F.lit(1.0))), F.lit(1)).cast("bigint")
    return last.select(H.ACCOUNT, F.make_date("target", F.lit(1), F.lit(1)).alias(H.YEAR),
                       F.col(VALUE).alias("last_value"), predicted.alias("predicted_value")).withColumn(
        "quartile", bracket_of("predicted_value", brackets))


# --- quantiles from stored summaries ---------------------------------------------------

SKETCHES = ("gold", "value_sketches")
SKETCH_SIZE = 1000  # a rank is off by well under 1 % of the rows


def store_value_sketches(history: DataFrame, wh: Warehouse) -> DataFrame:
    """One KLL sketch of market values for each ZIP, city and year, and its exact count."""
    sketches = H.exclude_sentinels(history).groupBy("dim_zip_code", "dim_city", H.YEAR).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint(VALUE, F.lit(SKETCH_SIZE)).alias("sketch"))
    return wh.overwrite(sketches, *SKETCHES)


def area_value_quantiles(sketches: DataFrame) -> DataFrame:
    """Quartiles of market value for every ZIP, city and the county, per year and over all years.

    Only the stored sketches are read and merged, never the history.
    """
    area = lambda level, c: F.struct(F.lit(level).alias("level"), c.alias("area"))
    areas = F.inline(F.array(area("zip", F.col("dim_zip_code")), area("city", F.col("dim_city")), area("county", F.lit("all"))))
    periods = F.explode(F.array(F.col(H.YEAR), F.lit(None).cast("date"))).alias("period")
    merged = sketches.select("*", areas).select("level", "area", "n", "sketch", periods).groupBy(
        "level", "area", "period").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("level", "area", F.col("period").alias(H.YEAR), "n", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))])


# --- how long a bracket lasts -------------------------------------------------------------


def bracket_survival(runs: DataFrame) -> DataFrame:
    """Per bracket and age in years, the estimated share of stays that last longer (Kaplan-Meier).

    A run that another follows has ended, at the age when the other began;
    an account's last run counts as long as it was seen.
    """
    following = F.lead("start_date").over(Window.partitionBy(H.ACCOUNT).orderBy("start_date"))
    age = F.year(F.coalesce("__next", "end_date")) - F.year("start_date")
    ages = runs.withColumn("__next", following).groupBy("quartile", age.alias("age_years")).agg(
        F.count("*").alias("__runs"), F.count("__next").alias("ended"))
    older = Window.partitionBy("quartile").orderBy(F.desc("age_years"))  # one row for each age
    younger = Window.partitionBy("quartile").orderBy("age_years")
    return ages.withColumn("at_risk", F.sum("__runs").over(older)).filter("ended > 0").withColumn(
        "still_in_bracket", F.product(1 - F.col("ended") / F.col("at_risk")).over(younger)
    ).select("quartile", "age_years", "at_risk", "ended", "still_in_bracket")


# --- homes alike ------------------------------------------------------------------------------

ALIKE = ["dim_zip_code", "dim_state_class"]


def comparable_home_values(history: DataFrame, as_of: str = H.AS_OF, comparables: int = 10) -> DataFrame:
    """Each home's value beside what the homes most like it in size, ZIP and class would make of it.

    Homes of one size are alike, so only the first few of each size can be
    anybody's comparables, and they stand among the nearest sizes on either
    side.  A window thus runs over sizes, not homes, and each home looks
    through a short list, however many homes its ZIP has.
    """
    homes = H.exclude_sentinels(history).filter(F.col(H.YEAR) == F.lit(as_of).cast("date"))
    area = F.col("m_building_area")
    own = F.struct(F.col(H.ACCOUNT).alias("account"), area.alias("area"), (F.col(VALUE) / area).alias("rate"))
    in_size = Window.partitionBy(*ALIKE, "m_building_area").orderBy(H.ACCOUNT)
    sizes = homes.filter(area > 0).withColumn("__place", F.row_number().over(in_size)).filter(
        F.col("__place") <= comparables + 1).groupBy(*ALIKE, "m_building_area").agg(F.collect_list(own).alias("__first"))
    around = Window.partitionBy(*ALIKE).orderBy("m_building_area").rowsBetween(-comparables, comparables)
    near = sizes.select(*ALIKE, "m_building_area", F.flatten(F.collect_list("__first").over(around)).alias("__near"))

    ranked = F.array_sort(F.transform(
        F.filter("__near", lambda h: h["account"] != F.col(H.ACCOUNT)),
        lambda h: F.struct(F.abs(h["area"] - area).alias("distance"), h["account"].alias("account"), h["rate"].alias("rate"))))
    rates = F.array_sort(F.transform(F.slice(ranked, 1, comparables), lambda h: h["rate"]))
    found = homes.join(near, [*ALIKE, "m_building_area"], "left").withColumn(
        "__rates", F.coalesce(rates, F.array().cast("array<double>"))).withColumn("comparables", F.size("__rates"))
    middle = F.when(F.col("comparables") > 0, F.get("__rates", F.floor((F.col("comparables") - 1) / 2).cast("int")))
    return found.withColumn("comparable_value", area * middle).select(
        H.ACCOUNT, "dim_zip_code", VALUE, "comparables", "comparable_value",
        (F.col(VALUE) / F.col("comparable_value")).alias("value_ratio"))
