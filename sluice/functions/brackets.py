"""Price brackets and run-duration classes as column expressions.

The housing reports put every home's market value into one of four fixed
brackets and every run of unchanged bracket into a duration class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import col_of


@dataclass(frozen=True)
class BracketCuts:
    """Upper-exclusive cut points and the labels of the brackets they make.

    ``labels`` has one more entry than ``cuts``: value v gets ``labels[i]``
    for the first cut with v < cuts[i], else the last label.
    """

    cuts: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self):
        if len(self.labels) != len(self.cuts) + 1:
            raise ValueError("labels must be one longer than cuts")
        if list(self.cuts) != sorted(self.cuts):
            raise ValueError("cuts must ascend")


# Household incomes at the 25th, 50th and 75th percentile that bound the
# housing brackets; a home is affordable at four times the income.
BRACKET_INCOMES = (41_401, 83_592, 153_000)
INCOME_MULTIPLIER = 4
# Bracket labels from the lowest to the highest.
BRACKET_LABELS = ("<25%", "25-50%", "50-75%", "75%>")


def income_brackets(
    incomes: Sequence[int] = BRACKET_INCOMES,
    multiplier: int = INCOME_MULTIPLIER,
    labels: Sequence[str] = BRACKET_LABELS,
) -> BracketCuts:
    return BracketCuts(tuple(i * multiplier for i in incomes), tuple(labels))


HOUSING_BRACKETS = income_brackets()


def bracket_of(value: Column | str, brackets: BracketCuts = HOUSING_BRACKETS) -> Column:
    v = col_of(value)
    expr = None
    for cut, label in zip(brackets.cuts, brackets.labels):
        expr = (F.when if expr is None else expr.when)(v < F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(brackets.labels[-1]))


@dataclass(frozen=True)
class DurationClasses:
    """Strict lower bounds in days, longest first, with their labels.

    A run of d days gets the first label whose bound d exceeds, else
    ``fallback``.
    """

    bounds: tuple[int, ...]
    labels: tuple[str, ...]
    fallback: str

    def ordered_labels(self) -> tuple[str, ...]:
        return (*self.labels, self.fallback)


# Duration classes of the stability report: more than 8, 4 and 2 years
# (in days), then everything shorter.
HOUSING_DURATIONS = DurationClasses(
    bounds=(2920, 1460, 730),
    labels=("Very very stable price", "Very stable price", "stable price"),
    fallback="variable price",
)


def duration_class_of(days: Column | str, classes: DurationClasses = HOUSING_DURATIONS) -> Column:
    d = col_of(days)
    expr = None
    for bound, label in zip(classes.bounds, classes.labels):
        expr = (F.when if expr is None else expr.when)(d > F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(classes.fallback))


def duration_order_of(label: Column | str, classes: DurationClasses = HOUSING_DURATIONS) -> Column:
    """1 for the most stable class up to n for the fallback class."""
    c = col_of(label)
    expr = None
    for i, name in enumerate(classes.ordered_labels(), start=1):
        expr = (F.when if expr is None else expr.when)(c == F.lit(name), F.lit(i))
    return expr
