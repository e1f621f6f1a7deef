"""String column helpers shared by every cleaning step.

All helpers return ``pyspark.sql.Column`` expressions built from Spark
built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Patterns used by the separator modes.
RUN_OF_SPACE_OR_HYPHEN = r"[\s\-]+"
HYPHEN = "-"
SINGLE_SPACE = " "


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(col_of(c))


def trim_lower(c: Column | str) -> Column:
    """Trim spaces and lower-case, Unicode-aware ('ÉMILE' -> 'émile')."""
    return F.lower(F.trim(col_of(c)))


def blank_to(c: Column | str, default) -> Column:
    """NULL or empty text becomes ``default``; anything else passes."""
    c = col_of(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def collapse_separators(c: Column | str) -> Column:
    """Every maximal run of white space or hyphens becomes one underscore."""
    return F.regexp_replace(col_of(c), RUN_OF_SPACE_OR_HYPHEN, "_")


def delete_hyphens(c: Column | str) -> Column:
    """Remove every hyphen."""
    return F.regexp_replace(col_of(c), HYPHEN, "")


def spaces_to_underscores(c: Column | str) -> Column:
    """Replace each single space with an underscore (runs give runs)."""
    return F.regexp_replace(col_of(c), SINGLE_SPACE, "_")


SEPARATOR_MODES = {
    "collapse": collapse_separators,
    "delete": delete_hyphens,
    "space": spaces_to_underscores,
}


def is_exact_digits(c: Column | str, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits (NULL gives NULL)."""
    return col_of(c).rlike(rf"^[0-9]{{{n}}}\z")


def year_in_text(c: Column | str) -> Column:
    """The first run of four digits in a text, e.g. a file name's year."""
    return F.regexp_extract(col_of(c), r"([0-9]{4})", 1)
