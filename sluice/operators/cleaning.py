"""Row-wise cleaning operators: every one is a single projection or filter.

Each takes and returns a DataFrame and composes with ``DataFrame.transform``.
None shuffles; Catalyst fuses consecutive ones into one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.casting import date_or_default, lenient_integer, rounded_decimal
from sluice.functions.text import SEPARATOR_MODES, UNKNOWN, trim_lower


def normalize_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim spaces and lower-case the given string columns (all by default)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    return df.select(*[trim_lower(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def select_rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep only the listed ``(source, target)`` columns, renamed, in list order.

    A missing source column raises, as a fixed schema must.
    """
    missing = [src for src, _ in mapping if src not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """NULL or empty text in a listed column becomes its default text."""
    return df.withColumns({
        c: F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.lit(d)).otherwise(F.col(c))
        for c, d in defaults.items()
    })


def clean_separators(df: DataFrame, modes: Mapping[str, str]) -> DataFrame:
    """Apply a separator mode ('collapse', 'delete' or 'space') per column."""
    return df.withColumns({c: SEPARATOR_MODES[m](c) for c, m in modes.items()})


CASTS: dict[str, Callable[[Column], Column]] = {
    "int": lambda c: lenient_integer(c, "int"),
    "bigint": lambda c: lenient_integer(c, "bigint"),
    "signed_bigint": lambda c: lenient_integer(c, "bigint", allow_plus=True),
    "decimal2": lambda c: rounded_decimal(c, 2),
    "date_iso": lambda c: date_or_default(c, "yyyy-MM-dd"),
    "date_compact": lambda c: date_or_default(c, "yyyyMMdd"),
}


def cast_columns(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Type columns leniently: malformed text becomes NULL, never an error."""
    unknown = set(casts.values()) - set(CASTS)
    if unknown:
        raise ValueError(f"unsupported cast types: {sorted(unknown)}")
    return df.withColumns({c: CASTS[t](F.col(c)) for c, t in casts.items()})


def alias_expr(c: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Map many spellings to one canonical value; the first rule wins."""
    expr = None
    for canonical, spellings in aliases.items():
        cond = c.isin(list(spellings))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(canonical))
    return c if expr is None else expr.otherwise(c)


def map_aliases(df: DataFrame, aliases: Mapping[str, Mapping[str, Sequence[str]]]) -> DataFrame:
    """Per column, replace listed spellings with their canonical value."""
    return df.withColumns({c: alias_expr(F.col(c), rules) for c, rules in aliases.items()})


def enum_condition(enums: Mapping[str, Sequence[str]]) -> Column:
    """True when every listed column holds an accepted value (NULL fails)."""
    cond = F.lit(True)
    for c, values in enums.items():
        cond = cond & F.coalesce(F.col(c).isin(list(values)), F.lit(False))
    return cond


def enum_filter(df: DataFrame, enums: Mapping[str, Sequence[str]], flag: str = "is_valid") -> DataFrame:
    """Keep rows whose columns are all in their accepted lists; flag them valid.

    With no rules the frame passes unchanged and gains no flag.
    """
    if not enums:
        return df
    return df.filter(enum_condition(enums)).withColumn(flag, F.lit(True))


def _nonzero(c: Column) -> Column:
    return F.coalesce(c != F.lit(0), F.lit(False))


def _is_zero(c: Column) -> Column:
    return F.coalesce(c == F.lit(0), F.lit(False))


def _op(a: Column, b: Column, op: str) -> Column:
    if op == "*":
        return F.try_multiply(a, b)
    if op == "+":
        return F.try_add(a, b)
    if op == "-":
        return F.try_subtract(a, b)
    if op == "/":
        quotient = a.cast("decimal(20,0)") / b.cast("decimal(20,0)")
        return F.round(quotient, 0)
    raise ValueError(f"unsupported operator {op!r}")


def impute_arithmetic(df: DataFrame, rules: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """Repair a zero measure from two others: ``target -> (a, op, b)``.

    A target is replaced by ``round(a op b)`` (half-up) only when it is 0
    and both operands are non-zero; NULL counts as not non-zero.  All rules
    read the original row, so one repair never feeds another.
    """
    for target in rules:
        if target not in df.columns:
            raise ValueError(f"unknown repair target {target!r}")
    out = {}
    for target, (a, op, b) in rules.items():
        t, x, y = F.col(target), F.col(a), F.col(b)
        dtype = dict(df.dtypes)[target]
        repaired = _op(x, y, op).try_cast(dtype)
        out[target] = F.when(_is_zero(t) & _nonzero(x) & _nonzero(y), repaired).otherwise(t)
    return df.withColumns(out)


def split_composite_key(
    df: DataFrame,
    key: str,
    parts: Mapping[str, tuple[Column | int, Column | int | None]],
    sentinel: str = UNKNOWN,
    keep_prefix_as: str | None = "intelligent_key",
    prefix_len: int = 100,
    drop_key: bool = True,
) -> DataFrame:
    """Split a key into named 1-based substrings ``name -> (pos, length)``.

    Positions and lengths may be Columns (for bounds that depend on the
    key's length); a length of None means "to the end".  A sentinel key
    gives the sentinel in every part.
    """
    k = F.col(key)
    is_sentinel = k.isNull() | (k == F.lit(sentinel))
    cols = {}
    for name, (pos, length) in parts.items():
        pos_c = pos if isinstance(pos, Column) else F.lit(pos)
        len_c = F.lit(2**31 - 1) if length is None else (
            length if isinstance(length, Column) else F.lit(length))
        cols[name] = F.when(is_sentinel, F.lit(sentinel)).otherwise(k.substr(pos_c, len_c))
    if keep_prefix_as:
        cols[keep_prefix_as] = F.when(is_sentinel, F.lit(sentinel)).otherwise(
            k.substr(F.lit(1), F.lit(prefix_len)))
    out = df.withColumns(cols)
    if drop_key and key not in parts:
        out = out.drop(key)
    return out
