"""Column and value operations for turning one study's wide export into a panel.

Every function takes and returns a DataFrame and resolves column choices
against the schema on the driver (names only, never data), then applies
them in a single projection, so a 200-column export stays one ``select``
instead of a chain of ``withColumn`` calls.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beepframe.functions.columns import MISSING_TOKENS, NUMBER_PATTERN, first_wall_clock
from beepframe.functions.names import clean_names

__all__ = ["clean_names"]

# Text that means "missing" in an export cell, compared exactly (no trimming).
RECODE_TOKENS = ["NA", "NaN", ""]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- names and selection


def rename_columns(df: DataFrame, mapping: dict[str, str], strict: bool = True) -> DataFrame:
    """Rename from ``old -> new`` in one projection, so chained renames apply at once."""
    missing = [k for k in mapping if k not in df.columns]
    if strict and missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(*[_q(c).alias(mapping.get(c, c)) for c in df.columns])


def rename_pattern(df: DataFrame, pattern: str, repl: str, columns: Iterable[str] | None = None, every: bool = True) -> DataFrame:
    """Replace the first (or every) regex match in the chosen column names."""
    chosen = set(columns) if columns is not None else set(df.columns)
    rx = re.compile(pattern)
    return df.toDF(*[rx.sub(repl, c, count=0 if every else 1) if c in chosen else c for c in df.columns])


def by_position(df: DataFrame, positions: Iterable[int], names: list[str] | None = None) -> DataFrame:
    """Select columns by 1-based position, optionally naming them."""
    cols = [df.columns[p - 1] for p in positions]
    out = df.select(*[_q(c) for c in cols])
    return out.toDF(*names) if names else out


def matching_columns(
    df: DataFrame,
    names: Iterable[str] = (),
    prefix: str | None = None,
    suffix: str | None = None,
    contains: str | None = None,
    regex: str | None = None,
    types: Iterable[type] = (),
) -> list[str]:
    """Columns chosen by name, prefix, suffix, substring, regex (lookahead allowed) or type.

    Name tests ignore case, as spreadsheet-style selectors do.
    """
    wanted = {n.lower() for n in names}
    rx = re.compile(regex, re.IGNORECASE) if regex else None
    type_tuple = tuple(types)
    out = []
    for f in df.schema.fields:
        n = f.name.lower()
        if (
            n in wanted
            or (prefix is not None and n.startswith(prefix.lower()))
            or (suffix is not None and n.endswith(suffix.lower()))
            or (contains is not None and contains.lower() in n)
            or (rx is not None and rx.search(f.name))
            or (type_tuple and isinstance(f.dataType, type_tuple))
        ):
            out.append(f.name)
    return out


def select_columns(df: DataFrame, include: list[str] | None = None, exclude: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Keep ``include`` (in order) or drop ``exclude``; ``strict`` fails on unknown names."""
    names = include if include is not None else [c for c in df.columns if c not in set(exclude or [])]
    unknown = [c for c in names if c not in df.columns]
    if strict and unknown:
        raise KeyError(f"columns not found: {unknown}")
    return df.select(*[_q(c) for c in names if c in df.columns])


def relocate(df: DataFrame, first: list[str] = (), last: list[str] = (), after: tuple[str, list[str]] | None = None) -> DataFrame:
    """Reorder columns: some first, some last, or a group right after an anchor."""
    cols = [c for c in df.columns if c not in set(first) | set(last)]
    if after:
        anchor, group = after
        cols = [c for c in cols if c not in group]
        i = cols.index(anchor) + 1
        cols = cols[:i] + list(group) + cols[i:]
    return df.select(*[_q(c) for c in [*first, *cols, *last]])


def align_columns(df: DataFrame, like: DataFrame) -> DataFrame:
    """Keep the columns another table has, in its order; a repeated name keeps its first column."""
    seen, positions = set(), []
    for i, c in enumerate(df.columns):
        if c not in seen:
            seen.add(c)
            positions.append(i)
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    firsts = {df.columns[i]: f"_c{i}" for i in positions}
    return renamed.select(*[F.col(firsts[c]).alias(c) for c in like.columns if c in firsts])


def ensure_keys(df: DataFrame, day: int | None = None, beep: int | None = None) -> DataFrame:
    """Add a missing ``day`` or ``beep`` key as a constant, or as a typed null."""
    out = df
    for name, value in (("day", day), ("beep", beep)):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast("int"))
    return out


def across(df: DataFrame, columns: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one column expression to many columns in a single projection."""
    chosen = set(columns)
    return df.select(*[fn(_q(c)).alias(c) if c in chosen else _q(c) for c in df.columns])


def drop_empty_rows(df: DataFrame, ignore: Iterable[str] = ("id",)) -> DataFrame:
    """Drop rows where every column except ``ignore`` is null."""
    subset = [c for c in df.columns if c not in set(ignore)]
    return df.na.drop(how="all", subset=subset)


def drop_sparse_rows(df: DataFrame, columns: Iterable[str], max_missing: int = 4) -> DataFrame:
    """Drop rows with more than ``max_missing`` nulls among ``columns``."""
    flags = F.array(*[_q(c).isNull() for c in columns])
    return df.filter(F.size(F.filter(flags, lambda x: x)) <= max_missing)


# ---------------------------------------------------------------- values


def recode_missing(df: DataFrame) -> DataFrame:
    """Text NA, NaN and empty become null in text columns; NaN becomes null in numbers."""
    out = []
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(F.when(~c.isin(RECODE_TOKENS), c).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def null_sentinels(df: DataFrame, numbers: Iterable[float] = (-1, -9, -99, -999), strings: Iterable[str] = (".",), columns: Iterable[str] | None = None) -> DataFrame:
    """Study-specific codes become null, chosen by each column's type."""
    chosen = set(columns) if columns is not None else set(df.columns)
    nums, strs = list(numbers), list(strings)
    out = []
    for f in df.schema.fields:
        c = _q(f.name)
        if f.name in chosen and isinstance(f.dataType, T.NumericType) and nums:
            out.append(F.when(~c.isin(nums), c).alias(f.name))
        elif f.name in chosen and isinstance(f.dataType, T.StringType) and strs:
            out.append(F.when(~F.trim(c).isin(strs), c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Cast text or logical columns to double; also return failed-conversion counts.

    Only plain decimals convert (``NaN`` and ``1d`` are screened out), and
    missing tokens are not counted as failures.
    """
    cols = list(columns)

    def conv(c: Column) -> Column:
        t = F.trim(c.cast("string"))
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")).when(t.isin("true", "false"), (t == "true").cast("double"))

    converted = across(df, cols, conv)
    failed = df.select(
        *[
            F.count_if(_q(c).isNotNull() & ~F.trim(_q(c).cast("string")).isin(MISSING_TOKENS) & conv(_q(c)).isNull()).alias(c)
            for c in cols
        ]
    )
    return converted, failed


def reverse_score(df: DataFrame, columns: Iterable[str], lo: float, hi: float, suffix: str | None = None) -> DataFrame:
    """``lo + hi - x`` in place, or into ``<column><suffix>``."""
    out = df
    for c in columns:
        target = c + suffix if suffix else c
        out = out.withColumn(target, F.lit(lo) + F.lit(hi) - _q(c))
    return out


def rescale(df: DataFrame, columns: Iterable[str], mul: float = 1.0, add: float = 0.0) -> DataFrame:
    """``x * mul + add`` (days to hours, 0-based to 1-based, 1/2 to 0/1)."""
    return across(df, columns, lambda c: c * F.lit(mul) + F.lit(add))


def map_values(df: DataFrame, column: str, mapping: dict, default=None, keep_unmatched: bool = False) -> DataFrame:
    """Labels to scores or codes to labels; null stays null, unmatched take ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, _q(column))
    fallback = _q(column) if keep_unmatched else F.lit(default)
    return df.withColumn(column, F.when(_q(column).isNull(), F.lit(None)).when(hit.isNotNull(), hit).otherwise(fallback))


def binarize(df: DataFrame, column: str, true_value, out: str | None = None) -> DataFrame:
    """1 where the value matches, 0 otherwise, null stays null."""
    return df.withColumn(out or column, (_q(column) == F.lit(true_value)).cast("int"))


def coalesce_blank(df: DataFrame, column: str, fallback: str | Column) -> DataFrame:
    """Fill empty or null cells from another column or a constant."""
    fb = _q(fallback) if isinstance(fallback, str) and fallback in df.columns else (fallback if isinstance(fallback, Column) else F.lit(fallback))
    return df.withColumn(column, F.coalesce(F.nullif(_q(column), F.lit("")), fb))


def clean_strings(df: DataFrame, column: str, remove: str | None = None, first: int | None = None, last: int | None = None, extract: str | None = None) -> DataFrame:
    """Remove a pattern, keep leading or trailing characters, or extract a match (null without one)."""
    c = _q(column)
    if remove is not None:
        c = F.regexp_replace(c, remove, "")
    if first is not None:
        c = F.substring(c, 1, first)
    if last is not None:
        c = F.substring(c, -last, last)
    if extract is not None:
        c = F.when(c.rlike(extract), F.regexp_extract(c, extract, 1 if re.compile(extract).groups else 0))
    return df.withColumn(column, c)


def split_column(df: DataFrame, column: str, into: tuple[str, str] = ("day", "beep"), delim: str = ".") -> DataFrame:
    """Split text such as ``3.10`` at the delimiter into two text columns; a wrong piece count fails."""
    parts = F.split(_q(column), re.escape(delim), -1)
    ok = F.size(parts) == 2
    checked = F.when(ok | _q(column).isNull(), parts).otherwise(F.raise_error(F.concat(F.lit("cannot split: "), _q(column))))
    return df.withColumn(into[0], F.element_at(checked, 1)).withColumn(into[1], F.element_at(checked, 2))


# Text layouts of local times, tried in order: a pattern capturing the parts
# and their order (see ``functions.columns.wall_clock``). Unpadded fields are
# accepted and trailing text is ignored.
TIMESTAMP_LAYOUTS = [
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2}):(\d{2})", "ymdHMS"),
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2})", "ymdHM"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", "mdyHM"),
    (r"^(\d{1,2})-([A-Za-z]{3})-(\d{4}) (\d{1,2}):(\d{2})", "dbyHM"),
]


def parse_timestamp(c: Column, layouts: list[tuple[str, str]] = TIMESTAMP_LAYOUTS) -> Column:
    """Wall-clock time from the first matching text layout; trailing text ignored; else null."""
    return first_wall_clock(c, layouts)


def combine_date_time(date: Column, time: Column) -> Column:
    """A timestamp from separate date and time text (null when either is null)."""
    return parse_timestamp(F.concat(date, F.lit(" "), time))


def to_instant(seconds: Column) -> Column:
    """Unix seconds to an instant (``TIMESTAMP``)."""
    return F.timestamp_seconds(seconds)


def wall_clock(instant: Column, tz: str) -> Column:
    """The wall-clock time (``TIMESTAMP_NTZ``) of an instant in a named zone.

    Casting an instant gives its wall clock in the session zone; that wall
    clock is then moved from the session zone to ``tz``.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(tz), instant.cast("timestamp_ntz"))


# Date layouts: yyyyMMdd numbers, ISO text (a time suffix is ignored) and M/d/yyyy.
DATE_LAYOUTS = [
    (r"^(\d{4})(\d{2})(\d{2})$", "ymd"),
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})", "mdy"),
]


def parse_date(c: Column) -> Column:
    """A date from ISO text, a ``yyyyMMdd`` number, text with a time suffix, or a timestamp."""
    return F.to_date(first_wall_clock(c.cast("string"), DATE_LAYOUTS))
