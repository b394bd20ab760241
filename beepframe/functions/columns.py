"""Column expressions shared by every job.

All helpers return JVM-side expressions so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answer texts that mean "no answer" once trimmed: blanks, the usual
# spreadsheet and statistics-package spellings, and the numeric codes
# studies use for skipped or not-applicable questions.
MISSING_TOKENS = ["", "NA", "NaN", "NULL", "n/a", ".", "-99", "-999", "9998", "9999"]

# Numeric codes that mean "missing" even though they look like numbers.
MISSING_CODES = ["-99", "-999", "9998", "9999"]

# Text typed into an answer cell as a missing-value code, compared exactly
# (no trimming, case matters).
SENTINEL_TOKENS = ["NA", "NaN", "NULL", "", ".", "-99", "-999"]

# A plain decimal number: optional minus, digits, optionally a point and digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Participant ids and item labels compare trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def strip_all(c: str | Column) -> Column:
    """Trim every kind of white space, newlines included (``trim`` keeps them)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_missing_raw(raw: str | Column) -> Column:
    """True for a null answer or one whose trimmed text is a missing token."""
    r = col(raw)
    return r.isNull() | F.trim(r).isin(MISSING_TOKENS)


def answer_value(raw: str | Column) -> Column:
    """Numeric value of an answer: null for missing tokens and non-numbers.

    Decimal commas, words and free text give null, never an error.
    """
    t = F.trim(col(raw))
    return (
        F.when(col(raw).isNull() | t.isin(MISSING_TOKENS), F.lit(None).cast("double"))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def plain_number(c: str | Column) -> Column:
    """Cell text as a number when it is a plain decimal, else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number(c: str | Column, cast: str = "int") -> Column:
    """Text that is only digits (after trimming) as an integer, else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast(cast))


def round4(c: str | Column) -> Column:
    """Reports round to 4 places with ties to even, at the last step only."""
    return F.bround(col(c), 4)


def is_blank(c: str | Column) -> Column:
    """Null, or only blanks."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def finite(c: str | Column) -> Column:
    """Not null, not NaN and not infinite."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


# English month abbreviations in calendar order, for day-first layouts such as 7-Mar-2021.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def wall_clock(text: str | Column, pattern: str, order: str) -> Column:
    """Wall-clock time built from the parts a regex captures, else null.

    ``order`` names the captured groups in sequence: ``y`` year, ``m`` month
    (number), ``b`` month abbreviation, ``d`` day, ``H`` hour, ``M`` minute,
    ``S`` second (absent parts are 0). The time is assembled with
    ``try_make_timestamp_ntz``, so it never depends on the session time zone
    and an impossible date gives null instead of an error.
    """
    t = F.trim(col(text))
    parts = {k: F.regexp_extract(t, pattern, i + 1) for i, k in enumerate(order)}
    found = t.rlike(pattern)

    def num(k: str, default: int = 0) -> Column:
        return parts[k].try_cast("int") if k in parts else F.lit(default)

    if "b" in order:
        months = F.create_map(*[F.lit(x) for i, m in enumerate(MONTH_ABBREVIATIONS, 1) for x in (m, i)])
        month = F.try_element_at(months, F.lower(parts["b"]))
    else:
        month = num("m")
    secs = parts["S"].try_cast("decimal(10,6)") if "S" in parts else F.lit(0).cast("decimal(10,6)")
    return F.when(found, F.try_make_timestamp_ntz(num("y"), month, num("d"), num("H"), num("M"), secs))


def first_wall_clock(text: str | Column, layouts: list[tuple[str, str]]) -> Column:
    """The first layout that yields a time, tried in order."""
    return F.coalesce(*[wall_clock(text, p, o) for p, o in layouts])
