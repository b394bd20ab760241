"""Column-name cleaning: unique snake case, as every harmonised panel needs.

``clean_name`` is a small per-value helper. On a DataFrame schema it runs on
the driver over column names (metadata, not data); on header cells stored
as rows it runs inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters that Unicode decomposition does not reduce to ASCII, with the
# ASCII spelling used for them.
EXTRA_LETTERS = {
    "ø": "o", "Ø": "O", "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "þ": "th", "Þ": "Th", "ð": "d", "Ð": "D", "ı": "i",
}

_CAMEL_1 = re.compile(r"([a-z0-9])([A-Z])")
_CAMEL_2 = re.compile(r"([A-Z])([A-Z][a-z])")
_OTHER = re.compile(r"[^a-z0-9]+")


def to_ascii(text: str) -> str:
    """Letters transliterated to ASCII; accents dropped, other non-ASCII characters blank."""
    text = "".join(EXTRA_LETTERS.get(ch, ch) for ch in text)
    return "".join(map(_ascii_char, unicodedata.normalize("NFKD", text)))


def _ascii_char(ch: str) -> str:
    """A character's ASCII spelling: letters of other scripts by their Unicode name (``б`` is ``be``)."""
    if ch.isascii():
        return ch
    kind = unicodedata.category(ch)
    if kind[0] == "M":
        return ""
    if kind[0] == "N":
        return f"{unicodedata.numeric(ch):g}"
    if kind[0] != "L":
        return " "
    _, letter, spelled = unicodedata.name(ch, "").partition(" LETTER ")
    return re.sub("[^a-z]", "", spelled.lower()) if letter else f"u{ord(ch):x}"


def clean_name(name: str | None) -> str | None:
    """One name to snake case: ASCII letters, '#' and '%' as the words 'number' and 'percent',
    camel case split (``BDImean`` to ``bd_imean``), other runs to '_', no
    leading or trailing '_', and an 'x' before a leading digit."""
    if name is None:
        return None
    s = to_ascii(name).replace("#", "_number_").replace("%", "_percent_")
    s = _CAMEL_1.sub(r"\1_\2", s)
    s = _CAMEL_2.sub(r"\1_\2", s)
    s = _OTHER.sub("_", s.lower()).strip("_")
    if s[:1].isdigit():
        s = "x" + s
    return s


def unique_names(names: list[str | None]) -> list[str | None]:
    """Clean each name and suffix repeats with _2, _3 by position, again until all names differ."""
    out = [clean_name(n) for n in names]
    while len(set(out) - {None}) < len(out) - out.count(None):
        seen: Counter[str] = Counter()
        for i, name in enumerate(out):
            if name is not None:
                seen[name] += 1
                out[i] = name if seen[name] == 1 else f"{name}_{seen[name]}"
    return out


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column of a DataFrame to unique snake case in one projection."""
    return df.toDF(*unique_names(df.columns))


@F.pandas_udf(T.StringType())
def clean_name_udf(names: pd.Series) -> pd.Series:
    """Arrow-batched name cleaning of a text column."""
    return names.map(clean_name)


@F.pandas_udf(T.ArrayType(T.StringType()))
def unique_names_udf(headers: pd.Series) -> pd.Series:
    """Arrow-batched ``unique_names`` of a column of headers."""
    return headers.map(lambda names: unique_names(list(names)))


def cleaned(c: str | Column) -> Column:
    """The cleaned form of a column of names."""
    return clean_name_udf(F.col(c) if isinstance(c, str) else c)
