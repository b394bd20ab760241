"""Reshaping helpers for wide exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_dummies(df: DataFrame, columns: list[str], out: str, default: str = "0") -> DataFrame:
    """Fold one-hot indicator columns into one label column.

    The label is the name of the first column (in the given order) holding
    1; a row with none gets ``default``. The indicator columns are dropped.
    One projection, so it runs inside generated code for any number of rows.
    """
    label = F.lit(default)
    for c in reversed(columns):
        label = F.when(F.col(c) == 1, F.lit(c)).otherwise(label)
    return df.withColumn(out, label).drop(*columns)
