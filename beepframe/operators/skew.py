"""Joins that stay balanced when one key holds a large share of the rows.

Joining session rows back to a per-participant table sends all sessions of
one participant to one task. ``salted_join`` spreads them: each big-side row
gets a salt from a hash of its own columns (so a recomputed task gets the
same salt), and the small side, one or a few rows per key, is copied once
per salt. The copy costs ``salts`` times a table that has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(
    big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", salt_from: list[str] | None = None, salts: int = SALTS
) -> DataFrame:
    """``big`` joined to ``small`` on ``on``, with each key spread over ``salts`` tasks.

    ``how`` is ``inner`` or ``left`` (rows of ``big`` are kept); the small
    side must not need its unmatched rows. ``salt_from`` names big-side
    columns that vary within a key (for example the session).
    """
    cols = salt_from or [c for c in big.columns if c not in on]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts)).cast("int"))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(copies, [*on, "_salt"], how).drop("_salt")
