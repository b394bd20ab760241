"""Joins, stacking and reshaping of study tables.

Missing keys match each other in these joins (null-safe equality), as they
do in the data-frame tools study exports usually come from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    return reduce(lambda a, b: a & b, [left[lk].eqNullSafe(right[rk]) for lk, rk in pairs])


def left_join(left: DataFrame, right: DataFrame, on: list[str] | dict[str, str], suffixes: tuple[str, str] = ("_x", "_y"), how: str = "left") -> DataFrame:
    """Join on one or several keys (``{left: right}`` for different names).

    Keys match null-safely; clashing non-key names get suffixes. A key with
    several matches fans out, as in any relational join.
    """
    pairs = list(on.items()) if isinstance(on, dict) else [(k, k) for k in on]
    lkeys, rkeys = {l for l, _ in pairs}, {r for _, r in pairs}
    l, r = left.alias("_l"), right.alias("_r")
    clash = (set(left.columns) - lkeys) & (set(right.columns) - rkeys)
    cols = []
    for c in left.columns:
        if c in lkeys:
            other = dict(pairs)[c]
            cols.append(F.coalesce(F.col(f"_l.`{c}`"), F.col(f"_r.`{other}`")).alias(c) if how == "full" else F.col(f"_l.`{c}`"))
        else:
            cols.append(F.col(f"_l.`{c}`").alias(c + suffixes[0] if c in clash else c))
    for c in right.columns:
        if c not in rkeys:
            cols.append(F.col(f"_r.`{c}`").alias(c + suffixes[1] if c in clash else c))
    return l.join(r, _on(l, r, pairs), how).select(*cols)


def full_join(left: DataFrame, right: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Outer join; without keys it joins on every shared column."""
    keys = on if on is not None else [c for c in left.columns if c in right.columns]
    return left_join(left, right, keys, how="full")


def merge_measures(tables: list[DataFrame], on: list[str]) -> DataFrame:
    """Chain outer joins of one table per measure; on a name clash the left column wins."""

    def step(acc: DataFrame, t: DataFrame) -> DataFrame:
        extra = [c for c in t.columns if c in on or c not in acc.columns]
        return full_join(acc, t.select(*extra), on)

    return reduce(step, tables[1:], tables[0])


def filter_by_membership(df: DataFrame, other: DataFrame, on: list[str], keep: bool = True) -> DataFrame:
    """Rows whose key is (``keep``) or is not in another table."""
    return df.join(other.select(*on).distinct(), on, "left_semi" if keep else "left_anti")


def stack(tables: list[DataFrame], source_col: str | None = None, sources: list[str] | None = None) -> DataFrame:
    """Union by name; absent columns are null; columns must not change type.

    Types are compared up front, because Spark would otherwise cast text to
    numbers and fail only while running.
    """
    types: dict[str, T.DataType] = {}
    for t in tables:
        for f in t.schema.fields:
            if f.name in types and types[f.name] != f.dataType and not isinstance(f.dataType, T.NullType):
                raise TypeError(f"column {f.name} is {types[f.name].simpleString()} and {f.dataType.simpleString()}")
            types.setdefault(f.name, f.dataType)
    tagged = [t.withColumn(source_col, F.lit(s)) if source_col else t for t, s in zip(tables, sources or [None] * len(tables))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows over all or some columns."""
    return (df.select(*columns) if columns else df).distinct()


def pivot_wider(df: DataFrame, keys: list[str], names: str, values: str, known: list[str]) -> DataFrame:
    """Long answers to one row per key with one column per known name.

    Repeated answers collapse by maximum, and the maximum is null when any of
    them is null. The name list is given, so the plan does not depend on a
    scan of the data.
    """
    per = df.groupBy(*keys, names).agg(
        F.when(F.count_if(F.col(values).isNull()) == 0, F.max(values)).alias("_v")
    )
    return per.groupBy(*keys).pivot(names, known).agg(F.first("_v"))


def pivot_longer(df: DataFrame, keys: list[str], columns: list[str], name: str = "variable", value: str = "value", as_type: str = "string") -> DataFrame:
    """Wide to ``(variable, value)`` rows, nulls kept; values are cast to one type first."""
    casted = df.select(*[F.col(f"`{k}`") for k in keys], *[F.col(f"`{c}`").cast(as_type).alias(c) for c in columns])
    return casted.unpivot(keys, columns, name, value)


def split_static(df: DataFrame, id_col: str, static: list[str]) -> tuple[DataFrame, DataFrame]:
    """The panel without participant attributes, and their distinct rows (never one per id)."""
    return df.drop(*static), df.select(id_col, *[c for c in static if c != id_col]).distinct()


def compare_sets(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(only in a, only in b, in both) of two key sets."""
    a, b = a.distinct(), b.distinct()
    return a.subtract(b), b.subtract(a), a.intersect(b)


def sort_rows(df: DataFrame, by: list[str], descending: list[bool] | None = None) -> DataFrame:
    """Multi-key sort with nulls last."""
    desc = descending or [False] * len(by)
    return df.orderBy(*[F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_last() for c, d in zip(by, desc)])


def take_rows(df: DataFrame, n: int, order_by: list[str] | None = None, seed: str | None = None, key: str | None = None) -> DataFrame:
    """The first ``n`` rows in an order, or ``n`` rows sampled by the MD5 of key + seed."""
    if seed is not None:
        return df.orderBy(F.md5(F.concat(F.col(key).cast("string"), F.lit(seed))), key).limit(n)
    return df.orderBy(*(order_by or [])).limit(n)


def column_presence_of_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Which column appears in which table, from the schemas alone.

    Only names are read (table metadata on the driver); the result is one row
    per column with the tables holding it, for planning a harmonisation.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, c) for name, t in tables.items() for c in t.columns]
    pairs = spark.createDataFrame(rows, "table string, column string")
    return pairs.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_tables"), F.array_sort(F.collect_list("table")).alias("tables")
    )


def merge_daily_survey(momentary: DataFrame, daily: DataFrame, beeps_per_day: DataFrame) -> DataFrame:
    """Put an end-of-day survey into a momentary panel, in place of its empty evening rows.

    ``momentary`` holds (dataset_id, participant, session, day, beep, values);
    a row without a session and without any value is a placeholder. ``daily``
    holds (dataset_id, participant, day, values), one row per day answered.
    ``beeps_per_day`` holds (dataset_id, beeps). A day's survey becomes its beep
    after the last scheduled one. All placeholders go, whether or not a survey
    came in; sessions that were really sent then stay. ``counter`` numbers the
    prompts over the days, surveys included, and is null where a study's number
    of beeps is unknown, as is the survey's beep.
    """
    empty = F.col("session").isNull() & (F.col("values").isNull() | F.forall(F.map_values("values"), lambda v: v.isNull()))
    sent = momentary.where(~empty).withColumn("survey", F.lit("momentary"))
    evening = daily.withColumns({"survey": F.lit("daily"), "session": F.lit(None).cast("string"), "beep": F.lit(None).cast("int")})
    slots = F.col("beeps") + 1
    beep = F.when(F.col("survey") == "daily", slots).otherwise(F.col("beep"))
    return (
        sent.unionByName(evening)
        .join(beeps_per_day, "dataset_id", "left")
        .withColumn("beep", beep.cast("int"))
        .withColumn("counter", ((F.col("day") - 1) * slots + F.col("beep")).cast("int"))
        .select("dataset_id", "participant", "day", "survey", "session", "beep", "counter", "values")
    )
