"""Static participant attributes and their combination with sessions.

Attributes come in survey waves and are not unique per participant; the
static table keeps every distinct cleaned version instead of choosing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beepframe.functions.columns import norm
from beepframe.operators.ranking import rank_within
from beepframe.operators.skew import salted_join

PARTICIPANT = ["dataset_id", "participant"]
ATTRIBUTE_COLUMNS = ["age", "gender", "trait"]


def static_table(attributes: DataFrame) -> DataFrame:
    """Distinct cleaned attribute rows per participant; conflicting versions stay."""
    age = F.trim("age")
    gender = F.trim("gender")
    return attributes.select(
        "dataset_id",
        norm("participant").alias("participant"),
        F.when(age.rlike(r"^[0-9]+$"), age.try_cast("int")).alias("age"),
        F.when((gender == "") | (gender == "NA"), F.lit(None)).otherwise(gender).alias("gender"),
        "trait",
    ).distinct()


def detect_static_columns(attributes: DataFrame, columns: list[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Whether each column holds one value (null counting as a value) within every participant."""
    a = attributes.withColumn("participant", norm("participant"))
    per = a.groupBy(*PARTICIPANT).agg(
        *[
            ((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))) <= 1).alias(c)
            for c in columns
        ]
    )
    flags = per.groupBy("dataset_id").agg(*[F.bool_and(c).alias(c) for c in columns])
    return flags.select(
        "dataset_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("is_static")) for c in columns])).alias("_c"),
    ).select("dataset_id", "_c.column", "_c.is_static")


def attach_static(sessions: DataFrame, static: DataFrame) -> DataFrame:
    """Every session with each of its participant's static versions (none: nulls).

    The join is salted by session, so a participant with a huge number of
    sessions is spread over many tasks.
    """
    return salted_join(sessions.select(*PARTICIPANT, "session", "sent_at"), static, PARTICIPANT, "left", salt_from=["session"])


def merge_sources(sources: list[DataFrame]) -> DataFrame:
    """Chained full outer joins on (dataset_id, participant), in the given order.

    Participants known to any source appear; a participant with b rows in
    one source and c in another gives max(1, b) * max(1, c) rows.
    """
    out = sources[0]
    for s in sources[1:]:
        out = out.join(s, PARTICIPANT, "full")
    return out


def attach_by_position(
    values: DataFrame, value_order: list, ids: DataFrame, id_order: list, group: list[str]
) -> DataFrame:
    """Pair the i-th value with the i-th id within each group.

    Both sides are numbered with a distributed rank, so a large group is
    never sorted in a single task; unmatched positions keep nulls.
    """
    v = rank_within(values, group, value_order, name="position")
    i = rank_within(ids, group, id_order, name="position")
    return i.join(v, [*group, "position"], "full")
