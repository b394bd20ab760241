"""Declared schemas of the stored tables and a loader that never infers types.

Every table is read as Parquet with its declared schema, so a drifting
file cannot silently change a column type, and Catalyst can prune columns
and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ANSWERS = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("participant", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("answered_at", T.TimestampNTZType()),
        T.StructField("finished", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STUDIES = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("first_author", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("n_participants", T.StringType()),
        T.StructField("n_time_points", T.StringType()),
        T.StructField("n_days", T.StringType()),
        T.StructField("n_beeps_per_day", T.StringType()),
        T.StructField("zenodo_doi", T.StringType()),
        T.StructField("paper_doi", T.StringType()),
        T.StructField("dataset_version", T.StringType()),
        T.StructField("done", T.StringType()),
        T.StructField("new_coding_scheme", T.StringType()),
        T.StructField("license", T.StringType()),
        T.StructField("example_analysis", T.StringType()),
        T.StructField("positive_affect", T.StringType()),
        T.StructField("negative_affect", T.StringType()),
        T.StructField("sampling_scheme", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

# The 13 text columns of a coding sheet, in sheet order.
CODING_COLUMNS = [
    "dataset_id",
    "name",
    "description",
    "variable_type",
    "coding",
    "answer_categories",
    "details",
    "labels",
    "transformation",
    "source",
    "assessment_type",
    "construct",
    "comments",
]

CODING_SHEET = T.StructType(
    [T.StructField("dataset_id", T.StringType()), T.StructField("pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CODING_COLUMNS[1:]]
)

METADATA_DOCS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("raw", T.StringType())]
)

EMBEDDING_CACHE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("text_hash", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("cached_at", T.TimestampType()),
    ]
)

ENROLMENTS = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("participant", T.StringType()),
        T.StructField("enrolled_at", T.TimestampNTZType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("consent", T.StringType()),
    ]
)

PARTICIPANT_ATTRIBUTES = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("participant", T.StringType()),
        T.StructField("wave", T.IntegerType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("trait", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "answers": ANSWERS,
    "studies": STUDIES,
    "coding_sheet": CODING_SHEET,
    "metadata_docs": METADATA_DOCS,
    "embedding_cache": EMBEDDING_CACHE,
    "enrolments": ENROLMENTS,
    "participant_attributes": PARTICIPANT_ATTRIBUTES,
    "export_lines": EXPORT_LINES,
}


def table_path(root: str, name: str) -> str:
    """Path of a named table in a store folder."""
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one store folder: ``Tables(spark, root).answers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load(self.spark, self.root, name)
        raise AttributeError(name)
