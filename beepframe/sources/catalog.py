"""Metadata documents: one JSON text per study, parsed with a declared schema.

Documents are stored as rows ``(file_name, raw)``. Parsing keeps the raw
text next to the parsed struct, because validation needs facts the struct
cannot hold: which keys are present, and which JSON type each value has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The variable record fields of a document, in coding-sheet order.
FEATURE_FIELDS = [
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

# Study-level text fields of a document, in the order they are written.
STUDY_FIELDS = [
    "first_author",
    "dataset_id",
    "year",
    "reference_a",
    "reference_b",
    "paper_doi",
    "zenodo_doi",
    "dataset_version",
    "link_to_data",
    "license",
    "link_to_codebook",
    "link_to_code",
    "n_participants",
    "n_time_points",
    "n_days",
    "n_beeps_per_day",
    "passive_data_available",
    "cross_sectional_available",
    "topics",
    "implicit_missingness",
    "raw_time_stamp",
    "sampling_scheme",
    "participants",
    "coding_file",
    "additional_comments",
    "coder_data",
    "coder_metadata",
]

CHANGELOG_ENTRY = T.StructType(
    [T.StructField(f, T.StringType()) for f in ("date", "description", "type", "dataset_version")]
)
FEATURE = T.StructType([T.StructField(f, T.StringType()) for f in FEATURE_FIELDS])

# Every value is read as text (numbers keep their digits), so a document
# with a numeric id or count still parses; types are checked separately.
DOCUMENT = T.StructType(
    [T.StructField(f, T.StringType()) for f in STUDY_FIELDS]
    + [
        T.StructField("changelog", T.ArrayType(CHANGELOG_ENTRY)),
        T.StructField("features", T.ArrayType(FEATURE)),
    ]
)


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``parses`` (valid JSON), ``doc`` (the parsed struct) and ``dataset_id``.

    ``dataset_id`` is the document's own id as text, else the first four
    characters of the file name. A ``{}`` changelog parses to null without
    losing the other fields.
    """
    parsed = docs.select(
        "file_name",
        "raw",
        F.try_parse_json("raw").isNotNull().alias("parses"),
        F.from_json("raw", DOCUMENT).alias("doc"),
    )
    return parsed.withColumn(
        "dataset_id",
        F.when(F.col("parses"), F.coalesce(F.col("doc.dataset_id"), F.substring("file_name", 1, 4))),
    )


def stored_documents(docs: DataFrame) -> DataFrame:
    """Parseable documents only."""
    return parse_documents(docs).filter("parses")


def construct_pairs(docs: DataFrame) -> DataFrame:
    """One row per variable record: file, 1-based position, study, name, construct.

    The construct is kept as written; an empty string becomes null. A
    document without a features array (such as a schema file) gives nothing.
    """
    d = stored_documents(docs).filter(F.col("doc.features").isNotNull())
    return d.select(
        "file_name", "dataset_id", F.posexplode("doc.features").alias("_p", "_f")
    ).select(
        "file_name",
        (F.col("_p") + 1).cast("int").alias("pos"),
        "dataset_id",
        F.col("_f.name").alias("variable_name"),
        F.nullif(F.col("_f.construct"), F.lit("")).alias("construct"),
    )


def study_document_key(file_name: str = "file_name"):
    """The study a stored document belongs to: the file name before its first '_'.

    Study ids hold no '_', so this is an equi-join key for "file name starts
    with the id followed by '_'".
    """
    c = F.col(file_name)
    return F.when(F.instr(c, "_") > 0, F.substring_index(c, "_", 1))
