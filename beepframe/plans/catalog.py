"""Catalog jobs: stored metadata documents, annotation and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.operators import catalog as C
from beepframe.operators.suggest import suggest
from beepframe.sources import catalog as docs_source
from beepframe.sources.tables import Tables

# Constructs searched for by default: phone and social-media use, and positive affect.
DEFAULT_SEARCH = "smartphone|social media|app use|positive affect"
# Date stamped on the corpus totals of the published run.
TOTALS_DATE = "2026-07-22"


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return docs_source.construct_pairs(Tables(spark, root).metadata_docs)


def construct_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every variable record of the stored catalog with its construct."""
    return _pairs(spark, root)


def construct_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every construct term."""
    return C.construct_vocabulary(_pairs(spark, root))


def annotation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names that experts labelled with more than one construct."""
    return C.annotation_conflicts(_pairs(spark, root), C.trusted_studies(Tables(spark, root).studies))


def propose_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Expert labels proposed for same-named variables elsewhere."""
    return C.propose_annotations(_pairs(spark, root), C.trusted_studies(Tables(spark, root).studies))


def annotation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct names already carry an expert label."""
    return C.annotation_coverage(_pairs(spark, root), C.trusted_studies(Tables(spark, root).studies))


def search_constructs(spark: SparkSession, root: str, pattern: str = DEFAULT_SEARCH) -> DataFrame:
    """Variables per study whose construct matches a pattern."""
    return C.search_constructs(_pairs(spark, root), pattern)


def annotate_constructs(
    spark: SparkSession, root: str, overwrite: bool = False, dry_run: bool = False, sheet_path: str | None = None
) -> DataFrame:
    """Propagate expert labels into coding sheets; per-study fill counts.

    With ``sheet_path`` and without ``dry_run``, the updated coding sheet is
    written there as Parquet partitioned by study.
    """
    t = Tables(spark, root)
    proposals = C.propose_annotations(docs_source.construct_pairs(t.metadata_docs), C.trusted_studies(t.studies))
    summary, updated = C.annotate_constructs(proposals, t.coding_sheet, overwrite=overwrite, dry_run=dry_run)
    if sheet_path and not dry_run:
        updated.write.mode("overwrite").partitionBy("dataset_id").parquet(sheet_path)
    return summary


def carry_version(spark: SparkSession, root: str) -> DataFrame:
    """Metadata version and stored changelog size per study."""
    t = Tables(spark, root)
    return C.carry_version(t.studies, t.metadata_docs).drop("changelog")


def build_catalog_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested metadata document per study."""
    t = Tables(spark, root)
    return C.build_documents(t.studies, t.coding_sheet, t.metadata_docs)


def write_catalog_documents(documents: DataFrame, path: str) -> None:
    """One JSON document set per study, nulls written explicitly, changelog always an array."""
    (
        documents.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("dataset_id")
        .json(path)
    )


def validate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Issues of stored documents of studies marked ready."""
    t = Tables(spark, root)
    ready = t.studies.filter(F.col("done") == "1").select("dataset_id")
    return C.validate_documents(t.metadata_docs, ready)


def audit_catalog_contract(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared document rules that basic validation skips."""
    return C.audit_document_rules(Tables(spark, root).metadata_docs)


def parse_affect_lists(spark: SparkSession, root: str) -> DataFrame:
    """The study sheet's affect lists as arrays, never evaluating the text."""
    s = Tables(spark, root).studies
    return s.select(
        "dataset_id",
        C.parse_name_list("positive_affect").alias("positive"),
        C.parse_name_list("negative_affect").alias("negative"),
    )


def check_affect_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Whether listed affect variables carry the matching construct."""
    t = Tables(spark, root)
    return C.check_affect_alignment(docs_source.construct_pairs(t.metadata_docs), t.studies)


def corpus_totals(spark: SparkSession, root: str, generated: str = TOTALS_DATE) -> DataFrame:
    """Studies, participants and valid prompts of the published corpus."""
    t = Tables(spark, root)
    return C.corpus_totals(t.answers, t.metadata_docs, generated)


def normalize_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Coding-sheet records forced into the 13 coding columns."""
    return C.normalize_annotations(Tables(spark, root).coding_sheet)


def normalize_annotation_json(spark: SparkSession, path: str) -> DataFrame:
    """Annotation records from JSON files, forced into the 13 coding columns."""
    return C.normalize_annotations(spark.read.option("multiLine", "true").json(path))


def suggest_constructs(spark: SparkSession, root: str) -> DataFrame:
    """A suggested construct for every unannotated rating item."""
    return suggest(Tables(spark, root).coding_sheet)
