"""Release of finished studies: panel and metadata document are built, checked and published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.operators import catalog as C
from beepframe.plans.quality import panel_findings
from beepframe.plans.sessions import harmonised_panel
from beepframe.session import checkpointed, work_dir
from beepframe.sources.tables import Tables
from beepframe.sources.versions import StudyTable

#: What is stored for each study's metadata document: the form in which a later run reads stored documents.
DOCUMENTS = "dataset_id string, file_name string, raw string"


def panel_sizes(panel: DataFrame) -> DataFrame:
    """Rows, participants and prompts of each study of a panel; no study is counted in one task."""
    n = F.count(F.lit(1))
    prompts = panel.groupBy("dataset_id", "participant", "session").agg(n.alias("n_rows"))
    people = prompts.groupBy("dataset_id", "participant").agg(F.sum("n_rows").alias("n_rows"), n.alias("n_prompts"))
    return people.groupBy("dataset_id").agg(F.sum("n_rows").alias("n_rows"), n.alias("n_participants"), F.sum("n_prompts").alias("n_prompts"))


def release(answers: DataFrame, studies: DataFrame, coding_sheet: DataFrame, stored_documents: DataFrame, path: str) -> DataFrame:
    """Release every study whose ``done`` is '1'; one row per such study with the outcome.

    ``status`` is 'blocked' for a study whose coding sheet fails the structure check, 'no_data'
    for one without panel rows, else 'released'. The panels and documents of
    released studies are published as the next version of the study tables ``panel``
    and ``documents`` under ``path``; other studies keep what an earlier release
    stored. ``n_warnings`` counts findings in the answers, ``n_issues`` those in the new
    document. Neither holds a study back.
    """
    spark = answers.sparkSession
    ready = studies.where(F.col("done") == "1")
    panel = checkpointed(harmonised_panel(answers).join(ready.select("dataset_id"), "dataset_id", "left_semi"), "release-panel")
    severity = F.col("severity")
    findings = panel_findings(answers, coding_sheet, studies).groupBy("dataset_id").agg(
        F.count_if(severity == "warning").alias("n_warnings"), F.count_if(severity == "error").alias("n_errors")
    )

    built = C.build_documents(ready, coding_sheet, stored_documents)
    whole = F.to_json(F.struct(*[c for c in built.columns if c != "file_name"]), {"ignoreNullFields": "false"})
    documents = checkpointed(built.select("dataset_id", "dataset_version", "file_name", whole.alias("raw")), "release-documents")
    by_study = documents.select(F.concat("dataset_id", F.lit("_metadata.json")).alias("file_name"), "raw")
    issues = C.validate_documents(by_study, ready, F.regexp_extract("file_name", r"(?s)^(.*)_metadata\.json$", 1))

    counts = ["n_rows", "n_participants", "n_prompts", "n_warnings", "n_issues"]
    outcome = (
        documents.select("dataset_id", "dataset_version")
        .join(panel_sizes(panel), "dataset_id", "left")
        .join(findings, "dataset_id", "left")
        .join(issues.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_issues")), "dataset_id", "left")
        .na.fill(0, [*counts, "n_errors"])
        .withColumn("status", F.when(F.col("n_errors") > 0, "blocked").when(F.col("n_rows") == 0, "no_data").otherwise("released"))
    )
    outcome = checkpointed(outcome.select("dataset_id", "status", *counts, "dataset_version"), "release-outcome")
    released = outcome.where("status = 'released'").select("dataset_id")
    for name, rows, schema in (("panel", panel, panel.schema), ("documents", documents, DOCUMENTS)):
        StudyTable(spark, f"{path}/{name}", schema).publish(replaced=rows.join(released, "dataset_id", "left_semi"))
    return outcome


def release_studies(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Release all finished studies of the store; the outcome of each."""
    t = Tables(spark, root)
    return release(t.answers, t.studies, t.coding_sheet, t.metadata_docs, path or work_dir(spark, "release"))
