"""Jobs that store their results for others to read, then return them.

Each takes the folder to write to. Without one it writes to a fresh folder in
the session's job-state folder, so two runs never write to the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beepframe.operators import similarity as S
from beepframe.plans import catalog, descriptives, ingest, participants, quality, sessions, similarity
from beepframe.session import checkpointed, work_dir
from beepframe.sources.tables import Tables


def store_answers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store known studies' answers in ``clean`` and all others in ``quarantine``; the clean rows as stored."""
    path = path or work_dir(spark, "answers")
    t = Tables(spark, root)
    ingest.ingest(t.answers, t.studies, f"{path}/clean", f"{path}/quarantine")
    return ingest.read_answer_table(spark, f"{path}/clean")


def store_panel(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the harmonised panel of every study without a structural error; the panel of all studies."""
    t = Tables(spark, root)
    panel = checkpointed(sessions.harmonised_panel(t.answers), "harmonised")
    quality.write_panel(panel, quality.panel_findings(t.answers, t.coding_sheet, t.studies), path or work_dir(spark, "panel"))
    return panel


def store_item_reports(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store one nested report per item, in a folder per study; the flat report."""
    run = descriptives.descriptives(spark, root)
    descriptives.write_item_reports(run.documents(), path or work_dir(spark, "item-reports"))
    return run.report()


def store_requested_reports(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the reports of a few requested studies, leaving the others' folders as they are."""
    return descriptives.rerun_descriptives_for_datasets(spark, root, report_path=path or work_dir(spark, "item-reports"))


def store_annotations(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the coding sheet with expert labels filled in; per-study fill counts."""
    return catalog.annotate_constructs(spark, root, sheet_path=path or work_dir(spark, "coding-sheet"))


def store_similar_items(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store one neighbour list per item and the run's manifest; the ranked pairs."""
    t = Tables(spark, root)
    items = S.item_vectors(S.item_texts(t.metadata_docs), t.embedding_cache)
    edges = checkpointed(S.exact_neighbours(items), "neighbours")
    manifest = S.manifest(items, similarity.MODEL, S.K_NEIGHBOURS)
    similarity.write_neighbour_report(S.neighbour_lists(items, edges), manifest, path or work_dir(spark, "similar-items"))
    return edges


def store_refreshed_cache(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the next version of the embedding cache; the plan it follows."""
    t = Tables(spark, root)
    items = S.item_texts(t.metadata_docs)
    similarity.write_cache_version(similarity.refreshed_cache(items, t.embedding_cache), path or work_dir(spark, "embedding-cache"))
    return S.refresh_plan(items, t.embedding_cache)


def store_static_table(spark: SparkSession, root: str, panel_path: str | None = None) -> DataFrame:
    """Store the static participant table next to a panel; its rows."""
    static = participants.build_static_table(spark, root)
    participants.write_static_table(static, panel_path or work_dir(spark, "panel"))
    return static
