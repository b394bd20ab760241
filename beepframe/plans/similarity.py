"""Similar-item jobs over the stored catalog and the embedding cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.operators import similarity as S
from beepframe.sources.tables import Tables

MODEL = "encoder-v1"


def item_texts(spark: SparkSession, root: str) -> DataFrame:
    """Embedding text, cache key and text hash of every rating item."""
    return S.item_texts(Tables(spark, root).metadata_docs)


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.item_vectors(S.item_texts(t.metadata_docs), t.embedding_cache)


def find_similar_items(spark: SparkSession, root: str) -> DataFrame:
    """Ten most similar items from other studies for every rating item (exact)."""
    return S.exact_neighbours(_vectors(spark, root))


def approx_similar_items(spark: SparkSession, root: str) -> DataFrame:
    """Near neighbours from other studies, scoring only nearby clusters."""
    return S.approximate_neighbours(_vectors(spark, root))


def plan_embedding_refresh(spark: SparkSession, root: str) -> DataFrame:
    """keep, embed or drop for every current or cached key."""
    t = Tables(spark, root)
    return S.refresh_plan(S.item_texts(t.metadata_docs), t.embedding_cache)


def refreshed_cache(items: DataFrame, cache: DataFrame, encoder_factory=S.HashingEncoder) -> DataFrame:
    """The next cache version: kept vectors plus vectors of new or edited texts.

    Stale keys are dropped and only texts planned as 'embed' reach the
    encoder.
    """
    plan = S.refresh_plan(items, cache)
    keep = cache.join(plan.filter(F.col("action") == "keep").select("key", "text_hash"), ["key", "text_hash"])
    todo = items.join(plan.filter(F.col("action") == "embed").select("key"), "key")
    fresh = S.embed_texts(todo, encoder_factory).select(
        "key", "text_hash", "embedding", F.current_timestamp().alias("cached_at")
    )
    return keep.select("key", "text_hash", "embedding", "cached_at").unionByName(fresh)


def refresh_embedding_cache(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed cache of the stored catalog, embedding only what changed."""
    t = Tables(spark, root)
    return refreshed_cache(S.item_texts(t.metadata_docs), t.embedding_cache)


def write_cache_version(cache: DataFrame, path: str) -> None:
    """Store a cache version as its own Parquet folder; older versions stay readable."""
    cache.write.mode("errorifexists").parquet(path)


def embed_item_texts(spark: SparkSession, root: str) -> DataFrame:
    """A unit-length vector for every catalog item text, in batches of 64."""
    items = S.item_texts(Tables(spark, root).metadata_docs)
    return S.embed_texts(items).select("key", "dataset_id", "variable_name", "text_hash", "embedding")


def neighbour_report(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Nested neighbour lists per item and the run manifest."""
    items = S.item_vectors(S.item_texts(Tables(spark, root).metadata_docs), Tables(spark, root).embedding_cache)
    edges = S.exact_neighbours(items)
    return S.neighbour_lists(items, edges), S.manifest(items, MODEL, S.K_NEIGHBOURS)


def write_neighbour_report(lists: DataFrame, manifest: DataFrame, path: str) -> None:
    """Neighbour lists partitioned by study, and the manifest beside them."""
    lists.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy("dataset_id").json(f"{path}/neighbors")
    manifest.coalesce(1).write.mode("overwrite").json(f"{path}/manifest")


def similar_item_lists(spark: SparkSession, root: str) -> DataFrame:
    """One ordered list of the ten most similar other-study items per rating item, empty when none."""
    return neighbour_report(spark, root)[0]
