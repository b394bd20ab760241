"""Item texts, the embedding cache and nearest neighbours across studies.

Exact neighbours need every item scored against every other item, which is
quadratic. The work is cut into blocks: items are hashed into ``B`` blocks,
every (query block, candidate block) pair becomes one task that scores the
two blocks with a NumPy matrix product, and each task returns only its
best ``k`` candidates per query item. A final window over at most ``k * B``
rows per item merges the partial lists. No task ever holds more than two
blocks, and no pair of items is ever emitted as a row.

The approximate search replaces the all-blocks pairing with an inverted
file: items are grouped by their nearest k-means centroid, and each item is
only scored against the items of the few centroids nearest to it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beepframe.functions.columns import round4, strip_all
from beepframe.sources.catalog import stored_documents

ITEM = ["dataset_id", "variable_name"]
KEY_PREFIX = "encoder-v1::"
K_NEIGHBOURS = 10
BLOCK_ROWS = 2048

NEIGHBOUR_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("variable_name", T.StringType()),
        T.StructField("neighbor_dataset_id", T.StringType()),
        T.StructField("neighbor_variable_name", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def text_hash(c: str | Column) -> Column:
    """First 16 lower-case hex digits of the SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(F.col(c) if isinstance(c, str) else c, 256), 1, 16)


def item_texts(docs: DataFrame, prefix: str = KEY_PREFIX) -> DataFrame:
    """Embedding text and cache key of every rating item of the stored catalog.

    The text joins the description and details, each stripped of all white
    space at both ends, with '. '; an empty text is skipped. For a repeated
    key only the first record (by file name, then position) counts.
    """
    d = stored_documents(docs).filter(F.col("doc.features").isNotNull())
    feats = d.select("file_name", "dataset_id", F.posexplode("doc.features").alias("pos", "f")).filter(
        F.col("f.variable_type") == "rating_scale"
    )
    desc = F.nullif(strip_all("f.description"), F.lit(""))
    det = F.nullif(strip_all("f.details"), F.lit(""))
    rows = feats.select(
        "file_name",
        "pos",
        "dataset_id",
        F.col("f.name").alias("variable_name"),
        F.col("f.description").alias("description"),
        F.concat_ws(". ", desc, det).alias("text"),
    ).filter((F.col("text") != "") & F.col("variable_name").isNotNull())
    keyed = rows.withColumn("key", F.concat(F.lit(prefix), F.col("dataset_id"), F.lit("_"), F.col("variable_name")))
    first = keyed.groupBy("key").agg(
        F.min_by(F.struct("dataset_id", "variable_name", "description", "text"), F.struct("file_name", "pos")).alias("_i")
    )
    return first.select("key", "_i.dataset_id", "_i.variable_name", "_i.description", "_i.text").withColumn(
        "text_hash", text_hash("text")
    )


def item_vectors(items: DataFrame, cache: DataFrame) -> DataFrame:
    """Items whose cached vector was computed from their current text."""
    return items.join(cache.select("key", "text_hash", "embedding"), ["key", "text_hash"])


def refresh_plan(items: DataFrame, cache: DataFrame) -> DataFrame:
    """keep / embed / drop per key, so a rerun embeds only new or edited texts."""
    cur = items.select("key", F.col("text_hash").alias("_cur"))
    old = cache.select("key", F.col("text_hash").alias("_old"))
    j = cur.join(old, "key", "full")
    action = (
        F.when(F.col("_cur").isNull(), "drop")
        .when(F.col("_old").isNotNull() & (F.col("_old") == F.col("_cur")), "keep")
        .otherwise("embed")
    )
    return j.select("key", action.alias("action"), F.coalesce("_cur", "_old").alias("text_hash"))


# ---------------------------------------------------------------- encoders


class HashingEncoder:
    """A deterministic stand-in sentence encoder: hashed character trigrams.

    It needs no model files, so pipelines and tests can run anywhere; a
    real sentence encoder with the same ``encode`` method replaces it.
    """

    def __init__(self, dim: int = 32):
        self.dim = dim

    def encode(self, texts: list[str]) -> np.ndarray:
        import hashlib

        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for i, t in enumerate(texts):
            s = f"  {t.lower()}  "
            for j in range(len(s) - 2):
                h = int.from_bytes(hashlib.blake2b(s[j : j + 3].encode(), digest_size=8).digest(), "little")
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        norms[norms == 0] = 1.0
        return out / norms


def embed_texts(
    items: DataFrame, encoder_factory: Callable[[], object] = HashingEncoder, batch: int = 64
) -> DataFrame:
    """Unit-length vectors for ``text``, computed in batches of ``batch`` texts.

    The encoder is built once per task by ``encoder_factory`` (so a model is
    loaded once, not per row), and Arrow hands texts over in batches.
    """

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder_factory()
        for texts in batches:
            vals = texts.fillna("").tolist()
            parts = [np.asarray(enc.encode(vals[i : i + batch]), dtype=np.float64) for i in range(0, len(vals), batch)]
            m = np.vstack(parts) if parts else np.zeros((0, 1))
            n = np.linalg.norm(m, axis=1, keepdims=True)
            n[n == 0] = 1.0
            m = (m / n).astype(np.float32)
            yield pd.Series(list(m))

    return items.withColumn("embedding", encode("text"))


# ---------------------------------------------------------------- scoring


def _score_groups(k: int):
    """Grouped scorer: queries (role 'q') against candidates (role 'c') of one group."""

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["role"] == "q"]
        c = pdf[pdf["role"] == "c"].sort_values(["dataset_id", "variable_name"], kind="stable")
        if q.empty or c.empty:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in NEIGHBOUR_SCHEMA})
        qv = np.vstack(q["embedding"].map(lambda v: np.asarray(v, dtype=np.float64)).to_numpy())
        cv = np.vstack(c["embedding"].map(lambda v: np.asarray(v, dtype=np.float64)).to_numpy())
        s = qv @ cv.T
        same = q["dataset_id"].to_numpy()[:, None] == c["dataset_id"].to_numpy()[None, :]
        s[same | (s <= -1.0)] = -np.inf
        take = min(k, s.shape[1])
        order = np.argsort(-s, axis=1, kind="stable")[:, :take]
        rows_q = np.repeat(np.arange(len(q)), take)
        cols_c = order.ravel()
        vals = s[rows_q, cols_c]
        keep = np.isfinite(vals)
        qd, qn = q["dataset_id"].to_numpy(), q["variable_name"].to_numpy()
        cd, cn = c["dataset_id"].to_numpy(), c["variable_name"].to_numpy()
        return pd.DataFrame(
            {
                "dataset_id": qd[rows_q[keep]],
                "variable_name": qn[rows_q[keep]],
                "neighbor_dataset_id": cd[cols_c[keep]],
                "neighbor_variable_name": cn[cols_c[keep]],
                "score": vals[keep],
            }
        )

    return score


def _blocked_scores(queries: DataFrame, candidates: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    cols = [*group_cols, "dataset_id", "variable_name", "embedding"]
    rows = queries.select(*cols, F.lit("q").alias("role")).unionByName(
        candidates.select(*cols, F.lit("c").alias("role"))
    )
    return rows.groupBy(*group_cols).applyInPandas(_score_groups(k), NEIGHBOUR_SCHEMA)


def _merge_top(partial: DataFrame, k: int) -> DataFrame:
    """Best k per item over the partial lists; ties by neighbour study, then name."""
    w = Window.partitionBy(*ITEM).orderBy(F.desc("score"), "neighbor_dataset_id", "neighbor_variable_name")
    return (
        partial.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            *ITEM,
            F.col("rank").cast("int"),
            "neighbor_dataset_id",
            "neighbor_variable_name",
            round4("score").alias("similarity"),
        )
    )


def exact_neighbours(vectors: DataFrame, k: int = K_NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact top-k other-study neighbours by dot product, in blocked tasks.

    Each item is copied once per block (``explode``), as a query of its own
    block against every candidate block and as a candidate of every query
    block; a task holds at most two blocks of ``block_rows`` items.
    """
    n = vectors.count()
    blocks = max(1, math.ceil(n / block_rows))
    v = vectors.select(*ITEM, "embedding").withColumn(
        "_b", F.pmod(F.xxhash64("dataset_id", "variable_name"), F.lit(blocks)).cast("int")
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = v.select(*ITEM, "embedding", F.col("_b").alias("_qb"), every.alias("_cb"))
    candidates = v.select(*ITEM, "embedding", every.alias("_qb"), F.col("_b").alias("_cb"))
    return _merge_top(_blocked_scores(queries, candidates, ["_qb", "_cb"], k), k)


def approximate_neighbours(
    vectors: DataFrame,
    k: int = K_NEIGHBOURS,
    probes: int | None = None,
    clusters: int | None = None,
    chunk_rows: int = BLOCK_ROWS,
    homes: int = 2,
    seed: int = 7,
) -> DataFrame:
    """Top-k neighbours scored only against the items of the nearest clusters.

    An inverted file: spherical k-means (cosine distance) groups the items;
    each item is a candidate in its ``homes`` nearest clusters and a query of
    its ``probes`` nearest clusters, and a pair found twice counts once.
    Clusters larger than ``chunk_rows`` are cut into chunks, so an unbalanced
    clustering never puts one huge group into a task. Work falls from n^2 to
    about n^2 * probes * homes / clusters.
    """
    n = vectors.count()
    if not n:  # nothing to group
        return exact_neighbours(vectors, k)
    c = clusters or max(1, int(math.sqrt(n)))
    p = min(c, probes or max(6, math.ceil(0.05 * c)))
    h = min(c, homes)
    v = vectors.select(*ITEM, "embedding").withColumn("features", array_to_vector("embedding"))
    model = KMeans(k=c, seed=seed, distanceMeasure="cosine", maxIter=20, featuresCol="features").fit(v)
    centers = np.vstack(model.clusterCenters())
    centers = centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast(centers)
    depth = max(p, h)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest(emb: pd.Series) -> pd.Series:
        cs = bc.value
        m = np.vstack(emb.map(lambda x: np.asarray(x, dtype=np.float64)).to_numpy()) if len(emb) else np.zeros((0, cs.shape[1]))
        order = np.argsort(-(m @ cs.T), axis=1, kind="stable")[:, :depth]
        return pd.Series([row.astype(np.int32).tolist() for row in order])

    probed = v.drop("features").withColumn("_near", nearest("embedding"))
    home = probed.select(*ITEM, "embedding", F.explode(F.slice("_near", 1, h)).alias("_cl"))
    sizes = home.groupBy("_cl").agg(F.count(F.lit(1)).alias("_size"))
    chunks = sizes.select("_cl", F.greatest(F.lit(1), F.ceil(F.col("_size") / chunk_rows)).cast("int").alias("_chunks"))
    candidates = home.join(F.broadcast(chunks), "_cl").withColumn(
        "_chunk", F.pmod(F.xxhash64("dataset_id", "variable_name"), F.col("_chunks")).cast("int")
    )
    queries = (
        probed.select(*ITEM, "embedding", F.explode(F.slice("_near", 1, p)).alias("_cl"))
        .join(F.broadcast(chunks), "_cl")
        .select(*ITEM, "embedding", "_cl", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"))
    )
    partial = _blocked_scores(queries, candidates, ["_cl", "_chunk"], k).dropDuplicates(
        [*ITEM, "neighbor_dataset_id", "neighbor_variable_name"]
    )
    return _merge_top(partial, k)


def neighbour_lists(items: DataFrame, edges: DataFrame) -> DataFrame:
    """One ordered neighbour list per item with the neighbours' descriptions, empty when it has none."""
    described = items.select(
        F.col("dataset_id").alias("neighbor_dataset_id"),
        F.col("variable_name").alias("neighbor_variable_name"),
        F.col("description").alias("neighbor_description"),
    )
    fields = ["neighbor_dataset_id", "neighbor_variable_name", "neighbor_description", "similarity"]
    nested = (
        edges.join(described, ["neighbor_dataset_id", "neighbor_variable_name"])
        .groupBy(*ITEM)
        .agg(F.sort_array(F.collect_list(F.struct("rank", *fields))).alias("_n"))
    )
    return items.select(*ITEM, "description").join(nested, ITEM, "left").select(
        *ITEM,
        "description",
        F.coalesce(
            F.transform("_n", lambda e: e.dropFields("rank")),
            F.array().cast("array<struct<neighbor_dataset_id:string,neighbor_variable_name:string,neighbor_description:string,similarity:double>>"),
        ).alias("neighbors"),
    )


def manifest(items: DataFrame, model: str, k: int) -> DataFrame:
    """Model name, k, item count and study count of one neighbour run."""
    return items.agg(
        F.count(F.lit(1)).alias("n_items"), F.count_distinct("dataset_id").alias("n_datasets")
    ).select(F.lit(model).alias("model"), F.lit(k).alias("k"), "n_items", "n_datasets")
