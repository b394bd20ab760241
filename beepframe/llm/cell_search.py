"""Exact search for the largest integer inner products, with a vector-approximation file.

Each component is stored as one of a few cells of a grid over its block. A scan of the cells
bounds every score from above. Exact vectors are then read in the order of these bounds, best
first, until the next bound is below the kth score found, so nothing is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.blocks import Best, in_blocks, ranked, scan, whole_numbers
from beepframe.llm.common import read_table

#: Cells of a component, and queries whose bounds a task holds at once.
CELLS, QUERY_SLICE = 16, 256


def approximate(x: np.ndarray) -> dict:
    """The cell of every component: ``low + width * cell`` is the cell's smallest number."""
    low = x.min(0)
    width = (x.max(0) - low) // CELLS + 1
    return {"cells": ((x - low) // width).astype(np.uint8), "low": low, "width": width}


def upper_bounds(queries: np.ndarray, block: dict) -> np.ndarray:
    """For each query and each vector, a number that their inner product doesn't exceed."""
    half = (block["width"] - 1) / 2
    middle = block["low"] + block["width"] * block["cells"].astype(float) + half
    q = queries.astype(float)
    rounding = 4 * q.shape[1] * np.finfo(float).eps * np.linalg.norm(q, axis=1) * (np.linalg.norm(middle, axis=1).max() + np.linalg.norm(half))
    return q @ middle.T + (np.abs(q) @ half + rounding)[:, None]


class CellSearch:
    """The ``k`` best of all blocks seen, for each query of a block."""

    def __init__(self, queries: dict, k: int):
        self.ids, self.codes, self.best = queries["ids"], queries["codes"].astype(np.int64), Best(len(queries["ids"]), k)
        self.read = 0

    def see(self, block: dict) -> None:
        for at in range(0, len(self.ids), QUERY_SLICE):
            bounds = upper_bounds(self.codes[at : at + QUERY_SLICE], block)
            for i, bound in enumerate(bounds, at):
                self._read_in_order(i, bound, block)

    def _read_in_order(self, i: int, bound: np.ndarray, block: dict) -> None:
        rows = np.flatnonzero((bound >= self.best.least(i)) & (block["ids"] != self.ids[i]))
        rows = rows[np.argsort(-bound[rows])]
        at, size = 0, 2 * self.best.scores.shape[1]
        while at < len(rows) and bound[rows[at]] >= self.best.least(i):
            part = rows[at : at + size]
            self.best.add(i, block["codes"][part].astype(np.int64) @ self.codes[i], block["ids"][part])
            self.read += len(part)
            at, size = at + size, 2 * size

    def found(self) -> tuple:
        queries, ids, scores = self.best.taken()
        return self.ids[queries], ids, scores


def highest_scores(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both hold (vec_id, embedding); each component x counts as floor(``scale`` * x).
    Returns query_id, rank (from 1), vec_id and the integer score; ties go to the
    smaller vec_id. A query is never its own result. Null or empty vectors, those
    with null, infinite or undefined components, those of another length than the
    query's and rows without an id take no part; zero vectors do. A query id that
    occurs twice is asked once, with the smaller of its vectors; a stored row that
    occurs twice is ranked twice. Other columns are ignored.
    """
    once = whole_numbers(queries, scale).groupBy("vec_id").agg(F.min("codes").alias("codes"))
    stored = in_blocks(whole_numbers(vectors, scale), approximate, "cells low width")
    found = scan(in_blocks(once), stored, lambda block: CellSearch(block, k), "query_id long, vec_id long, score long")
    return ranked(found, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def highest_scoring_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest-scoring embeddings for every row whose vec_id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return highest_scores(vectors, vectors.where(F.col("vec_id") % 20 == 0))
