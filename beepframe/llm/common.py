"""Helpers shared by the corpus jobs: tables, shared folders and worker state."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.session import checkpointed

#: The worker state of jobs that remember many words: a worker holds those of one job at a time.
WORDS = "words"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def worker_state(name: str, make: Callable[[], object], version: object = None) -> object:
    """An object kept for the life of a Python worker, or until another version of it is asked for.

    Functions travel to the workers by value, so this package's module globals
    start afresh with every task; a registered module object does not.
    """
    store = sys.modules.setdefault("_beepframe_worker_state", types.ModuleType("_beepframe_worker_state"))
    kept = vars(store).get(name)
    if kept is None or kept[0] != version:
        kept = None
        vars(store).pop(name, None)  # the old version goes before the next is made
        kept = (version, make())
        setattr(store, name, kept)
    return kept[1]


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI; local files are memory-mapped when read."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(use_mmap=True), path
    return pafs.FileSystem.from_uri(path)


def write_file(path: str, attempt: int, write: Callable[[object], None]) -> None:
    """Write a file under a name of this attempt, then rename it.

    A task that is repeated after a lost executor replaces the file with equal
    content, and readers never see half a file.
    """
    fs, target = file_system(path)
    fs.create_dir(target.rpartition("/")[0], recursive=True)
    staged = f"{target}.attempt-{attempt}"
    with fs.open_output_stream(staged) as out:
        write(out)
    fs.move(staged, target)


def slices(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose summed length stays near ``most`` (one row at least)."""
    start = total = 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def binary_column(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that sort before the row.

    Rows are range-partitioned on ``order``, summed locally and stored once;
    the partitions' bases are prefix sums over one row per partition. ``order``
    should be unique, else tied rows get an arbitrary order that the stored
    result fixes.
    """
    spark = df.sparkSession

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for pdf in batches:
            ends = pdf[value].to_numpy().cumsum() + total
            yield pdf.assign(**{name: ends - pdf[value].to_numpy()})
            total = int(ends[-1]) if len(ends) else total

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    placed = (
        df.repartitionByRange(shuffle_partitions(spark), *order)
        .sortWithinPartitions(*order)
        .mapInPandas(local, f"{columns}, `{name}` bigint")
        .withColumn("_slice", F.spark_partition_id())
    )
    stored = checkpointed(placed, "running-total")
    sums = stored.groupBy("_slice").agg(F.sum(value).alias("n")).collect()
    bases, total = [], 0
    for row in sorted(sums):
        bases.append((row["_slice"], total))
        total += row["n"] or 0
    base = spark.createDataFrame(bases, "_slice int, _base bigint")
    return (
        stored.join(F.broadcast(base), "_slice")
        .withColumn(name, F.col(name) + F.col("_base"))
        .drop("_slice", "_base")
    )
