"""Readers and writers of study files on any file system Spark can reach."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beepframe.functions.columns import answer_value
from beepframe.operators.ranking import rank_within
from beepframe.operators.skew import salted_join
from beepframe.sources import exports

# Default missing tokens of delimited exports.
DELIMITED_NA = ["", "NA", "NaN"]


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a path, those with the same first line together, in the order of their names."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"),
        F.col("value").alias("line"),
    )
    first = lines.groupBy("file").agg(F.min_by("line", "at").alias("header"))
    groups = first.groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files")).collect()
    return sorted([unquote(f) for f in g["files"]] for g in groups)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    na: list[str] = DELIMITED_NA,
    trim: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """CSV, semicolon or tab files read as text, several missing tokens nulled, then typed.

    Spark's CSV reader takes the header of one file for all, so files are read
    by header and their rows stacked by column name; a column that a file lacks is
    null in its rows. The reader accepts only one null token, so every cell is
    read as text, compared with all tokens, and cast with ``try_cast`` so a bad
    cell becomes null instead of failing the job.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false")
    parts = [reader.csv(files) for files in files_by_header(spark, path)]
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else reader.csv(path)
    cols = []
    types = {f.name: f.dataType for f in schema.fields} if schema else {}
    for c in raw.columns:
        v = F.trim(F.col(f"`{c}`")) if trim else F.col(f"`{c}`")
        v = F.when(~v.isin(na), v)
        if c in types:
            v = v.try_cast(types[c])
        cols.append(v.alias(c))
    return raw.select(*cols)


def numbered_lines(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """``(file_name, line_no, line)`` for every file, without reading a file whole.

    Lines are read in splits; their order inside a file is the split start
    and the position within the split, and exact line numbers come from a
    distributed rank per file, so one very large file is still spread over
    many tasks.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
    )
    ranked = rank_within(lines, ["file_name"], ["_start", "_pos"], name="line_no")
    return ranked.select("file_name", F.col("line_no").cast("int"), "line")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Every metadata document of a folder as ``(file_name, raw)``; schema files included."""
    docs = spark.read.option("pathGlobFilter", "*.json").text(path, wholetext=True)
    return docs.select(
        F.regexp_extract(F.url_decode(F.col("_metadata.file_name")), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("raw"),
    )


def read_corpus(spark: SparkSession, path: str, dataset_ids: DataFrame | None = None) -> DataFrame:
    """Long corpus ``(dataset_id, author, id, row_id, item, raw, value)`` from panel files.

    Panels are tab-separated files named ``<dataset_id>_<author>_ts.tsv``.
    Each file's header is matched to its own lines, so files with different
    columns are never aligned by position; ``dataset_ids`` keeps only the
    requested studies.
    """
    lines = numbered_lines(spark, path, "*_ts.tsv").withColumn(
        "_base", F.regexp_extract(F.url_decode("file_name"), r"([^/]+)_ts\.tsv$", 1)
    )
    lines = lines.withColumn("dataset_id", F.substring_index("_base", "_", 1)).withColumn(
        "author", F.substring("_base", F.length(F.substring_index("_base", "_", 1)) + 2, F.length("_base"))
    )
    if dataset_ids is not None:
        lines = lines.join(F.broadcast(dataset_ids.select("dataset_id").distinct()), "dataset_id", "left_semi")
    header = lines.filter(F.col("line_no") == 1).select("file_name", F.split("line", "\t").alias("_names"))
    data = lines.filter(F.col("line_no") > 1).select("dataset_id", "author", "file_name", "line_no", F.split("line", "\t").alias("_cells"))
    rows = salted_join(data, header, ["file_name"], salt_from=["line_no"])
    idx = F.array_position("_names", "id")
    cells = rows.select(
        "dataset_id",
        "author",
        F.when(idx > 0, F.try_element_at("_cells", idx.cast("int"))).alias("id"),
        F.col("line_no").cast("bigint").alias("row_id"),
        F.explode(F.arrays_zip(F.col("_names").alias("n"), F.col("_cells").alias("c"))).alias("_z"),
    ).filter(F.col("_z.n").isNotNull() & (F.col("_z.n") != "id"))
    return cells.select(
        "dataset_id", "author", "id", "row_id", F.col("_z.n").alias("item"), F.col("_z.c").alias("raw"), answer_value(F.col("_z.c")).alias("value")
    )


def unknown_datasets(requested: DataFrame, corpus_ids: DataFrame) -> DataFrame:
    """Requested study ids that no panel file provides."""
    return requested.select("dataset_id").distinct().join(corpus_ids.select("dataset_id").distinct(), "dataset_id", "left_anti")


def read_participant_files(
    spark: SparkSession, path: str, header_fixes: dict[str, str] | None = None, exclude: str | None = None
) -> DataFrame:
    """One-file-per-participant exports under ``<study>/persons/`` stacked by header name."""
    return exports.participant_files(exports.text_lines(spark, path, "*.csv"), header_fixes, exclude)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a panel or static table as Parquet, or as TSV with ``NA`` for missing."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    if fmt == "tsv":
        w.option("sep", "\t").option("header", "true").option("nullValue", "NA").csv(path)
    else:
        w.parquet(path)
