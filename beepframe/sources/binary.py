"""Tables stored inside zip archives and in binary table formats.

Both readers scan files with the ``binaryFile`` source, so archives and
files are spread over tasks; each task opens its own files with the Python
standard library or Arrow and returns rows. A file is the unit of work,
which bounds the memory of a task by the largest single file.
"""

from __future__ import annotations

import fnmatch
import io
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARCHIVE_LINES = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_archives(spark: SparkSession, path: str, member_glob: str = "*", encoding: str = "utf-8") -> DataFrame:
    """Numbered text lines of every archive member whose name matches ``member_glob``.

    The result has the shape of a line table, so the export readers apply
    to archived exports unchanged (use ``member`` as the file name).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, blob in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(blob)) as z:
                    for member in sorted(z.namelist()):
                        if member.endswith("/") or not fnmatch.fnmatch(member, member_glob):
                            continue
                        text = z.read(member).decode(encoding, errors="replace")
                        lines = text.split("\n")
                        if text.endswith("\n"):
                            lines = lines[:-1]
                        for i, line in enumerate((x[:-1] if x.endswith("\r") else x for x in lines), start=1):
                            out.append((name, member, i, line))
            yield pd.DataFrame(out, columns=ARCHIVE_LINES.fieldNames())

    return files.select("path", "content").mapInPandas(unpack, ARCHIVE_LINES)


def _feather(blob: bytes) -> pa.Table:
    import pyarrow.feather as feather

    return feather.read_table(io.BytesIO(blob))


def read_binary_tables(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    glob: str = "*.feather",
    decoder: Callable[[bytes], pa.Table | pd.DataFrame] | None = None,
) -> DataFrame:
    """Rows of binary table files under ``schema``, with the source file name.

    Feather (Arrow IPC) files are read with Arrow. Other formats (Excel with
    skipped rows, SPSS, RData, RDS) need a ``decoder`` from file bytes to a
    table, such as a caller's wrapper around a format library. Columns are
    matched by name and cast to the schema; absent columns are null.
    """
    decode = decoder or _feather
    out_schema = T.StructType([T.StructField("source_file", T.StringType())] + list(schema.fields))
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    arrow_schema = pa.schema([pa.field("source_file", pa.string())] + [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            for name, blob in zip(cols["path"], cols["content"]):
                t = decode(blob)
                if isinstance(t, pd.DataFrame):
                    t = pa.Table.from_pandas(t, preserve_index=False)
                arrays = [pa.array([name] * t.num_rows, pa.string())]
                for f in schema.fields:
                    target = _arrow_type(f.dataType)
                    if f.name in t.column_names:
                        arrays.append(t.column(f.name).cast(target, safe=False).combine_chunks())
                    else:
                        arrays.append(pa.nulls(t.num_rows, target))
                yield from pa.Table.from_arrays(arrays, schema=arrow_schema).to_batches()

    return files.select("path", "content").mapInArrow(load, out_schema)


def _arrow_type(t: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(),
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.DoubleType: pa.float64(),
        T.FloatType: pa.float32(),
        T.BooleanType: pa.bool_(),
        T.DateType: pa.date32(),
        T.TimestampNTZType: pa.timestamp("us"),
    }
    for k, v in mapping.items():
        if isinstance(t, k):
            return v
    raise TypeError(f"unsupported column type {t}")
