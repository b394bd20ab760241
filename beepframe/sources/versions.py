"""Tables stored by study, in versions that are published whole.

Every write goes to new files. A version is a small table that names, for each study, the
writes that hold its rows; renaming it into place publishes all changes at once. A reader
therefore sees the table before a write or after it, never in between, and a write that fails
or is run again leaves the published version as it was. Earlier versions stay readable.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beepframe.session import names_in, rename_new

#: Name that Spark gives the folder of rows without a study.
NO_STUDY = "__HIVE_DEFAULT_PARTITION__"


class StudyTable:
    """A versioned table with a ``dataset_id`` column. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, file_format: str = "parquet"):
        self.spark, self.path, self.file_format = spark, path.rstrip("/"), file_format
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)

    def version(self) -> int:
        """Number of the newest version; 0 for a table that doesn't exist yet."""
        return max((int(n) for n in names_in(self.spark, f"{self.path}/versions") if n.isdigit()), default=0)

    def writes(self, version: int | None = None) -> dict[str, list[str]]:
        """The writes that hold each study's rows, oldest first."""
        version = self.version() if version is None else version
        if not version:
            return {}
        rows = self.spark.read.schema("study string, writes array<string>").parquet(f"{self.path}/versions/{version:08d}")
        return dict(rows.collect())

    def read(self, version: int | None = None, studies: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version (the newest, if none is given), of some studies or all."""
        held = self.writes(version)
        if studies is not None:
            held = {s: held[s] for s in studies if s in held}
        if not held:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/data/write={w}" for w in sorted({w for own in held.values() for w in own})]
        reader = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("write", T.StringType())]))
        rows = reader.option("basePath", f"{self.path}/data").format(self.file_format).load(folders)
        # Both columns are folder names, so this only chooses which folders are read.
        place = F.concat_ws("/", "write", F.coalesce("dataset_id", F.lit("")))
        return rows.where(place.isin([f"{w}/{s}" for s, own in held.items() for w in own])).select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, name: str) -> list[str]:
        """Store rows by study; the studies written. A large study is split over many tasks and files."""
        path = f"{self.path}/data/write={name}"
        writer = rows.select(*self.schema.fieldNames()).hint("rebalance", "dataset_id").write.partitionBy("dataset_id")
        writer.format(self.file_format).option("ignoreNullFields", "false").save(path)
        folders = [n.partition("=")[2] for n in names_in(self.spark, path) if n.startswith("dataset_id=")]
        return ["" if n == NO_STUDY else unquote(n) for n in folders]

    def publish(self, added: DataFrame | None = None, replaced: DataFrame | None = None, studies: Iterable[str] = ()) -> int:
        """Publish one new version with all of these changes; its number.

        ``added`` rows join those that their studies hold. ``replaced`` rows take
        the place of all rows of their studies and of ``studies``, which end up
        empty if there are none for them. Without any change the version stays.
        """
        now = self.version()
        before = self.writes(now)
        after = {s: own for s, own in before.items() if s not in set(studies)}
        for rows, keep in ((replaced, False), (added, True)):
            if rows is not None:
                name = f"{now + 1:08d}-{os.urandom(4).hex()}"
                for study in self._write(rows, name):
                    after[study] = [*(after.get(study, []) if keep else []), name]
        if after == before:
            return now
        draft = f"{self.path}/versions/draft-{os.urandom(4).hex()}"
        self.spark.createDataFrame(sorted(after.items()), "study string, writes array<string>").coalesce(1).write.parquet(draft)
        rename_new(self.spark, draft, f"{self.path}/versions/{now + 1:08d}")
        return now + 1
