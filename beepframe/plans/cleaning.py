"""From the raw export files of all layouts to one clean panel and a wide table per study.

What a column is called, which item of the coding sheet it holds and whether
it is reverse-scored are decided once per file, on its header. The lines then
need a single join, to their own file's columns.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beepframe.functions.columns import answer_value, is_blank, norm
from beepframe.functions.names import cleaned
from beepframe.operators import quality as Q
from beepframe.operators.skew import salted_join
from beepframe.plans.exports import cleaned_headers
from beepframe.session import rename_new, work_dir
from beepframe.sources import exports as X
from beepframe.sources.tables import Tables
from beepframe.sources.versions import StudyTable

log = logging.getLogger(__name__)

LINE_KEYS = ["dataset_id", "file_name", "line_no", "participant", "day", "beep"]
#: Studies whose tables are written at the same time.
AT_ONCE = 8
SEMICOLON, BLANKS, TRAILING, PERSON = "semicolon", "blanks", "trailing", "person"


def layout() -> Column:
    """How the file of a line is laid out; null for files that are no export."""
    name = F.col("file_name")
    return (
        F.when(name.endswith(".dat"), BLANKS)
        .when(name.endswith(".txt"), TRAILING)
        .when(name.rlike(X.PERSON_FILE), PERSON)
        .when(name.endswith(".csv") & ~name.contains("/persons/"), SEMICOLON)
    )


def column_items(coding_sheet: DataFrame) -> DataFrame:
    """(dataset_id, clean, item, ends): the coding-sheet item that a clean column name stands for.

    A variable's name counts before its cleaned description, then the lowest
    ``pos``. ``ends`` holds the scale's two ends if the item is reverse-scored.
    """
    sheet = coding_sheet.select("dataset_id", "pos", "name", "description", Q.reversed_scale().alias("ends"))
    by_name = sheet.select("*", F.lit(0).alias("_rank"), F.col("name").alias("clean"))
    by_description = sheet.where(~is_blank("description")).select("*", F.lit(1).alias("_rank"), cleaned("description").alias("clean"))
    best = F.min_by(F.struct("name", "ends"), F.struct("_rank", "pos")).alias("_b")
    return by_name.unionByName(by_description).groupBy("dataset_id", "clean").agg(best).select("dataset_id", "clean", F.col("_b.name").alias("item"), "_b.ends")


def file_columns(lines: DataFrame, coding_sheet: DataFrame) -> DataFrame:
    """One row per export file: where its header and keys stand, and its item columns as an array.

    Files of studies whose coding sheet fails the structure check are left out.
    """
    blanks = X.whitespace_lines(lines).groupBy("file_name").agg(F.max(F.size("_f")).alias("_n")).where("_n > 2")
    numbered = blanks.select("file_name", F.explode(F.sequence(F.lit(3), "_n")).alias("position")).select(
        "file_name", "position", F.lit(None).cast("string").alias("original"), F.concat(F.lit("v"), F.col("position") - 2).alias("clean")
    )
    kind = layout()
    key = F.when(kind == PERSON, F.when(F.col("position") == 1, "created")).when(kind == TRAILING, F.col("original")).otherwise(F.lower("original"))
    is_key = F.coalesce(key.isin([*X.KEY_NAMES, "created"]) & ((kind == PERSON) | (key != "created")), F.lit(False))
    named = cleaned_headers(lines).unionByName(numbered).where(kind.isNotNull()).withColumns({"dataset_id": X.study_of(), "_key": F.when(is_key, key)})
    failed = Q.check_structure(coding_sheet).where("not ok").select("dataset_id")
    matched = named.join(failed, "dataset_id", "left_anti").join(column_items(coding_sheet), ["dataset_id", "clean"], "left")
    column = F.struct("position", F.coalesce("item", "clean").alias("item"), "ends")
    last = lines.where(kind == TRAILING).groupBy("file_name").agg(F.max("line_no").alias("_last"))
    return (
        matched.groupBy("dataset_id", "file_name")
        .agg(
            *[F.min(F.when(F.col("_key") == k, F.col("position"))).alias(f"_{k}") for k in X.KEY_NAMES],
            F.array_sort(F.collect_list(F.when(F.col("_key").isNull(), column))).alias("_columns"),
        )
        .join(last, "file_name", "left")
        .withColumn("_header", F.when(kind == BLANKS, 0).when(kind == TRAILING, F.col("_last")).otherwise(1))
        .drop("_last")
    )


def clean_lines(lines: DataFrame, coding_sheet: DataFrame) -> DataFrame:
    """One row per data line: its keys and ``fields``, an array of (position, item, value).

    Participant files have no day and beep: days count from the file's earliest
    date, beeps from the first entry of a date. Lines of blank-separated files with a malformed day.beep field
    are left out; ``sources.exports.malformed_day_beep`` lists them.
    """
    kind = layout()
    cells = (
        F.when(kind == SEMICOLON, F.split("line", ";"))
        .when(kind == BLANKS, F.split(F.trim("line"), r"\s+"))
        .when(kind == PERSON, F.transform(F.split("line", ","), X.unquote))
        .otherwise(F.split("line", ","))
    )
    filled = lines.where(kind.isNotNull() & ((kind == TRAILING) | (F.trim("line") != ""))).select("file_name", "line_no", cells.alias("_cells"))
    rows = salted_join(filled, file_columns(lines, coding_sheet), ["file_name"], salt_from=["line_no"]).where("line_no <> _header")

    def cell(at: Column) -> Column:
        return F.try_element_at("_cells", at)

    def field(c: Column) -> Column:
        value = answer_value(cell(c["position"]))
        ends = c["ends"]
        return F.struct(c["position"].alias("position"), c["item"].alias("item"), F.when(ends.isNull(), value).otherwise(ends["lo"] + ends["hi"] - value).alias("value"))

    present = F.filter("_columns", lambda c: (kind != BLANKS) | (c["position"] <= F.size("_cells")))
    fields = F.transform(present, field).alias("fields")

    day_beep = F.split(cell(F.lit(2)), r"\.", -1)
    numbered = rows.where((kind != PERSON) & ((kind != BLANKS) | F.coalesce(F.size(day_beep) == 2, F.lit(False)))).select(
        "dataset_id",
        "file_name",
        "line_no",
        norm(F.when(kind == BLANKS, cell(F.lit(1))).otherwise(cell(F.col("_id")))).alias("participant"),
        *[
            X.whole_cell(F.when(kind == BLANKS, F.try_element_at(day_beep, F.lit(i))).otherwise(cell(F.col(f"_{k}")))).alias(k)
            for i, k in enumerate(("day", "beep"), 1)
        ],
        fields,
    )

    dated = rows.where(kind == PERSON).withColumn("_created", X.parse_created(cell(F.lit(1)))).withColumn("_date", F.to_date("_created"))
    first = dated.groupBy("file_name").agg(F.min("_date").alias("_first"))
    undated = F.when(F.col("_date").isNull(), F.col("line_no"))  # keeps lines without a date out of one big group
    within = Window.partitionBy("file_name", "_date", undated).orderBy("_created", "line_no")
    persons = salted_join(dated.withColumn("_beep", F.row_number().over(within)), first, ["file_name"], salt_from=["line_no"]).select(
        "dataset_id",
        "file_name",
        "line_no",
        norm(X.person_of()).alias("participant"),
        (F.datediff("_date", "_first") + 1).alias("day"),
        F.when(F.col("_date").isNotNull(), F.col("_beep")).alias("beep"),
        fields,
    )
    return numbered.unionByName(persons)


def wide_table(rows: DataFrame, items: list[str]) -> DataFrame:
    """The ``clean_lines`` of a study with a column for each of ``items``, in that order after the keys.

    An item named like a key gets the suffix ``_item``. Where two columns of a
    file hold the same item, the first one counts.
    """

    def value(item: str) -> Column:
        at = F.array_position("fields.item", item).cast("int")
        return F.try_element_at("fields.value", F.nullif(at, F.lit(0))).alias(f"{item}_item" if item in LINE_KEYS else item)

    return rows.select(*LINE_KEYS, *map(value, items))


def repeated_prompts(rows: DataFrame) -> DataFrame:
    """Prompts that several lines of a study share: participant, day and beep, with their number of lines."""
    known = rows.dropna(subset=["participant", "day", "beep"])
    return known.groupBy("dataset_id", "participant", "day", "beep").agg(F.count(F.lit(1)).alias("n_lines")).where("n_lines > 1")


def release_exports(lines: DataFrame, coding_sheet: DataFrame, path: str) -> DataFrame:
    """Write the clean exports to the new folder ``path``; the clean panel in long form.

    ``path`` gets a Parquet table per study under ``panels``, and the findings
    ``malformed_lines`` and ``repeated_prompts``, which are also logged by study. The folder
    appears when all of it is written. Studies that fail the structure check are left out.
    """
    spark = lines.sparkSession
    plan = clean_lines(lines, coding_sheet)
    stored = StudyTable(spark, work_dir(spark, "clean-lines"), plan.schema)
    stored.publish(replaced=plan)
    rows = stored.read()
    draft = f"{path.rstrip('/')}-draft"
    # item names only: they grow with the studies' vocabulary, not with their rows
    items = rows.select("dataset_id", F.explode("fields.item").alias("item")).groupBy("dataset_id").agg(F.array_sort(F.collect_set("item"))).collect()

    def write(study: str, names: list[str]) -> None:
        wide_table(stored.read(studies=[study]), names).write.parquet(f"{draft}/panels/{study}")

    with ThreadPoolExecutor(AT_ONCE) as pool:  # small studies leave a cluster idle when written in turn
        list(pool.map(write, *zip(*items)) if items else [])
    findings = {"malformed_lines": X.malformed_day_beep(lines), "repeated_prompts": repeated_prompts(rows)}
    for name, found in findings.items():
        found.write.parquet(f"{draft}/{name}")
        for study, n in sorted(spark.read.schema(found.schema).parquet(f"{draft}/{name}").groupBy("dataset_id").count().collect()):
            log.warning("study %s: %d %s", study, n, name.replace("_", " "))
    rename_new(spark, draft, path)
    return rows.select(*LINE_KEYS, F.explode("fields").alias("f")).select(
        "dataset_id", "file_name", "line_no", "f.position", "participant", "day", "beep", "f.item", "f.value"
    )


def clean_study_exports(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every export file as one clean panel, written as a wide table for each study that passes."""
    t = Tables(spark, root)
    return release_exports(t.export_lines, t.coding_sheet, path or work_dir(spark, "study-exports"))
