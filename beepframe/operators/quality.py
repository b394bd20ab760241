"""Data-quality checks of answers against the study and coding sheets.

Each check returns findings as rows instead of printing warnings, so a run
over every study produces one table that can be filtered, joined and kept.
The coding sheet and study sheet are bounded by the number of studies and
are broadcast; answers are only ever aggregated by keys that include at
least the item or the session, with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beepframe.functions.columns import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    SENTINEL_TOKENS,
    answer_value,
    is_missing_raw,
    norm,
    plain_number,
)
from beepframe.functions.names import cleaned
from beepframe.operators.answers import distinct_answers, normalised

ITEM_KEY = ["dataset_id", "item"]
KEY_NAMES = ["id", "day", "beep"]
ADMIN_NAMES = ["id", "day", "beep", "counter"]


def item_values(answers: DataFrame) -> DataFrame:
    """What every item's answers hold: one row per (dataset_id, item, token, value).

    ``token`` is the text of answers that only stand for a missing one, ``absent``
    marks null answers, and ``value`` is the number of numeric ones; any other text
    falls into one row. ``n`` counts the export rows of tokens and null answers, each
    once. All item checks read this table, so the answers are read once, and it
    grows with the items and their scales, not with the answers.
    """
    token = F.when(F.col("raw").isin(SENTINEL_TOKENS), F.col("raw"))
    return (
        answers.select("answer_id", "dataset_id", norm("item").alias("item"), token.alias("token"), F.col("raw").isNull().alias("absent"), answer_value("raw").alias("value"))
        .groupBy(*ITEM_KEY, "token", "absent", "value")
        .agg(F.count_distinct(F.when(F.col("absent") | F.col("token").isNotNull(), F.col("answer_id"))).alias("n"))
    )


def find_sentinels(values: DataFrame) -> DataFrame:
    """Items of ``item_values`` holding missing-value codes typed as text (exact, case-sensitive)."""
    hits = values.filter(F.col("token").isNotNull())
    return hits.groupBy(*ITEM_KEY).agg(F.sum("n").alias("n"), F.array_sort(F.collect_set("token")).alias("tokens"))


def find_empty_items(values: DataFrame) -> DataFrame:
    """Items of ``item_values`` without a real answer (null, NA, NaN or empty only)."""
    missing = F.col("absent") | F.coalesce(F.col("token").isin("NA", "NaN", ""), F.lit(False))
    return values.groupBy(*ITEM_KEY).agg(F.sum("n").alias("n_rows"), F.bool_and(missing).alias("_empty")).filter("_empty").drop("_empty")


def check_participant_counts(answers: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct participants in the data against the declared number."""
    declared = studies.filter(F.trim("n_participants").rlike(r"^[0-9]+$")).select(
        "dataset_id", F.trim("n_participants").try_cast("bigint").alias("declared")
    )
    observed = (
        answers.select("dataset_id", norm("participant").alias("p"))
        .groupBy("dataset_id")
        .agg(F.count_distinct("p").alias("observed"))
    )
    return (
        declared.join(observed, "dataset_id", "left")
        .select(
            "dataset_id",
            "declared",
            F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
        )
        .withColumn("matches", F.col("declared") == F.col("observed"))
    )


def check_item_coverage(values: DataFrame, coding_sheet: DataFrame) -> DataFrame:
    """Items of ``item_values`` without annotation, and annotated names absent from the data."""
    items = values.select("dataset_id", F.col("item").alias("name")).distinct()
    studies_with_data = items.select("dataset_id").distinct()
    sheet = (
        coding_sheet.select("dataset_id", norm("name").alias("name"))
        .distinct()
        .join(studies_with_data, "dataset_id", "left_semi")
    )
    not_annotated = (
        items.filter(~F.col("name").isin(ADMIN_NAMES))
        .join(sheet, ["dataset_id", "name"], "left_anti")
        .select("dataset_id", F.lit("not_annotated").alias("finding"), "name")
    )
    not_in_data = sheet.join(items, ["dataset_id", "name"], "left_anti").select(
        "dataset_id", F.lit("not_in_data").alias("finding"), "name"
    )
    return not_annotated.unionByName(not_in_data)


def declared_scales(coding_sheet: DataFrame) -> DataFrame:
    """Rating items with a numeric category count; a repeated name uses its first row."""
    rows = coding_sheet.filter(
        (F.col("variable_type") == "rating_scale") & F.trim("answer_categories").rlike(NUMBER_PATTERN)
    ).select("dataset_id", norm("name").alias("item"), "pos", plain_number("answer_categories").alias("n_cats_meta"))
    return rows.groupBy(*ITEM_KEY).agg(F.min_by("n_cats_meta", "pos").alias("n_cats_meta"))


def check_scales(values: DataFrame, coding_sheet: DataFrame) -> DataFrame:
    """Distinct numbers and whole-number range of ``item_values`` against declared categories."""
    scales = declared_scales(coding_sheet)
    per_value = values.filter(F.col("value").isNotNull()).join(scales, ITEM_KEY, "left_semi")
    agg = per_value.groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.bool_and(F.col("value") == F.floor("value")).alias("_whole"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    out = agg.join(scales, ITEM_KEY).select(
        *ITEM_KEY,
        "n_cats_meta",
        "n_distinct",
        F.when(F.col("_whole"), F.col("_min")).alias("range_min"),
        F.when(F.col("_whole"), F.col("_max")).alias("range_max"),
    )
    status = (
        F.when(F.col("n_distinct") > F.col("n_cats_meta"), "n_distinct_mismatch")
        .when(
            F.col("range_min").isNotNull()
            & (F.col("range_max") - F.col("range_min") + 1 > F.col("n_cats_meta")),
            "range_mismatch",
        )
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def check_structure(coding_sheet: DataFrame) -> DataFrame:
    """Missing key variables and names that cleaning would change, per study."""
    names = coding_sheet.select("dataset_id", "name").distinct()
    flagged = names.withColumn("_unclean", cleaned("name") != F.col("name"))
    per = flagged.groupBy("dataset_id").agg(
        F.collect_set("name").alias("_names"),
        F.array_sort(F.collect_set(F.when(F.col("_unclean"), F.col("name")))).alias("unclean"),
    )
    required = F.array(*[F.lit(n) for n in KEY_NAMES])
    return per.select(
        "dataset_id",
        F.filter(required, lambda x: ~F.array_contains(F.col("_names"), x)).alias("missing"),
        "unclean",
    ).withColumn("ok", (F.size("missing") == 0) & (F.size("unclean") == 0))


def find_answer_conflicts(answers: DataFrame) -> DataFrame:
    """Questions answered more than once in a session with differing texts."""
    key = ["dataset_id", "participant", "session", "item"]
    per = distinct_answers(normalised(answers)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("raw")).alias("_texts"),
        F.max(F.col("raw").isNull().cast("int")).alias("_has_null"),
    )
    values = F.when(
        F.col("_has_null") == 1, F.concat("_texts", F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("_texts"))
    return (
        per.withColumn("n_values", (F.size("_texts") + F.col("_has_null")).cast("bigint"))
        .withColumn("values", values)
        .filter((F.col("n_rows") > 1) & (F.col("n_values") > 1))
        .select(*key, "n_rows", "n_values", "values")
    )


# Gender codes and the label each one is recoded to; any other code is null.
GENDER_LABELS = {"f": "female", "F": "female", "female": "female", "m": "male", "male": "male", "diverse": "diverse"}
AUDIT_LABELS = ["female", "male", "diverse", None]


def recode_gender(c: str = "gender"):
    """The gender label of a raw code, or null for any other code."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in GENDER_LABELS.items() for x in kv]), F.col(c))


def audit_recode(attributes: DataFrame, recoded: DataFrame) -> DataFrame:
    """Counts per gender label before and after a recode, the null bucket included.

    ``attributes`` holds raw codes and ``recoded`` the labels that some recode made
    of them. A recode that drops or misroutes rows shows a non-zero difference;
    labels outside the list count as null.
    """
    spark = attributes.sparkSession
    before = (
        attributes.groupBy("gender")
        .agg(F.count(F.lit(1)).alias("_k"))
        .select(recode_gender().alias("label"), "_k")
        .groupBy("label")
        .agg(F.sum("_k").alias("n_before"))
    )
    after = (
        recoded.select(F.when(F.col("gender").isin([x for x in AUDIT_LABELS if x]), F.col("gender")).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_after"))
    )
    labels = spark.createDataFrame([(x,) for x in AUDIT_LABELS], "label string")
    out = labels.join(before, labels["label"].eqNullSafe(before["label"]), "left").select(
        labels["label"], "n_before"
    )
    out = out.join(after, out["label"].eqNullSafe(after["label"]), "left").select(
        out["label"],
        F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after"),
    )
    return out.withColumn("diff", F.col("n_after") - F.col("n_before"))


def item_correlation(session_obs: DataFrame) -> DataFrame:
    """Pearson r of every pair of rating items of a study over shared sessions.

    Pairs are formed inside a session, whose size is the number of items of
    one prompt, so the pair rows grow with sessions times a fixed design
    constant, never with the square of the data.
    """
    skey = ["dataset_id", "participant", "session"]
    x = (
        session_obs.filter(F.col("value").isNotNull())
        .groupBy(*skey, "item")
        .agg(F.max("value").alias("x"))
    )
    a, b = x.alias("a"), x.alias("b")
    on = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in skey] + [F.col("a.item") < F.col("b.item")]
    pairs = a.join(b, on).select(
        F.col("a.dataset_id").alias("dataset_id"),
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        F.col("a.x").alias("xa"),
        F.col("b.x").alias("xb"),
    )
    stats = pairs.groupBy("dataset_id", "item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("xa", "xb").alias("_r"),
        F.var_samp("xa").alias("_va"),
        F.var_samp("xb").alias("_vb"),
    )
    items = x.select("dataset_id", "item").distinct()
    ia, ib = items.alias("ia"), items.alias("ib")
    all_pairs = ia.join(
        ib, (F.col("ia.dataset_id") == F.col("ib.dataset_id")) & (F.col("ia.item") < F.col("ib.item"))
    ).select(
        F.col("ia.dataset_id").alias("dataset_id"),
        F.col("ia.item").alias("item_a"),
        F.col("ib.item").alias("item_b"),
    )
    ok = (F.col("n") >= 2) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    return all_pairs.join(stats, ["dataset_id", "item_a", "item_b"], "left").select(
        "dataset_id",
        "item_a",
        "item_b",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(ok, F.col("_r")).alias("r"),
    )


def profile_items(answers: DataFrame, first_k: int = 6) -> DataFrame:
    """Type, counts, numeric range and first distinct answers per item.

    The first answers come from a per-item top-k over distinct texts; the
    rank filter lets Spark keep only k candidates per task before the
    shuffle, so a free-text item with many distinct answers stays cheap.
    """
    a = distinct_answers(normalised(answers))
    t = F.trim("raw")
    numeric_text = t.rlike(NUMBER_PATTERN)
    per = a.groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("raw").isNull()).alias("n_null"),
        (F.count_distinct("raw") + F.max(F.col("raw").isNull().cast("int"))).cast("bigint").alias("n_distinct"),
        F.bool_and(F.col("raw").isNull() | numeric_text).alias("_numeric"),
        F.min(F.when(numeric_text, t.try_cast("double"))).alias("_min"),
        F.max(F.when(numeric_text, t.try_cast("double"))).alias("_max"),
    )
    texts = a.filter(F.col("raw").isNotNull()).groupBy(*ITEM_KEY, "raw").agg(F.min("answer_id").alias("_first"))
    w = Window.partitionBy(*ITEM_KEY).orderBy("_first")
    first = (
        texts.withColumn("_rk", F.row_number().over(w))
        .filter(F.col("_rk") <= first_k)
        .groupBy(*ITEM_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("_first", "raw"))).alias("_f"))
        .select(*ITEM_KEY, F.transform("_f", lambda e: e["raw"]).alias("first_values"))
    )
    return per.join(first, ITEM_KEY, "left").select(
        *ITEM_KEY,
        "n_rows",
        "n_null",
        "n_distinct",
        F.when(F.col("_numeric"), "numeric").otherwise("text").alias("kind"),
        F.when(F.col("_numeric"), F.col("_min")).alias("min_value"),
        F.when(F.col("_numeric"), F.col("_max")).alias("max_value"),
        F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values"),
    )


def column_presence(answers: DataFrame) -> DataFrame:
    """Which studies export each item; the study list is bounded by the study count."""
    pairs = answers.select(norm("item").alias("item"), "dataset_id").distinct()
    return pairs.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_datasets"), F.array_sort(F.collect_list("dataset_id")).alias("datasets")
    )


def coerce_answers(answers: DataFrame) -> DataFrame:
    """Numeric, missing and failed conversions per item."""
    a = distinct_answers(normalised(answers))
    missing = is_missing_raw("raw")
    numeric = ~missing & F.trim("raw").rlike(NUMBER_PATTERN)
    return a.groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(numeric).alias("n_numeric"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(~missing & ~numeric).alias("n_failed"),
    )


# Declared category counts of reversible scales and their (lowest, highest) answers.
REVERSIBLE_SCALES = {"7": (1.0, 7.0), "5": (1.0, 5.0), "101": (0.0, 100.0)}


def reversed_scale() -> Column:
    """Lowest and highest answer of a coding-sheet row marked 'reverse coded' with a known scale, else null."""
    ends = F.create_map(*[x for k, (lo, hi) in REVERSIBLE_SCALES.items() for x in (F.lit(k), F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi")))])
    return F.when(norm("transformation") == "reverse coded", F.try_element_at(ends, F.trim("answer_categories")))


def reverse_score(answers: DataFrame, coding_sheet: DataFrame) -> DataFrame:
    """``lo + hi - value`` for items marked 'reverse coded' with a known scale."""
    items = (
        coding_sheet.select("dataset_id", norm("name").alias("item"), "pos", reversed_scale().alias("ends"))
        .filter(F.col("ends").isNotNull())
        .select(*ITEM_KEY, "pos", "ends.lo", "ends.hi")
        .groupBy(*ITEM_KEY)
        .agg(F.min_by(F.struct("lo", "hi"), "pos").alias("_s"))
        .select(*ITEM_KEY, "_s.lo", "_s.hi")
    )
    a = normalised(answers).select("answer_id", *ITEM_KEY, answer_value("raw").alias("value"))
    rows = distinct_answers(a.join(F.broadcast(items), ITEM_KEY))
    return rows.select(
        "answer_id", *ITEM_KEY, "value", (F.col("lo") + F.col("hi") - F.col("value")).alias("reversed")
    )


def binarize(answers: DataFrame, coding_sheet: DataFrame) -> DataFrame:
    """1 for yes or 1, 0 for any other answer, null for missing."""
    items = coding_sheet.filter(F.col("variable_type") == "binary").select("dataset_id", norm("name").alias("item")).distinct()
    a = normalised(answers).join(F.broadcast(items), ITEM_KEY, "left_semi")
    t = F.trim("raw")
    code = (
        F.when(F.col("raw").isNull() | t.isin(MISSING_TOKENS), F.lit(None))
        .when(F.lower(t).isin("yes", "1"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )
    return distinct_answers(a.select("answer_id", *ITEM_KEY, code.alias("code")))


def sample_participants(participants: DataFrame, k: int = 10, seed: str = "42") -> DataFrame:
    """k participants per study, ordered by the MD5 of id + seed.

    The order depends only on the id and the seed, so the sample is the same
    for any row order or partitioning; the rank filter keeps at most k
    candidates per task before the shuffle.
    """
    w = Window.partitionBy("dataset_id").orderBy(F.md5(F.concat("participant", F.lit(seed))), "participant")
    return (
        participants.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("dataset_id", "participant", F.col("rank").cast("int"))
    )
