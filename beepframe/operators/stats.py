"""Per-participant and per-item descriptive statistics of rating items.

The plan is built for a corpus where one participant or item may hold a
large share of all answers:

1. ``observations`` keeps rating-item answers (broadcast semi-join against
   the bounded coding sheet) and drops export copies.
2. ``frequencies`` collapses them to (study, item, participant, value) counts
   with map-side partial aggregation, so a hot participant produces one row
   per distinct answer value per task, not one per answer.
3. ``person_stats`` turns the frequency table into per-person moments,
   ranges and answer peaks. Its windows are keyed by participant and item
   and only see distinct values, which a rating scale bounds.
4. Item-level results aggregate the per-person table, which has one row per
   participant and item; exact quantiles come from histograms.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beepframe.functions.columns import answer_value, finite, norm, round4
from beepframe.operators.answers import distinct_answers
from beepframe.operators.quantiles import exact_quantiles
from beepframe.session import checkpointed

ITEM_KEY = ["dataset_id", "item"]
PERSON_KEY = ["dataset_id", "item", "participant"]
STATISTICS = ["mean", "sd", "skewness", "prop_floor", "prop_ceil"]
BOUNDED_STATISTICS = ["prop_floor", "prop_ceil"]

MIN_OBS = 5
MIN_PARTICIPANTS = 3
MAX_DOTS = 150
GRID_POINTS = 100
# Density curves: bins per bandwidth, terms kept of each bin, and the distance in bandwidths at which a kernel counts as 0.
BINS_PER_BANDWIDTH, KERNEL_TERMS, KERNEL_REACH = 8, 10, 20


def rating_items(coding_sheet: DataFrame) -> DataFrame:
    """(dataset_id, item) of every variable typed exactly ``rating_scale``."""
    return (
        coding_sheet.filter(F.col("variable_type") == "rating_scale")
        .select("dataset_id", norm("name").alias("item"))
        .distinct()
    )


def documented_studies(metadata_docs: DataFrame) -> DataFrame:
    """dataset_id of every study with a stored metadata document that is valid JSON.

    A document's file name starts with the id and an underscore. The rest may hold
    underscores too, so each beginning before one counts as an id.
    """
    parts = F.split("file_name", "_")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "_"))
    named = metadata_docs.where(F.col("file_name").contains("_") & F.try_parse_json("raw").isNotNull())
    return named.select(F.explode(beginnings).alias("dataset_id")).distinct()


# Columns of an export that record how a prompt went, not what was answered.
ADMIN_COLUMNS = ["id", "day", "beep", "scheduled", "issued", "response", "duration", "time", "date", "time_ms", "sent", "expired"]


def observed_items(answers: DataFrame) -> DataFrame:
    """(dataset_id, item) of everything a study's answers hold but administrative columns."""
    return answers.select("dataset_id", norm("item").alias("item")).where(~F.col("item").isin(ADMIN_COLUMNS)).distinct()


def item_answers(answers: DataFrame, items: DataFrame, *also: str) -> DataFrame:
    """Answers to ``items`` with their numeric value and the columns ``also``; export copies not yet removed."""
    projected = answers.select(
        "answer_id",
        "dataset_id",
        "session",
        norm("participant").alias("participant"),
        norm("item").alias("item"),
        answer_value("raw").alias("value"),
        *also,
    )
    return projected.join(items, ITEM_KEY, "left_semi")


def observations(answers: DataFrame, coding_sheet: DataFrame) -> DataFrame:
    """Long rating-item answers, keeping missing ones as null values, each export row once."""
    return distinct_answers(item_answers(answers, rating_items(coding_sheet)))


def study_participants(answers: DataFrame, *also: str) -> DataFrame:
    """Distinct (dataset_id, participant) with any answer row, for each value of the columns ``also``."""
    return answers.select("dataset_id", norm("participant").alias("participant"), *also).distinct()


def frequencies(obs: DataFrame, by_load: bool = False) -> DataFrame:
    """Count of each distinct non-null value per participant and item.

    Export copies are removed by counting distinct answer ids inside the
    aggregation, whose only exchange is keyed by (item, participant, value);
    no separate shuffle on answer_id is needed. With ``by_load`` the counts are
    split by ``loaded_at``, and an answer counts at the earliest load of its copies.
    """
    known = obs.filter(F.col("value").isNotNull())
    if by_load:
        once = known.groupBy(*PERSON_KEY, "value", "answer_id").agg(F.min("loaded_at").alias("loaded_at"))
        return once.groupBy(*PERSON_KEY, "value", "loaded_at").agg(F.count("answer_id").alias("c"))
    return known.groupBy(*PERSON_KEY, "value").agg(F.count_distinct("answer_id").alias("c"))


def person_stats(freq: DataFrame) -> DataFrame:
    """Per (dataset_id, item, participant): n, moments, range, peaks and status.

    Moments are central sums around the participant's own mean, so they are
    as accurate as a two-pass computation. A value is a peak when its count
    beats both neighbours in ascending value order (-1 beyond either end).
    ``c_lo`` and ``c_hi`` count answers at the participant's own extremes,
    which is all that floor and ceiling shares need later.
    """
    w = Window.partitionBy(*PERSON_KEY)
    by_value = w.orderBy("value")
    f = (
        freq.withColumn("n", F.sum("c").over(w))
        .withColumn("mean", F.sum(F.col("value") * F.col("c")).over(w) / F.col("n"))
        .withColumn(
            "peak",
            (F.col("c") > F.lag("c", 1, -1).over(by_value))
            & (F.col("c") > F.lead("c", 1, -1).over(by_value)),
        )
        .withColumn("d", F.col("value") - F.col("mean"))
    )
    p = f.groupBy(*PERSON_KEY).agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        (F.sum(F.col("c") * F.col("d") * F.col("d")) / F.max("n")).alias("m2"),
        (F.sum(F.col("c") * F.col("d") * F.col("d") * F.col("d")) / F.max("n")).alias("m3"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.min_by("c", "value").alias("c_lo"),
        F.max_by("c", "value").alias("c_hi"),
        F.greatest(F.lit(1), F.count_if("peak").cast("int")).alias("modes"),
    )
    n = F.col("n").cast("double")
    return (
        p.withColumn(
            "sd", F.when(F.col("n") > 1, F.sqrt(F.col("m2") * n / (n - 1)))
        )
        .withColumn(
            "skewness",
            F.when(
                (F.col("n") > 2) & (F.col("m2") > 0),
                F.col("m3") / F.pow(F.col("m2"), 1.5) * F.sqrt(n * (n - 1)) / (n - 2),
            ),
        )
        .withColumn(
            "status",
            F.when(F.col("n") < MIN_OBS, "too_few_obs")
            .when(F.col("lo") == F.col("hi"), "insufficient_variance")
            .otherwise("included"),
        )
    )


def eligibility(obs: DataFrame, participants: DataFrame, person: DataFrame) -> DataFrame:
    """Every participant of a study against every rating item observed there.

    The item list is bounded by the coding sheet, so it is broadcast and the
    participant table is never shuffled by study.
    """
    items = obs.select(*ITEM_KEY).distinct()
    grid = participants.join(F.broadcast(items), "dataset_id")
    return (
        grid.join(person.select(*PERSON_KEY, "n", "status"), PERSON_KEY, "left")
        .select(
            *PERSON_KEY,
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(F.col("status"), F.lit("too_few_obs")).alias("status"),
        )
    )


def item_inclusion(person: DataFrame, per_study: DataFrame) -> DataFrame:
    """Included and excluded counts per item; only items with 3+ included stay.

    Participants without any value for an item count as ``too_few_obs``; they
    are counted from the study's participant total instead of being
    materialised as rows.
    """
    counts = person.groupBy(*ITEM_KEY).agg(
        F.count_if(F.col("status") == "included").alias("n_included"),
        F.count_if(F.col("status") == "insufficient_variance").alias("n_insufficient"),
    )
    return (
        counts.join(F.broadcast(per_study), "dataset_id")
        .withColumn("n_too_few", F.col("n_participants") - F.col("n_included") - F.col("n_insufficient"))
        .withColumn("n_excluded", F.col("n_too_few") + F.col("n_insufficient"))
        .filter(F.col("n_included") >= MIN_PARTICIPANTS)
        .select(*ITEM_KEY, "n_included", "n_excluded", "n_too_few", "n_insufficient")
    )


def included(person: DataFrame, inclusion: DataFrame) -> DataFrame:
    """Per-person rows of included participants of kept items.

    Item-level tables (kept items, grand means, per-statistic counts) have
    one row per item of the coding sheet, so they are broadcast wherever
    per-person rows meet them.
    """
    return person.filter(F.col("status") == "included").join(
        F.broadcast(inclusion.select(*ITEM_KEY)), ITEM_KEY, "left_semi"
    )


def scale_range(inc: DataFrame) -> DataFrame:
    """Smallest and largest value of each kept item's included participants."""
    return inc.groupBy(*ITEM_KEY).agg(
        F.min("lo").alias("scale_min"), F.max("hi").alias("scale_max")
    )


def floor_ceiling(inc: DataFrame, ranges: DataFrame) -> DataFrame:
    """Share of each included participant's answers at the item-wide min and max.

    The item-wide minimum is never above a participant's own minimum, so the
    share is the count at the participant's own minimum when the two meet,
    and 0 otherwise.
    """
    rows = inc.join(F.broadcast(ranges), ITEM_KEY)
    n = F.col("n").cast("double")
    return rows.select(
        *PERSON_KEY,
        F.when(F.col("lo") == F.col("scale_min"), F.col("c_lo") / n).otherwise(0.0).alias("prop_floor"),
        F.when(F.col("hi") == F.col("scale_max"), F.col("c_hi") / n).otherwise(0.0).alias("prop_ceil"),
    )


def mode_histogram(inc: DataFrame) -> DataFrame:
    """Participants per peak-count bucket '1', '2', '3', '4+'; empty buckets omitted."""
    bucket = F.when(F.col("modes") >= 4, F.lit("4+")).otherwise(F.col("modes").cast("string"))
    counts = inc.groupBy(*ITEM_KEY, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("k"))
    return counts.groupBy(*ITEM_KEY).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("bucket", "k")))).alias("mode_counts")
    )


def mode_buckets(inc: DataFrame) -> DataFrame:
    """The same buckets as flat counts, 0 for an empty bucket."""
    m = F.col("modes")
    return inc.groupBy(*ITEM_KEY).agg(
        F.count_if(m == 1).alias("modes_1"),
        F.count_if(m == 2).alias("modes_2"),
        F.count_if(m == 3).alias("modes_3"),
        F.count_if(m >= 4).alias("modes_4plus"),
    )


def item_icc(inc: DataFrame) -> DataFrame:
    """One-way ANOVA ICC(1) for unequal group sizes, floored at 0.

    Between and within sums of squares come from per-person n, mean and
    variance, with the grand mean joined back so no sum is formed from
    large uncentred powers. A zero denominator gives null, never 0.
    """
    grand = inc.groupBy(*ITEM_KEY).agg(
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_gm")
    )
    n = F.col("n").cast("double")
    parts = inc.join(F.broadcast(grand), ITEM_KEY).groupBy(*ITEM_KEY).agg(
        F.count(F.lit(1)).cast("double").alias("k"),
        F.sum(n).alias("N"),
        F.sum(n * F.pow(F.col("mean") - F.col("_gm"), 2)).alias("ssb"),
        F.sum(n * F.col("m2")).alias("ssw"),
        F.sum(n * n).alias("sn2"),
    )
    msb = F.col("ssb") / (F.col("k") - 1)
    msw = F.col("ssw") / (F.col("N") - F.col("k"))
    n0 = (F.col("N") - F.col("sn2") / F.col("N")) / (F.col("k") - 1)
    denom = msb + (n0 - 1) * msw
    ok = (F.col("k") > 1) & (F.col("N") > F.col("k")) & (denom != 0)
    return parts.select(
        *ITEM_KEY,
        F.when(ok, F.greatest(F.lit(0.0), (msb - msw) / denom)).alias("icc"),
        F.when(ok, F.lit(False)).alias("icc_singular"),
    )


def person_table(inc: DataFrame, props: DataFrame) -> DataFrame:
    """Included participants with all five per-person statistics."""
    return inc.select(*PERSON_KEY, "n", "mean", "sd", "skewness").join(props, PERSON_KEY)


def long_statistics(persons: DataFrame) -> DataFrame:
    """(dataset_id, item, participant, statistic, v) for finite values only."""
    stacked = persons.select(
        *PERSON_KEY,
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("v")) for s in STATISTICS])
        ).alias("_s"),
    ).select(*PERSON_KEY, "_s.statistic", "_s.v")
    return stacked.filter(finite("v"))


def stat_summary(long: DataFrame) -> DataFrame:
    """Exact type-7 median, quartiles and spread per (item, statistic); null with fewer than two values."""
    key = [*ITEM_KEY, "statistic"]
    counts = checkpointed(
        long.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n_values"),
            F.stddev_samp("v").alias("sd_v"),
            F.min("v").alias("min_v"),
            F.max("v").alias("max_v"),
        ),
        "value-counts",
    )
    quartiles = exact_quantiles(long, key, "v", counts, [0.25, 0.5, 0.75])
    q = [F.when(F.col("n_values") >= 2, F.col("quantiles")[i]) for i in range(3)]
    return counts.join(quartiles, key).select(
        *counts.columns, q[0].alias("q1"), q[1].alias("q2"), q[2].alias("q3"), q[1].alias("median"), (q[2] - q[0]).alias("iqr")
    )


def density_grid(summary: DataFrame) -> DataFrame:
    """Bandwidth and grid span per (item, statistic); no row for an empty span.

    h = 0.9 a n^(-1/5) with a the first non-zero of min(sd, IQR/1.34), sd,
    |value|, 1. The span is the IQR fence [Q1 - 3 IQR, Q3 + 3 IQR], or
    [min - 2b, max + 2b] for a near-zero IQR; proportions are clipped to [0, 1].
    """
    s = summary.filter(F.col("n_values") >= 2)
    sd = F.coalesce(F.col("sd_v"), F.lit(0.0))
    first = F.least(sd, F.col("iqr") / 1.34)
    a = (
        F.when(first != 0, first)
        .when(sd != 0, sd)
        .when(F.abs(F.col("max_v")) != 0, F.abs(F.col("max_v")))
        .otherwise(F.lit(1.0))
    )
    h = 0.9 * a * F.pow(F.col("n_values").cast("double"), -0.2)
    b = F.greatest(h, F.lit(1e-6))
    wide = F.col("iqr") > 1e-6
    lo = F.when(wide, F.col("q1") - 3 * F.col("iqr")).otherwise(F.col("min_v") - 2 * b)
    hi = F.when(wide, F.col("q3") + 3 * F.col("iqr")).otherwise(F.col("max_v") + 2 * b)
    bounded = F.col("statistic").isin(BOUNDED_STATISTICS)
    lo = F.when(bounded, F.greatest(lo, F.lit(0.0))).otherwise(lo)
    hi = F.when(bounded, F.least(hi, F.lit(1.0))).otherwise(hi)
    return (
        s.select(*ITEM_KEY, "statistic", "n_values", h.alias("h"), lo.alias("x_lo"), hi.alias("x_hi"))
        .filter(F.col("x_lo") < F.col("x_hi"))
    )


def density_curves(long: DataFrame, grid: DataFrame) -> DataFrame:
    """Gaussian kernel density at 100 even points of each span.

    Values are first summed up in bins an eighth of the bandwidth wide, before any
    shuffle, so the rows that meet the 100 points depend on the span and not on
    the number of persons. For a value d beside its bin's centre, at t from there,
    the kernel is phi(t - d) = phi(t) exp(-d^2/2) exp(td). Each bin keeps the sums
    of exp(-d^2/2) d^m / m!, the terms of exp(td), so curves stay exact to about
    11 digits.
    """
    key = [*ITEM_KEY, "statistic"]
    own = [*key, "h", "x_lo", "x_hi", "n_values"]
    at = (F.col("v") - F.col("x_lo")) / F.col("h")
    near = (at > -KERNEL_REACH) & (at < (F.col("x_hi") - F.col("x_lo")) / F.col("h") + KERNEL_REACH)
    d = F.col("_at") - F.col("_bin") / BINS_PER_BANDWIDTH
    terms = [F.sum(F.exp(-d * d / 2) * F.pow(d, F.lit(m)) / math.factorial(m)).alias(f"_s{m}") for m in range(KERNEL_TERMS)]
    bins = (
        long.join(grid, key)
        .where(near)
        .select(*own, at.alias("_at"), F.round(at * BINS_PER_BANDWIDTH).alias("_bin"))
        .groupBy(*own, "_bin")
        .agg(*terms)
    )
    rows = bins.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))))
    t = F.col("point") * (F.col("x_hi") - F.col("x_lo")) / (GRID_POINTS - 1) / F.col("h") - F.col("_bin") / BINS_PER_BANDWIDTH
    series = F.lit(0.0)
    for m in reversed(range(KERNEL_TERMS)):
        series = series * F.col("_t") + F.col(f"_s{m}")
    # Beyond the kernel's reach the density is 0, where the short series no longer holds.
    height = F.when(F.abs("_t") < KERNEL_REACH, F.exp(-F.col("_t") * F.col("_t") / 2) * series).otherwise(0.0)
    x = F.col("x_lo") + F.col("point") * (F.col("x_hi") - F.col("x_lo")) / (GRID_POINTS - 1)
    return (
        rows.withColumn("_t", t)
        .groupBy(*own, "point")
        .agg(F.sum(height).alias("_y"))
        .select(*key, "point", x.alias("x"), (F.col("_y") / math.sqrt(2 * math.pi) / F.col("n_values") / F.col("h")).alias("y"))
    )


def _field(name: str):
    return lambda e: e[name].cast("double")


def person_dots(persons: DataFrame, inclusion: DataFrame) -> DataFrame:
    """Aligned per-person arrays for items with at most 150 included participants.

    Items above the limit are filtered out before anything is collected, so a
    collected list never holds more than 150 entries.
    """
    small = inclusion.filter(F.col("n_included") <= MAX_DOTS).select(*ITEM_KEY)
    rows = persons.join(F.broadcast(small), ITEM_KEY, "left_semi")
    packed = rows.groupBy(*ITEM_KEY).agg(
        F.sort_array(F.collect_list(F.struct("participant", *STATISTICS))).alias("_d")
    )
    arrays = packed.select(
        *ITEM_KEY,
        F.transform("_d", lambda e: e["participant"]).alias("participants"),
        *[F.transform("_d", _field(s)).alias(s) for s in STATISTICS],
    )
    return inclusion.select(*ITEM_KEY).join(arrays, ITEM_KEY, "left")


class Descriptives:
    """All intermediate tables of one descriptive run.

    The rating items of the coding sheet are described, or ``items``
    (dataset_id, item) if given. Construction writes the per-person table (and
    per-study participant counts) once, and the per-statistic summary is written
    when first asked for; every other table is a lazy plan over them.
    ``participants`` and ``freq`` are those of the answers, if they are known
    already; the answers are then not read for them.
    """

    def __init__(
        self,
        answers: DataFrame,
        coding_sheet: DataFrame | None = None,
        items: DataFrame | None = None,
        materialize: bool = True,
        participants: DataFrame | None = None,
        freq: DataFrame | None = None,
    ):
        raw_obs = item_answers(answers, rating_items(coding_sheet) if items is None else items)
        self.obs = distinct_answers(raw_obs)
        self.participants = study_participants(answers) if participants is None else participants
        self.freq = frequencies(raw_obs) if freq is None else freq
        person = person_stats(self.freq)
        per_study = self.participants.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_participants"))
        if materialize:
            # The per-person table has one row per participant and item, far
            # smaller than the answers; every item-level result reads it, so
            # it is written once instead of being recomputed per branch.
            person = checkpointed(person, "person-stats")
            per_study = checkpointed(per_study, "study-participants")
        self.person = person
        self.per_study = per_study
        inclusion = item_inclusion(self.person, self.per_study)
        self.inclusion = checkpointed(inclusion, "inclusion") if materialize else inclusion
        self.included = included(self.person, self.inclusion)
        self.ranges = scale_range(self.included)
        self.props = floor_ceiling(self.included, self.ranges)
        self.persons = person_table(self.included, self.props)
        self._values = self._summary = self._items = None

    def eligibility(self) -> DataFrame:
        return eligibility(self.obs, self.participants, self.person)

    def icc(self) -> DataFrame:
        return item_icc(self.included)

    @property
    def long(self) -> DataFrame:
        """One row per person and statistic."""
        if self._values is None:
            self._values = checkpointed(long_statistics(self.persons), "person-values")
        return self._values

    def summary(self) -> DataFrame:
        if self._summary is None:
            self._summary = checkpointed(stat_summary(self.long), "summary")
        return self._summary

    def curves(self) -> DataFrame:
        return density_curves(self.long, density_grid(self.summary()))

    def dots(self) -> DataFrame:
        return person_dots(self.persons, self.inclusion)

    def items(self) -> DataFrame:
        """Counts, ICC, range and peak buckets of each kept item."""
        if self._items is None:
            parts = [self.icc(), self.ranges, mode_buckets(self.included)]
            self._items = checkpointed(reduce(lambda a, b: a.join(b, ITEM_KEY, "left"), parts, self.inclusion), "items")
        return self._items

    def report(self) -> DataFrame:
        """Flat item report: one row per kept item, values rounded to 4 places."""
        parts = ("median", "iqr")
        wide = self.summary().groupBy(*ITEM_KEY).agg(
            *[F.max(F.when(F.col("statistic") == s, F.col(part))).alias(f"{s}_{part}") for s in STATISTICS for part in parts]
        )
        return self.items().join(wide, ITEM_KEY, "left").select(
            *ITEM_KEY,
            "n_included",
            "n_excluded",
            "n_too_few",
            "n_insufficient",
            *[round4(c).alias(c) for c in ("icc", "scale_min", "scale_max")],
            "modes_1",
            "modes_2",
            "modes_3",
            "modes_4plus",
            *[round4(c).alias(c) for c in (f"{s}_{part}" for s in STATISTICS for part in parts)],
        )

    def documents(self) -> DataFrame:
        """Nested report per item: counts, ICC, range, modes, stat blocks, dots."""
        summ = self.summary()
        curves = self.curves().groupBy(*ITEM_KEY, "statistic").agg(
            F.sort_array(F.collect_list(F.struct("point", round4("x").alias("x"), round4("y").alias("y")))).alias("_k")
        ).select(*ITEM_KEY, "statistic", F.transform("_k", lambda e: F.struct(e["x"].alias("x"), e["y"].alias("y"))).alias("kde"))
        blocks = summ.join(curves, [*ITEM_KEY, "statistic"], "left").select(
            *ITEM_KEY,
            "statistic",
            F.when(
                F.col("n_values") >= 2,
                F.struct(round4("median").alias("median"), round4("iqr").alias("iqr"), F.col("kde")),
            ).alias("block"),
        )
        stats = blocks.groupBy(*ITEM_KEY).agg(
            F.struct(*[F.max(F.when(F.col("statistic") == s, F.col("block"))).alias(s) for s in STATISTICS]).alias("stats")
        )
        reasons = F.map_from_arrays(
            F.array(F.lit("too_few_obs"), F.lit("insufficient_variance")),
            F.array(F.col("n_too_few"), F.col("n_insufficient")),
        )
        dots = self.dots().select(
            *ITEM_KEY,
            F.when(
                F.col("participants").isNotNull(),
                F.struct(*[F.transform(s, lambda x: round4(x)).alias(s) for s in STATISTICS]),
            ).alias("person_dots"),
        )
        buckets = F.map_from_arrays(
            F.array(*[F.lit(b) for b in ("1", "2", "3", "4+")]), F.array("modes_1", "modes_2", "modes_3", "modes_4plus")
        )
        return (
            self.items()
            .join(stats, ITEM_KEY, "left")
            .join(dots, ITEM_KEY, "left")
            .select(
                *ITEM_KEY,
                "n_included",
                "n_excluded",
                F.map_filter(reasons, lambda k, v: v > 0).alias("excluded_reasons"),
                round4("icc").alias("icc"),
                "icc_singular",
                F.array(F.col("scale_min"), F.col("scale_max")).alias("empirical_scale_range"),
                F.map_filter(buckets, lambda k, v: v > 0).alias("mode_counts"),
                "stats",
                "person_dots",
            )
        )


def _reml_fit(n: np.ndarray, k: np.ndarray, s1: np.ndarray, s2: np.ndarray, within: float) -> tuple[float, float, float] | None:
    """(tau2, sigma2, icc) that maximise the restricted likelihood, or None without a maximum.

    Persons come grouped by their number of answers ``n``: how many there are
    (``k``) and the sum and squared sum of their centred means.
    """
    total = (n * k).sum()

    def profile(rho: float) -> tuple[float, float, float]:
        """The log-likelihood, its slope in lambda and sigma2 at icc ``rho``."""
        lam = rho / (1 - rho)
        w = n / (1 + n * lam)
        weight = (k * w).sum()
        mu = (w * s1).sum() / weight
        spread = np.maximum(s2 - 2 * mu * s1 + k * mu * mu, 0.0)
        q = within + (w * spread).sum()
        if total <= 1 or not q > 0:
            return -np.inf, 0.0, 0.0
        value = (total - 1) * np.log(q / (total - 1)) + (k * np.log1p(n * lam)).sum() + np.log(weight)
        slope = (total - 1) * (w * w * spread).sum() / q - (k * w).sum() + (k * w * w).sum() / weight
        return -value / 2, slope / 2, q / (total - 1)

    grid = np.linspace(0, 1, 257)[:-1]
    best = int(np.argmax([profile(r)[0] for r in grid]))
    low, high = grid[max(best - 1, 0)], grid[best + 1] if best + 1 < len(grid) else 1 - 1e-12
    if profile(grid[best])[0] == -np.inf or profile(high)[1] > 0:
        return None  # no variance at all, or none within persons
    if best == 0 and profile(0.0)[1] <= 0:
        high = low = 0.0
    while high - low > 1e-15 and low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if profile(middle)[1] > 0 else (low, middle)
    sigma2 = profile(low)[2]
    return low / (1 - low) * sigma2, sigma2, low


def reml_icc(inc: DataFrame) -> DataFrame:
    """ICC of a random-intercept model fitted by restricted maximum likelihood.

    With lambda = tau2 / sigma2 the REML log-likelihood, profiled over sigma2
    and the mean, depends on the data only through per-person n, mean and
    within sum of squares:

        w_i = n_i / (1 + n_i lambda),  mu = sum w_i m_i / sum w_i
        Q = SSW + sum w_i (m_i - mu)^2,  sigma2 = Q / (N - 1)
        l = -((N - 1) log sigma2 + sum log(1 + n_i lambda) + log sum w_i) / 2

    Persons with equally many answers share a weight, so each item shrinks to one
    row per answer count before its maximum is searched. Means are centred first,
    which keeps precision for answers far from zero. Items whose likelihood has
    no maximum give nulls and ``converged`` false.
    """
    person = inc.select(*ITEM_KEY, F.col("n").cast("double").alias("n"), "mean", (F.col("n") * F.col("m2")).alias("ss"))
    centre = person.groupBy(*ITEM_KEY).agg(F.avg("mean").alias("centre"))
    m = F.col("mean") - F.col("centre")
    counts = person.join(centre, ITEM_KEY).groupBy(*ITEM_KEY, "n").agg(
        F.count(F.lit(1)).cast("double").alias("k"), F.sum(m).alias("s1"), F.sum(m * m).alias("s2"), F.sum("ss").alias("ss")
    )

    @F.pandas_udf("tau2 double, sigma2 double, icc double")
    def fit(rows: pd.Series, within: pd.Series) -> pd.DataFrame:
        found = [
            _reml_fit(*(np.array([r[c] for r in own], float) for c in ("n", "k", "s1", "s2")), ss) or (None, None, None)
            for own, ss in zip(rows, within)
        ]
        return pd.DataFrame(found, columns=["tau2", "sigma2", "icc"], dtype=float)

    return (
        counts.groupBy(*ITEM_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("n", "k", "s1", "s2"))).alias("rows"), F.sum("ss").alias("within"))
        .select(*ITEM_KEY, fit("rows", "within").alias("fit"))
        .select(*ITEM_KEY, "fit.*", F.col("fit.icc").isNotNull().alias("converged"))
    )
