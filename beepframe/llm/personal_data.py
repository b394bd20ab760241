"""Personal data in texts, found by weak supervision.

Patterns propose candidate spans. Four labelers vote on each: the strict form of
its kind, a gazetteer of words before it, its immediate context, and its
plausibility. No labeler is trusted beforehand: expectation-maximisation over the
counted vote patterns estimates how reliable each one is, and a logistic
classifier trained on the resulting beliefs decides on candidates that are not of
strict form. Strict ones always count. Everything that touches texts is a Spark
expression; only the vote patterns, a few hundred at most, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beepframe.llm.common import read_table
from beepframe.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
# Possessive forms and look-behinds leave the matches as they are, but keep very long runs linear.
STRICT = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
#: A text without this character has no match.
SIGNS = ("@", ".", None, "+")
#: Forms that people use and the strict patterns miss: (kind, pattern).
LOOSE = (
    (0, r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++"),
    (3, r"(?<![0-9+.(-])(?<!\+[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"),
)
#: Words that announce each kind, and words that announce other numbers.
CUES = (
    r"(?i)\b(e-?mail|mail|contact|write|correo|courriel|schreib)",
    r"(?i)\b(ip|host|server|address|client|login|adresse)\b",
    r"(?i)\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    r"(?i)\b(phone|tel|call|mobile|cell|fax|whatsapp|telefon|appel|llama)",
)
OTHER_NUMBERS = r"(?i)\b(version|isbn|issn|order|invoice|serial|token|key|id|doi|release|build)\b"
BEFORE, AFTER = 40, 2
LABELERS = ("strict", "cue", "context", "plausible")


def _located(text: Column, pattern: str, least: int) -> Column:
    """All matches of at least ``least`` characters: array of (start, stop, found, before, after).

    Places count code points; ``before`` and ``after`` are the characters around a
    match. One pass over the matches keeps the place reached and the last characters.
    Spark copies what such a pass has gathered at every step, so spans are gathered in
    groups of about the square root of their number.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    following = F.arrays_zip(F.slice(gaps, 2, F.size(gaps)).alias("gap"), F.slice(found, 2, F.size(gaps)).alias("found"))
    matches = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"), following.alias("next"))
    none = F.array().cast("array<struct<start:int,stop:int,found:string,before:string,after:string>>")

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        stop = start + F.length(match["found"])
        before = F.right(F.concat(done["last"], match["gap"]), F.lit(BEFORE))
        after = F.left(F.concat(match["next"]["gap"], F.coalesce(match["next"]["found"], F.lit(""))), F.lit(AFTER))
        new = F.struct(start.alias("start"), stop.alias("stop"), match["found"].alias("found"), before.alias("before"), after.alias("after"))
        return F.struct(
            stop.alias("at"),
            F.right(F.concat(before, match["found"]), F.lit(BEFORE)).alias("last"),
            F.when(F.length(match["found"]) >= least, F.concat(done["spans"], F.array(new))).otherwise(done["spans"]).alias("spans"),
        )

    def begin(at: Column, last: Column) -> Column:
        return F.struct(at.alias("at"), last.alias("last"), none.alias("spans"))

    def located(all_: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(all_))), F.lit(1)).cast("int")
        groups = F.transform(F.sequence(F.lit(0), size - 1), lambda g: F.slice(all_, g * size + 1, size))

        def join(done: Column, group: Column) -> Column:
            more = lambda d: F.struct(d["at"].alias("at"), d["last"].alias("last"), F.concat(done["spans"], d["spans"]).alias("spans"))
            return F.aggregate(group, begin(done["at"], done["last"]), step, more)

        return F.aggregate(groups, begin(F.lit(0), F.lit("")), join, lambda d: d["spans"])

    return F.transform(F.array(matches), located)[0]  # the lambda names the matches, so they are found once


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*[F.lit(2 * n // 10 + 2 * n % 10) for n in range(10)]), d.cast("int") + 1)),
    )
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _strict(kind: int, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == 0:
        return F.lit(True)
    if kind == 1:
        return F.forall(F.split(found, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(F.right(p, F.lit(3)).cast("int"), F.lit(0)) <= 255))
    if kind == 2:
        return F.length(digits).between(12, 19) & _luhn(digits)
    return F.length(digits).between(9, 15)


def _plausible(kind: int, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == 0:
        return found.rlike(r"[A-Za-z]{2,24}$")
    if kind == 1:
        return ~found.rlike(r"(^|\.)0[0-9]") & ~found.startswith("0")
    if kind == 2:
        return digits.rlike("^[3-6]") & F.length(digits).between(13, 19)
    return F.length(digits).between(9, 13) & ~digits.rlike(r"([0-9])\1{6}")


def _judge(kind: int, by_form: bool) -> Callable[[Column], Column]:
    """The votes on a located span."""

    def judged(span: Column) -> Column:
        before, after = span["before"], span["after"]
        cue = F.when(before.rlike(OTHER_NUMBERS), 0).when(before.rlike(CUES[kind]), 1).otherwise(-1)
        apart = ~before.rlike(r"[\p{L}\p{N}=_/#\"'-]$") & ~after.rlike(r"^([\p{L}\p{N}=_/\"'-]|\.[\p{L}\p{N}])")
        strict = _strict(kind, span["found"]).cast("int") if by_form else F.lit(-1)
        return F.struct(
            span["start"].alias("start"),
            F.lit(kind).alias("kind"),
            span["stop"].alias("stop"),
            strict.alias("strict"),
            cue.alias("cue"),
            apart.cast("int").alias("context"),
            _plausible(kind, span["found"]).cast("int").alias("plausible"),
        )

    return judged


def candidates(text: Column) -> Column:
    """Candidate spans of a text: (start, kind, stop, strict, cue, context, plausible), the votes 1, 0 or -1 (none)."""
    kinds = [(k, p, s, True) for k, (p, s) in enumerate(zip(STRICT, SIGNS))] + [(k, p, "at" if k == 0 else None, False) for k, p in LOOSE]
    parts = []
    for kind, pattern, sign, by_form in kinds:
        # Shorter runs of digits are no cards.
        found = F.transform(_located(text, pattern, 12 if kind == 2 else 0), _judge(kind, by_form))
        there = text.rlike(pattern) if sign is None else F.contains(text, F.lit(sign)) & text.rlike(pattern)
        parts.append(F.when(there, found).otherwise(F.array().cast("array<struct<start:int,kind:int,stop:int,strict:int,cue:int,context:int,plausible:int>>")))
    return F.array_sort(F.concat(*parts))


def estimate_reliability(counts: list[tuple[int, tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Beliefs that the candidates of each (kind, votes, count) are personal data.

    Each labeler has one chance of a right "yes" and one of a wrong "yes"; they
    start as better than chance, and counts of 1 keep them off 0 and 1.
    """
    n = len(LABELERS)
    right, wrong, share = [0.8] * n, [0.2] * n, {k: 0.5 for k in range(len(KINDS))}
    belief = [0.5] * len(counts)
    for _ in range(rounds):
        for i, (kind, votes, _n) in enumerate(counts):
            odds = math.log(share[kind] / (1 - share[kind]))
            for v, r, w in zip(votes, right, wrong):
                odds += math.log(r / w) if v == 1 else math.log((1 - r) / (1 - w)) if v == 0 else 0.0
            belief[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        for j in range(n):
            voted = [(b, c, v[j]) for b, (_, v, c) in zip(belief, counts) if v[j] >= 0]
            right[j] = (4 + sum(b * c for b, c, v in voted if v)) / (5 + sum(b * c for b, c, _ in voted))
            wrong[j] = (1 + sum((1 - b) * c for b, c, v in voted if v)) / (5 + sum((1 - b) * c for b, c, _ in voted))
        for k in share:
            own = [(b, c) for b, (kind, _, c) in zip(belief, counts) if kind == k]
            share[k] = (1 + sum(b * c for b, c in own)) / (2 + sum(c for _, c in own))
    return belief


def _inputs(kind: int, votes: tuple[int, ...]) -> list[float]:
    return [1.0, *(float(kind == k) for k in range(1, len(KINDS))), *((0.0, -1.0, 1.0)[v + 1] for v in votes)]


def train_classifier(counts: list[tuple[int, tuple[int, ...], int]], belief: list[float], steps: int = 3000) -> list[float]:
    """Weights of a logistic classifier of spans, fitted to the beliefs by gradient steps."""
    rows = [(_inputs(kind, votes), c, b) for (kind, votes, c), b in zip(counts, belief)]
    total = sum(c for _, c, _ in rows) or 1
    weights = [0.0] * (len(KINDS) + len(LABELERS))
    for _ in range(steps if rows else 0):
        slope = [1e-3 * w for w in weights]
        for x, c, b in rows:
            miss = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - b
            for j, v in enumerate(x):
                slope[j] += c / total * miss * v
        weights = [w - 0.5 * g for w, g in zip(weights, slope)]
    return weights


def train(found: DataFrame) -> list[float]:
    """Fit the span classifier on all candidates in the column ``candidates``."""
    spans = found.select(F.explode("candidates").alias("s")).select("s.*")
    counted = spans.groupBy("kind", *LABELERS).agg(F.count(F.lit(1)).alias("n")).collect()
    counts = sorted((r["kind"], tuple(r[v] for v in LABELERS), r["n"]) for r in counted)
    return train_classifier(counts, estimate_reliability(counts))


def accepted(found: Column, weights: list[float]) -> Column:
    """The candidates that are personal data: all strict ones, and those of other forms that the classifier accepts.

    A number that fails the check digit, range or length of its kind is none.
    """

    def belief(s: Column) -> Column:
        kinds = F.element_at(F.array(F.lit(0.0), *[F.lit(w) for w in weights[1 : len(KINDS)]]), s["kind"] + 1)
        votes = [F.when(s[v] == 1, w).when(s[v] == 0, -w).otherwise(0.0) for v, w in zip(LABELERS, weights[len(KINDS) :])]
        return sum(votes, F.lit(weights[0]) + kinds)

    strict = F.filter(found, lambda s: s["strict"] == 1)
    free = lambda s: ~F.exists(strict, lambda t: (t["start"] < s["stop"]) & (s["start"] < t["stop"]))
    return F.filter(found, lambda s: (s["strict"] == 1) | ((s["strict"] == -1) & (belief(s) >= 0) & free(s)))


def _listed(spans: Column) -> Column:
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["stop"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs(doc_id, text)``.

    Returns doc_id, the numbers of strict spans n_email, n_ip, n_card and n_phone,
    base_sha256 (of the strict spans as kind:start:end by start, joined by commas)
    and spans (all spans, written the same way). Places count code points, the
    end exclusive. A null text is empty. Other columns are ignored.
    """
    found = checkpointed(docs.select("doc_id", candidates(F.coalesce("text", F.lit(""))).alias("candidates")), "span-candidates")
    weights = train(found)
    strict = F.filter("candidates", lambda s: s["strict"] == 1)
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(strict).cast("binary"), 256).alias("base_sha256"), _listed(accepted(F.col("candidates"), weights)).alias("spans")
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, root, "documents"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    A column ``n_chars`` follows the new text.

    Where spans overlap, the first one's mask covers both. Null texts stay null.
    """
    found = checkpointed(docs.select(F.struct("*").alias("doc"), candidates(F.col("text")).alias("candidates")), "span-candidates")
    weights = train(found)
    marks = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    spanned = found.select("doc", accepted(F.col("candidates"), weights).alias("spans"))
    text = F.col("doc")["text"]

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        piece = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.element_at(marks, s["kind"] + 1))
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), F.when(fresh, F.concat(done["out"], piece)).otherwise(done["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("spans", begin, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    hit = F.size("spans") > 0
    columns = {c: F.col("doc")[c] for c in docs.columns}
    new = spanned.withColumn("masked", F.when(hit, masked).otherwise(text))
    columns["text"] = F.col("masked")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(hit, F.length("masked").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return new.select(*[value.alias(c) for c, value in columns.items()])
