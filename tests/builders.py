"""Small hand-built tables for rule tests. All ids, names and texts are made up."""

from __future__ import annotations

import datetime as dt

from beepframe.sources.tables import ANSWERS, CODING_COLUMNS, CODING_SHEET


def answers(spark, rows):
    """rows: (dataset_id, participant, session, item, raw, sent_at, answered_at, finished)."""
    out = []
    for i, r in enumerate(rows, start=1):
        d, p, s, item, raw, sent, answered, finished = r
        out.append((i, d, p, s, item, raw, sent, answered, finished, dt.datetime(2024, 1, 10, 12, 0)))
    return spark.createDataFrame(out, ANSWERS)


def coding_sheet(spark, rows):
    """rows: (dataset_id, pos, name, variable_type, answer_categories, construct)."""
    out = []
    for d, pos, name, vt, cats, construct in rows:
        rec = {c: "" for c in CODING_COLUMNS}
        rec.update(dataset_id=d, name=name, variable_type=vt, answer_categories=cats, construct=construct)
        out.append((d, pos, *[rec[c] for c in CODING_COLUMNS[1:]]))
    return spark.createDataFrame(out, CODING_SHEET)


def ts(day: int, hour: int = 10, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute)


def item_answers(spark, values_by_person, dataset="0001", item="mood"):
    """One session per value so every value is one answer of the item."""
    rows = []
    for person, values in values_by_person.items():
        for j, v in enumerate(values):
            rows.append((dataset, person, f"{person}-{j}", item, v, ts(1 + j % 20, 9 + j % 10), ts(1 + j % 20, 9 + j % 10, 5), True))
    return answers(spark, rows)
