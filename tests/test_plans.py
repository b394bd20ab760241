"""Physical plans of every store job avoid operators that do not scale.

No cartesian product, no nested-loop join and no row-at-a-time Python UDF;
Python appears only as Arrow-batched UDFs where a file must be opened, text
embedded, header names cleaned or vector blocks scored.
"""

import importlib
import inspect
import os
import pkgutil

import pytest
from pyspark.sql import DataFrame

import beepframe.plans

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
# Jobs that write or stream as part of producing their result; those of ``publish`` all do.
SIDE_EFFECTS = {"merge_answers_into_panel", "update_item_reports", "index_of_stored_reports", "describe_undocumented_studies", "publish_panel", "panel_write_gate", "annotate_constructs"}


def store_jobs():
    out = []
    for mod in pkgutil.iter_modules(beepframe.plans.__path__):
        m = importlib.import_module(f"beepframe.plans.{mod.name}")
        if mod.name == "publish":
            continue
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_") or name in SIDE_EFFECTS:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if returns_frame and [p.name for p in params[:2]] == ["spark", "root"] and all(p.default is not p.empty for p in params[2:]):
                out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("job", store_jobs())
def test_plan_scales(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [k for k in FORBIDDEN if k in plan]
    assert not found, found
