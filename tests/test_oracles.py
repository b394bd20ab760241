"""Every job that has an SQL statement of its result is compared with DuckDB.

The statements live beside the jobs in ``beepframe/plans/sql``; each file is
named after the job function it states.
"""

import glob
import importlib
import os
import pkgutil

import pytest

import beepframe.plans
from frames import assert_same, duck

SQL_DIR = os.path.join(os.path.dirname(beepframe.plans.__file__), "sql")
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def job(name):
    for mod in pkgutil.iter_modules(beepframe.plans.__path__):
        m = importlib.import_module(f"beepframe.plans.{mod.name}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} store")
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        expected = duck(root).execute(f.read()).fetchdf()
    assert_same(job(name)(spark, root), expected)
