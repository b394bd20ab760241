"""The command-line runner lists jobs and writes a job's result."""

import glob
import os
import tempfile

from beepframe.__main__ import main, store_jobs


def test_lists_jobs(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "describe_items" in names and "harmonise_panel" in names and names == sorted(names)
    assert set(names) == set(store_jobs())


def test_writes_result_per_study(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "overview")
    main(["study_overview", os.path.join(data_root, "sf0.001"), out])
    assert glob.glob(os.path.join(out, "dataset_id=*", "*.parquet"))
    assert spark.read.parquet(out).count() > 0
