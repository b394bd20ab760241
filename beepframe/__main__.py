"""Run one store job from the command line and write its result.

    python -m beepframe describe_items /path/to/store /path/to/output [--format parquet|json|tsv] [--master local[8]]
    python -m beepframe --list

The job name is any function ``job(spark, root) -> DataFrame`` of the
``beepframe.plans`` modules; the result is written with dynamic partition
overwrite when it has a ``dataset_id`` column.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import beepframe.plans
from beepframe.session import build_session


def store_jobs() -> dict:
    """Every ``job(spark, root) -> DataFrame`` of the plans modules, by name."""
    jobs = {}
    for mod in pkgutil.iter_modules(beepframe.plans.__path__):
        m = importlib.import_module(f"beepframe.plans.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if (
                sig.return_annotation == "DataFrame"
                and [p.name for p in params[:2]] == ["spark", "root"]
                and all(p.default is not p.empty for p in params[2:])
            ):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m beepframe", description="Run a store job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="store folder holding the Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "json", "tsv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master; leave out inside spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = store_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not (args.root and args.output):
        parser.error(f"need a known job, a store folder and an output; jobs: {', '.join(sorted(jobs))}")
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.root)
    writer = df.write.mode("overwrite")
    if "dataset_id" in df.columns:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    elif args.format == "tsv":
        writer.option("sep", "\t").option("header", "true").option("nullValue", "NA").csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
