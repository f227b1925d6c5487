"""Run one job from the command line.

    python -m roadcast <job> <tables_dir> [--out PATH] [--show N]

Jobs are the ``(spark, tables_dir)`` functions of ``roadcast.jobs``; ``--list``
prints their names. The session comes from ``spark-submit`` or the local defaults;
set ``spark.checkpoint.dir`` to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import roadcast.jobs


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(roadcast.jobs.__path__):
        module = importlib.import_module(f"roadcast.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m roadcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"roadcast {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
