"""Run one job over a folder of judge tables.

    python -m judgeframe --list
    python -m judgeframe submission_verdicts /data/judge --show 20
    python -m judgeframe grade_and_record /data/judge --out /shared/judge/run-42
    python -m judgeframe catalog_page /data/judge --param page=2 --save /shared/judge/page2

Jobs are the functions of ``judgeframe.plans`` taking ``(spark, root)``;
``--param name=value`` passes further keyword arguments (integers when they
look like integers, lists when comma-separated, e.g. ``--param ids=3,7``).
``--save`` writes the result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from judgeframe.plans import catalog, changes, grading, imports, inserts, integrity, reports, streams

MODULES = (grading, catalog, changes, inserts, integrity, imports, reports, streams)


def jobs() -> dict:
    """Public functions of the plans whose first parameters are ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str, annotation: str):
    """An integer where the parameter takes one, a list where it takes several values, else text."""
    if "Iterable" in annotation:
        return text.split(",")
    return int(text) if "int" in annotation.split(" | ") and text.lstrip("+-").isdigit() else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m judgeframe", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--out", default=None, help="folder for the job's snapshots (jobs that write)")
    parser.add_argument("--param", action="append", default=[], help="extra keyword argument name=value")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--save", default=None, help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root folder")
    fn = available[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    parameters = inspect.signature(fn).parameters
    kwargs = {k: _value(v, str(parameters[k].annotation) if k in parameters else "") for k, v in kwargs.items()}
    if args.out and "out" in inspect.signature(fn).parameters:
        kwargs["out"] = args.out
    from pyspark.sql import SparkSession

    from judgeframe.session import build_session

    existing = SparkSession.getActiveSession()
    spark = build_session(args.master)
    result = fn(spark, args.root, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=60)
    if not args.save and not args.show:
        print(result.count())
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
