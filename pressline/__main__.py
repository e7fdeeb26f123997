"""Run one job over a folder of Parquet tables: ``python -m pressline JOB FOLDER``.

``python -m pressline --list`` names the jobs.  The result is shown (``--show N`` rows)
or written as Parquet to ``--out``, a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pressline.plans import ingest, layout, news, revenue, streams
from pressline.session import local_session

MODULES = (news, ingest, revenue, layout, streams)


def jobs() -> dict:
    """Every public job ``job(spark, folder, ...)`` whose other parameters have defaults, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pressline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the job's <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as day=2024-01-15; repeatable")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead")
    parser.add_argument("--master", default="*", help="local cores when no cluster session exists")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.folder:
        parser.error("give a job from --list and a data folder")
    known = {p.name: type(p.default) for p in list(inspect.signature(table[args.job]).parameters.values())[2:]}
    given = dict(param.partition("=")[::2] for param in args.param)
    if unknown := given.keys() - known.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = local_session(args.master)
    result = table[args.job](spark, args.folder, **{name: known[name](value) for name, value in given.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
