"""Run a job from the command line.

    python -m loadwright JOB TABLES [--output PATH] [--show N] [--master URL]
    python -m loadwright --list

``TABLES`` is the folder of ``<name>.parquet`` tables the job reads. With
``--output`` the result is written there as Parquet; otherwise the first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from loadwright.plans.registry import jobs
from loadwright.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loadwright", description="Run a loadwright job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"choose a job from --list and give the tables folder (got {args.job!r})")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
