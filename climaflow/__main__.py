"""Run one job from the command line.

    python -m climaflow JOB SOURCE_DIR [--show N] [--output PATH] [--master URL]

``SOURCE_DIR`` holds the landed tables as ``<name>.parquet``.  The result is
shown (``--show``) or written as Parquet (``--output``).  ``--list`` prints
the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from climaflow.plans import analysis, daily, ingest, lookups, messages, quality, readings, responses, streams
from climaflow.session import build_session

_MODULES = [messages, responses, ingest, readings, lookups, daily, quality, analysis, streams]


def jobs() -> dict:
    """Every job of the plan modules: functions taking (spark, source_dir, ...)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "source_dir"] and name != "log_stream":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="climaflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true", help="print the jobs with a one-line description")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:30s} {doc}")
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job or missing source folder; jobs: {', '.join(sorted(available))}")
    spark = build_session(f"climaflow-{args.job}", master=args.master)
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
