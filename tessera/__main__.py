"""Run one job from the command line.

    python -m tessera JOB DATA_DIR [--output PATH] [--show N] [--master URL]

``DATA_DIR`` holds the input tables as ``<name>.parquet``.  With
``--output`` the result is written there as Parquet (the path must not
exist yet); otherwise the first ``--show`` rows are printed.  ``--list``
prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tessera.plans import baskets, eruptions, faces, networks, papers, retail, sales, specimens, weblogs
from tessera.session import build_session

MODULES = (retail, sales, eruptions, specimens, baskets, weblogs, papers, networks, faces)


def available_jobs() -> dict:
    """Public functions of the plan modules taking (spark, data_dir, ...)."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
