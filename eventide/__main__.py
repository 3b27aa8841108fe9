"""Command-line runner for the batch jobs.

    python -m eventide list
    python -m eventide run hot_items --tables /data/tables --out /data/out/hot_items
    python -m eventide run sensor_window_emissions --tables ... --out ... --format json

``--master`` is optional: under ``spark-submit`` or with a configured default
master the session comes from the environment.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from eventide.jobs import BATCH_JOBS
    if args.command == "list":
        for name, fn in BATCH_JOBS.items():
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in BATCH_JOBS:
        parser.error(f"unknown job {args.job!r}; see `python -m eventide list`")
    from eventide.session import build_session
    spark = build_session(args.master, f"eventide-{args.job}")
    result = BATCH_JOBS[args.job](spark, args.tables)
    result.write.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
