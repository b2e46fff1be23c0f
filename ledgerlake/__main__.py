"""Run one query over a folder of raw tables.

    python -m ledgerlake <query> <data-folder> [--out FOLDER] [--target FOLDER] [--show N] [--master URL]
    python -m ledgerlake --list

Without ``--out`` the first rows are printed; with it the result is written
as a new version of a Parquet table under that folder.  ``--target`` names the
folder where a job keeps its own tables: a reload replaces them there, and a
stream resumes from its state there.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlake.jobs import job, names
from ledgerlake.session import build_session
from ledgerlake.sources import write_version


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result table under")
    parser.add_argument("--target", help="folder for the tables, reports and state of jobs that keep any")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--list", action="store_true", help="list query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(names()))
        return
    if not args.data:
        parser.error("a data folder is required")
    run = job(args.query)
    if args.target and "out_dir" not in inspect.signature(run).parameters:
        parser.error(f"{args.query} keeps no tables of its own; use --out for its result")
    spark = build_session(args.master) if args.master else build_session()
    result = run(spark, args.data, out_dir=args.target) if args.target else run(spark, args.data)
    if args.out:
        print(write_version(result, f"{args.out.rstrip('/')}/{args.query}"))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
