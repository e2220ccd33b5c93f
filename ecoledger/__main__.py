"""Command line: ``python -m ecoledger list`` or ``python -m ecoledger run NAME DATA_DIR``.

``run`` prints the first rows of the job's result, or writes all of it as
parquet with ``--output``. Jobs that change a store keep it in the folder given
with ``--store``.
"""

from __future__ import annotations

import argparse

from ecoledger.jobs import JOBS, STORE_JOBS
from ecoledger.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ecoledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job over <data_dir>/<table>.parquet")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--rows", type=int, default=20, help="rows to print")
    run.add_argument("--output", help="write the whole result here as parquet instead")
    run.add_argument("--store", help="the store's folder, kept between runs")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    if args.store and args.name not in STORE_JOBS:
        parser.error(f"{args.name} keeps no store")
    spark = build_session(args.master)
    result = JOBS[args.name](spark, args.data_dir, *([args.store] if args.store else []))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
