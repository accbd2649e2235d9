"""Run one job over a folder of tables: ``python -m subscope JOB TABLES_DIR [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse

from subscope.plans import JOBS
from subscope.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="subscope", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores, shuffle_partitions=args.cores)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
