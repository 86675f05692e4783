"""Command line: ``python -m lakewarden <job> <data_dir> [--out PATH] [--show N]``.

Runs one job over a lake folder and writes its result as Parquet to
``--out`` (or shows the first rows). The session's ``spark.checkpoint.dir``
names the shared folder that jobs with intermediate outputs write below.
"""

from __future__ import annotations

import argparse

from lakewarden.catalog import JOBS
from lakewarden.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakewarden")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
