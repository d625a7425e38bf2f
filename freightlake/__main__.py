"""Command line: ``python -m freightlake JOB SOURCE_DIR [--master M] [--output PATH] [--show N]``.

Runs one job over the raw tables in SOURCE_DIR. The job writes its own tables into the
lake (``--lake`` or the session's ``spark.freightlake.lake.dir``); ``--output`` also writes the
returned result as Parquet, ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import sys

from freightlake.catalog import JOBS
from freightlake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="freightlake", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding raw_shipments.parquet and the others")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--lake", default=None, help="root folder for the tables jobs write")
    parser.add_argument("--output", default=None, help="also write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    conf = {"spark.freightlake.lake.dir": args.lake} if args.lake else {}
    spark = build_session(master=args.master or "local[*]", conf=conf) if args.master \
        else build_session(conf=conf)
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
