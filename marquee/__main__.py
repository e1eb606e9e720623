"""Run one job and write its result.

    python -m marquee JOB TABLE_FOLDER OUTPUT_PATH [--format parquet|csv|json]
    python -m marquee --list

TABLE_FOLDER holds the source tables as ``<name>.parquet``. The session comes
from ``spark-submit`` or the environment; set ``spark.checkpoint.dir`` to a
folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marquee.registry import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("JOB, TABLE_FOLDER and OUTPUT_PATH are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    # The default save mode refuses to replace existing data at OUTPUT_PATH.
    writer = JOBS[args.job](spark, args.folder).write
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.output)
    else:
        writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
