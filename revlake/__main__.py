"""Run one job from the command line.

    python -m revlake JOB SOURCE_DIR [OUTPUT_DIR] [--as-of YYYY-MM-DD] [--conf key=value ...]

Reads the raw tables in SOURCE_DIR, runs JOB (any function of
``revlake.plans.jobs``), and writes the result as Parquet to OUTPUT_DIR, or
prints its first rows when no output is given. ``spark.checkpoint.dir`` must
name a folder every executor can reach for jobs that store tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame

from revlake.plans import jobs
from revlake.plans.warehouse.marts import AS_OF_SETTING
from revlake.session import build_session
from revlake.sources.sinks import write_table


def available_jobs() -> list[str]:
    def is_job(fn) -> bool:
        sig = inspect.signature(fn)
        return (list(sig.parameters) == ["spark", "source_dir"]
                and sig.return_annotation in ("DataFrame", DataFrame))

    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and is_job(fn))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("source_dir")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--as-of", metavar="YYYY-MM-DD", type=dt.date.fromisoformat,
                        help="run date of jobs that look at what is open today")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    if args.as_of:
        conf[AS_OF_SETTING] = str(args.as_of)
    spark = build_session(conf=conf)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output_dir:
        write_table(result, args.output_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
