"""Run one job from the command line.

    python -m bazaarlens report_by_vendor --source s3a://lake/shop --start 2023-01-01 --end 2023-12-31 --out s3a://out/vendors
    spark-submit bazaarlens/__main__.py report_dispatch --source ... --method by_order --show 20

The job's result is written as Parquet to ``--out`` (replacing what is there)
or, with ``--show N``, its first N rows are printed.  Job parameters not given
keep the job's defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from bazaarlens import jobs
from bazaarlens.session import build_session

PARAMETERS = ("start", "end", "vendor", "method", "first_month", "last_month", "prefix", "out_dir", "table_dir",
              "lake_dir", "review_dir", "state_dir")


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]
    }


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="bazaarlens", description="Run one marketplace report job on Spark.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet for the six shop tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset on a cluster")
    for name in PARAMETERS:
        parser.add_argument(f"--{name.replace('_', '-')}", dest=name)
    args = parser.parse_args(argv)
    if not args.out and not args.show:
        parser.error("give --out or --show")
    job = known[args.job]
    accepted = inspect.signature(job).parameters
    params = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    unknown = sorted(set(params) - set(accepted))
    if unknown:
        parser.error(f"{args.job} does not take {', '.join('--' + u.replace('_', '-') for u in unknown)}")
    spark = build_session(args.master)
    result = job(spark, args.source, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
