"""Run one job from the command line: ``python -m salesmart JOB FOLDER [--now TIME] [--write PATH] [--show N]``.

``FOLDER`` holds the input tables as Parquet (``sales_transactions.parquet``,
``customer_feed.parquet``, ``product_feed.parquet``).  The result is shown, or
written as Parquet to ``--write``.  Works the same under ``spark-submit``.
"""

from __future__ import annotations

import argparse

from salesmart.plans import jobs
from salesmart.plans.scenarios import RUN_TIME_SETTING
from salesmart.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument("job", choices=names)
    parser.add_argument("folder")
    parser.add_argument("--write", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--now", help="the time at which the job acts, as 2025-12-31T12:00:00")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"salesmart-{args.job}")
    if args.now:
        spark.conf.set(RUN_TIME_SETTING, args.now)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
