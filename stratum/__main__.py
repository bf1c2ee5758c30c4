"""Run one job from the command line.

    python -m stratum plans.taxi.hourly_revenue /data/raw --show 20
    python -m stratum streaming.weather.stream_city_means /data/raw --master local[8]

The job is any ``(spark, data_dir) -> DataFrame`` function of ``stratum.plans``
or ``stratum.streaming``. Its stored layers go under ``stratum.warehouse.dir``
or the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import importlib

from stratum.session import build_session

ALLOWED = ("plans.", "streaming.")


def resolve(name: str):
    if not name.startswith(ALLOWED):
        raise SystemExit(f"job must start with one of {ALLOWED}: {name}")
    module, _, function = name.rpartition(".")
    job = getattr(importlib.import_module(f"stratum.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job named {name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stratum", description="Run one stratum job.")
    parser.add_argument("job", help="module path of the job, e.g. plans.taxi.hourly_revenue")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--master", default=None, help="Spark master; omit on a cluster")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints only the count)")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra session setting, repeatable")
    args = parser.parse_args(argv)
    extra = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"stratum {args.job}", extra=extra)
    result = resolve(args.job)(spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"rows: {result.count()}")


if __name__ == "__main__":
    main()
