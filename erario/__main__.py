"""Command line: ``python -m erario <job> EXTRACTS_DIR [--store DIR] [--from Y --to Y]``.

Runs one job of :mod:`erario.plans.jobs` in a Spark session built with the
library's settings and prints its result. With ``--from`` and ``--to`` omitted, jobs that load
staging tables use the nightly window (two years before today's year through today's year).
"""

from __future__ import annotations

import argparse
import inspect

from erario.plans import jobs
from erario.plans.ingest import YearWindow, year_window
from erario.session import build_session


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "extracts_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="erario", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("extracts_dir")
    parser.add_argument("--store", help="table store folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--from", dest="first", type=int, help="first fiscal year of the window")
    parser.add_argument("--to", dest="last", type=int, help="last fiscal year of the window")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    parser.add_argument("--show", type=int, default=50, help="result rows to print")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    job = getattr(jobs, args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    if "window" in params:
        if args.first is not None or args.last is not None:
            kwargs["window"] = year_window(args.first, args.last)
    elif args.first is not None or args.last is not None:
        parser.error(f"{args.job} takes no year window")
    if "store_root" in params and args.store:
        kwargs["store_root"] = args.store
    result = job(spark, args.extracts_dir, **kwargs)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
