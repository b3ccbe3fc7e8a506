"""Run one named job over a folder of landed tables.

    python -m fundlens greek_exposure /data/landed --out /data/reports/exposure
    python -m fundlens chain_request_manifest /data/landed --option exact_strike=true
    python -m fundlens --list

Without ``--out`` the first rows are shown.  With it the job's rows are
written as Parquet (``--format csv`` for CSV).  Jobs that store tables of
their own write them below ``spark.checkpoint.dir``; pass it with
``--conf spark.checkpoint.dir=<shared folder>`` on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from fundlens.plans import jobs, runs
from fundlens.streaming import ingest as streams


def named_jobs() -> dict:
    """Every public function of ``(spark, root)`` in the job modules."""
    found = {}
    for module in (jobs, runs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _typed(value: str):
    """``true``/``false`` as booleans, whole numbers as ints, ``2025-01-31`` as
    a date, else the text."""
    if value.lower() in ("true", "false"):
        return value.lower() == "true"
    for read in (int, lambda text: dt.datetime.strptime(text, "%Y-%m-%d").date()):
        try:
            return read(value)
        except ValueError:
            pass
    return value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlens", description="Run a fundlens job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the job's rows here instead of showing them")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--option", action="append", default=[],
                        help="job setting key=value, for jobs that take one (true/false and numbers are typed)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    available = named_jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not args.job or not args.root:
        parser.error("a job name and a landed folder are needed")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    from fundlens.session import build_session

    job = available[args.job]
    options = {key: _typed(value) for key, value in (item.split("=", 1) for item in args.option)}
    accepted = set(list(inspect.signature(job).parameters)[2:])
    unknown = set(options) - accepted
    if unknown:
        parser.error(f"{args.job} takes no setting {sorted(unknown)}; it takes {sorted(accepted) or 'none'}")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"fundlens-{args.job}", master=args.master, **conf)
    result = job(spark, args.root, **options)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
