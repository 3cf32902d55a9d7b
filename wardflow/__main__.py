"""Run a job from the command line.

    python -m wardflow list
    python -m wardflow run report_department_revenue --source s3://bucket/hospital --out s3://bucket/reports/revenue
    python -m wardflow run archive_old_appointments --source DIR --target STORE --param cutoff=2023-04-01T00:00:00

Parameters are ``name=value``; ISO dates and timestamps, integers and
decimals are converted to the type the job's default has.  Without ``--out``
the first rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from decimal import Decimal

from wardflow.plans.catalog import jobs


def _convert(text: str, default):
    if isinstance(default, dt.datetime):
        return dt.datetime.fromisoformat(text)
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, Decimal) or default is inspect.Parameter.empty:
        try:
            return Decimal(text)
        except ArithmeticError:
            return text
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding <table>.parquet per table")
    run.add_argument("--out", help="write the result here as Parquet (a new folder)")
    run.add_argument("--target", help="table store root for jobs that write tables")
    run.add_argument("--param", action="append", default=[], help="name=value")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints (when the session has none)")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (inspect.getdoc(catalog[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return

    from wardflow.session import build_session

    fn = catalog[args.job]
    signature = inspect.signature(fn)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _convert(value, signature.parameters[key].default)
    if args.target and "target" in signature.parameters:
        params["target"] = args.target
    spark = build_session(app_name=f"wardflow-{args.job}", checkpoint_dir=args.checkpoint_dir)
    result = fn(spark, args.source, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
