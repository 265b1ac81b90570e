"""Run one job from the command line.

    python -m clickflow plans.clicks.daily_course_clicks_job /path/to/tables
    python -m clickflow plans.counters.daily_report /path/to/tables --out /path/to/report --format json

The job is named by its module path under ``clickflow`` and its function
name; it is called as ``job(spark, tables_dir)``. Without ``--out`` the first
rows are shown; with it the whole result is written (Parquet by default).
"""

from __future__ import annotations

import argparse
import importlib

from clickflow.session import build_session


def resolve(name: str):
    module_name, _, func_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"job must be module.function, got {name!r}")
    module = importlib.import_module(f"clickflow.{module_name}")
    try:
        return getattr(module, func_name)
    except AttributeError:
        raise SystemExit(f"no job {func_name!r} in clickflow.{module_name}") from None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickflow", description="Run one clickflow job.")
    parser.add_argument("job", help="module.function under clickflow, e.g. plans.clicks.daily_course_clicks_job")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the whole result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
