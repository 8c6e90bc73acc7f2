"""Load a deployment, or run one job and write its result, from the command line.

    python -m seiscat backfill hdfs:///quakes URL_TEMPLATE --years 2024 2025
    python -m seiscat daily hdfs:///quakes https://bulletins.example/
    python -m seiscat scrape hdfs:///quakes https://bulletins.example/
    python -m seiscat transform hdfs:///quakes --staging-format orc
    python -m seiscat merge hdfs:///quakes --staging-format orc
    python -m seiscat list
    python -m seiscat run clean_bulletin /data/tables /data/out/clean --format parquet
"""

from __future__ import annotations

import argparse
import calendar
import inspect
import sys

from seiscat import jobs
from seiscat.plans import loads
from seiscat.session import build_session


def available_jobs() -> dict:
    """Public functions of ``seiscat.jobs`` taking ``(spark, tables_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def backfill(dep: loads.Deployment, years: list[str], months: list[str], template: str, transport=None) -> int:
    """Load the archive months and print those that failed."""
    run_id = loads.new_run_id()
    loads.backfill_from_web(dep, years, months, template, transport, run_id)
    report = dep.month_report(run_id).orderBy("page_seq")
    for month in report.filter("outcome <> 'loaded'").toLocalIterator():
        print(f"{month['year']} {month['month']}: {month['outcome']} {month['error'] or ''}".rstrip())
    return 0


def daily(dep: loads.Deployment, url: str, transport=None) -> int:
    """Load the newest bulletin; a failure is printed and leaves the catalog as it was."""
    try:
        loads.daily_from_web(dep, url, transport)
    except loads.ScrapeError as failure:
        print(f"daily load failed, catalog unchanged: {failure}", file=sys.stderr)
        return 1
    return 0


def step(dep: loads.Deployment, name: str, url: str | None = None, transport=None) -> int:
    """Run one step of a daily load; a failure is printed, and the step can be repeated."""
    try:
        if name == "scrape":
            print(f"landed {loads.scrape_from_web(dep, url, transport)}")
        elif name == "transform":
            print(f"staged {loads.transform_step(dep).count()} records")
        else:
            print(f"merged {loads.merge_step(dep)} new events")
    except (loads.ScrapeError, loads.StepError) as failure:
        print(f"{name} failed: {failure}", file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="seiscat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet")
    archive = sub.add_parser("backfill", help="load archive months into a deployment's catalog")
    archive.add_argument("root", help="the deployment's folder")
    archive.add_argument("template", help="page address with {year} and {month}")
    archive.add_argument("--years", nargs="+", required=True)
    archive.add_argument("--months", nargs="+", default=list(calendar.month_name)[1:])
    newest = sub.add_parser("daily", help="load the newest bulletin into a deployment's catalog")
    newest.add_argument("root", help="the deployment's folder")
    newest.add_argument("url", help="address of the newest bulletin")
    scrape = sub.add_parser("scrape", help="first step of a daily load: land the newest bulletin as a snapshot")
    transform = sub.add_parser("transform", help="second step: clean the newest snapshot into the staging table")
    merge = sub.add_parser("merge", help="third step: merge the staging table into the catalog")
    for command in (scrape, transform, merge):
        command.add_argument("root", help="the deployment's folder")
        command.add_argument("--staging-format", default="parquet", help="file format of the staging table")
    scrape.add_argument("url", help="address of the newest bulletin")
    for command in (run, archive, newest, scrape, transform, merge):
        command.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.command == "backfill":
        return backfill(loads.Deployment(build_session(args.master), args.root), args.years, args.months, args.template)
    if args.command == "daily":
        return daily(loads.Deployment(build_session(args.master), args.root), args.url)
    if args.command in ("scrape", "transform", "merge"):
        dep = loads.Deployment(build_session(args.master), args.root, args.staging_format)
        return step(dep, args.command, getattr(args, "url", None))
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m seiscat list'")
    spark = build_session(args.master)
    registry[args.job](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
