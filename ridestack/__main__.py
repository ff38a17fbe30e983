"""Command line for the warehouse jobs, for use with ``spark-submit`` or ``python -m``.

    python -m ridestack refresh WAREHOUSE INPUT [--target all|users|drivers|cars|trips] [--archives]
    python -m ridestack report WAREHOUSE NAME OUTPUT [--as-of YYYY-MM-DD]

``refresh`` lands the NDJSON files under INPUT (``*_trip.json``, ``*_users.json``,
``*_drivers.json``, ``*_cars.json``), or the zip archives there with ``--archives``, into the
warehouse at WAREHOUSE, creating its raw tables on first use, then rebuilds the staging and
core tables of the target and runs the data checks. Running it again on the same input
changes nothing. ``report`` writes one of the analytics reports as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from ridestack.plans.warehouse import (
    TARGETS,
    Warehouse,
    create_missing_raw_tables,
    input_signature,
    refresh,
    report_views,
)
from ridestack.session import build_session
from ridestack.sources import archives
from ridestack.sources.files import read_ndjson_files


def _refresh(args: argparse.Namespace) -> None:
    spark = build_session("ridestack-refresh")
    wh = Warehouse(spark, args.warehouse.rstrip("/"))
    create_missing_raw_tables(wh)
    batch_id = input_signature(spark, [args.input])
    if args.archives:
        lines = archives.archive_lines(archives.read_archives(spark, args.input))
        result = refresh(
            wh, lines, batch_id, args.target, source=("path", "file"), entity=archives.archive_entity("file"),
            rejects_table="archive_rejects",
        )
    else:
        result = refresh(wh, read_ndjson_files(spark, args.input), batch_id, args.target)
    print(f"{args.target}: {result.count()} rows in the rebuilt table")


def _report(args: argparse.Namespace) -> None:
    spark = build_session("ridestack-report")
    wh = Warehouse(spark, args.warehouse.rstrip("/"))
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
    views = report_views(wh, as_of)
    if args.name not in views:
        raise SystemExit(f"unknown report {args.name!r}; expected one of {sorted(views)}")
    views[args.name].write.mode("overwrite").parquet(args.output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridestack")
    commands = parser.add_subparsers(dest="command", required=True)
    r = commands.add_parser("refresh", help="land a batch and rebuild the warehouse")
    r.add_argument("warehouse")
    r.add_argument("input")
    r.add_argument("--target", default="all", choices=TARGETS)
    r.add_argument("--archives", action="store_true", help="INPUT holds zip archives")
    r.set_defaults(run=_refresh)
    p = commands.add_parser("report", help="write an analytics report as Parquet")
    p.add_argument("warehouse")
    p.add_argument("name")
    p.add_argument("output")
    p.add_argument("--as-of", help="reference date of the tenure report (default: today)")
    p.set_defaults(run=_report)
    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
