"""Command line: load the raw layer, build the prepared tables, run the checks.

    python -m territoria ingest (--manifest FILE | --source DIR) --raw DIR [--development]
    python -m territoria build  --raw DIR --out DIR [--no-wide]
    python -m territoria check  --raw DIR [--keep DIR]

Each command prints its report table.  ``spark-submit`` settings (master,
executors, spark.checkpoint.dir) come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import sys

from territoria.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="territoria")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="load sources into the raw layer (resumable)")
    given = ingest.add_mutually_exclusive_group(required=True)
    given.add_argument("--manifest", help="JSON file naming every source with its path and format")
    given.add_argument("--source", help="folder with the sources as Parquet files")
    ingest.add_argument("--raw", required=True)
    ingest.add_argument("--development", action="store_true")
    build = sub.add_parser("build", help="build every prepared table in dependency order (resumable)")
    build.add_argument("--raw", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--no-wide", action="store_true")
    check = sub.add_parser("check", help="run the data-quality checks")
    check.add_argument("--raw", required=True)
    check.add_argument("--keep")
    args = parser.parse_args(argv)

    spark = build_session("territoria")
    from territoria.plans import checks, ingest as plans_ingest
    if args.command == "ingest":
        sources = (plans_ingest.read_manifest(spark, args.manifest) if args.manifest
                   else plans_ingest.parquet_manifest(args.source))
        report = plans_ingest.ingest_sources(spark, sources, args.raw, production=not args.development)
    elif args.command == "build":
        report = plans_ingest.build_all_tables(spark, args.raw, args.out, wide_tables=not args.no_wide)
    else:
        report = checks.run_quality_report(spark, args.raw, keep_dir=args.keep)
    report.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
