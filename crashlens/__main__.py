"""Command-line batch jobs, for ``spark-submit`` or ``python -m crashlens``.

    spark-submit --py-files crashlens.zip crashlens/__main__.py report --input /data/extract --output /data/report
    python -m crashlens report --input /data/extract --output /data/report --format parquet --resume
    python -m crashlens ingest --input /data/raw --input-format csv --output /data/typed
    python -m crashlens dedup --input /data/extract --output /data/deduplicated

Each command prints its summary table (answers or per-table counts) when it finishes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crashlens.sinks.files import FORMATS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="write the ten result folders and print the answer table")
    report.add_argument("--input", required=True, help="folder holding <table>.<format> for the six tables")
    report.add_argument("--input-format", default="parquet", choices=FORMATS)
    report.add_argument("--output", required=True, help="folder receiving one sub-folder per question")
    report.add_argument("--format", default="csv", choices=FORMATS, help="format of the result folders")
    report.add_argument("--resume", action="store_true", help="keep questions already written completely")
    report.add_argument("--parallelism", type=int, default=4, help="questions computed at the same time")
    report.add_argument(
        "--table", action="append", default=[], metavar="NAME=PATH",
        help="location of one table, overriding <input>/<name>.<format>; may be repeated",
    )

    ingest = sub.add_parser("ingest", help="typed load with a quarantine of malformed rows")
    ingest.add_argument("--input", required=True)
    ingest.add_argument("--input-format", default="parquet", choices=FORMATS)
    ingest.add_argument("--output", required=True)

    dedup = sub.add_parser("dedup", help="write de-duplicated copies of the six tables")
    dedup.add_argument("--input", required=True)
    dedup.add_argument("--input-format", default="parquet", choices=FORMATS)
    dedup.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"crashlens-{args.command}").getOrCreate()
    try:
        if args.command == "report":
            from crashlens.plans.report import run_batch_report
            from crashlens.sources.tables import load_tables, load_tables_from

            tables = load_tables(spark, args.input, fmt=args.input_format)
            tables.update(load_tables_from(spark, dict(t.split("=", 1) for t in args.table), fmt=args.input_format))
            summary = run_batch_report(
                spark, tables, args.output, fmt=args.format, resume=args.resume, parallelism=args.parallelism
            ).orderBy("question", "position")
        elif args.command == "ingest":
            from crashlens.sources.ingest import ingest_tables

            summary = ingest_tables(spark, args.input, args.output, fmt=args.input_format).orderBy("table")
        else:
            from crashlens.plans.maintenance import remove_exact_duplicates
            from crashlens.sources.tables import load_tables

            tables = load_tables(spark, args.input, fmt=args.input_format)
            summary = remove_exact_duplicates(spark, tables, args.output).orderBy("table")
        summary.show(max(1, summary.count()), truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
