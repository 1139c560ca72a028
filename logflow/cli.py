"""Command line: run the log jobs with ``spark-submit`` or ``python -m logflow``.

Each sub-command reads logs (a folder searched for a file-name pattern, or
paths and globs), runs one job and writes its result; nothing is collected to
the driver. The Spark master and settings come from ``spark-submit`` or the
environment, never from here.

Examples::

    spark-submit --py-files logflow.zip logflow/cli.py export --logs s3a://logs/archive \
        --parts s3a://out/parts --out s3a://out/interactions
    python -m logflow click-report --gzip /logs/2016/03/05/access/h1/access.log-x.gz --out out/clicks
    python -m logflow status-report --logs /logs/archive --out out/status.csv
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logflow.functions.csv import EXPORT_DIALECT, Quoting
from logflow.operators.reports import count_by_verb_status
from logflow.plans import export, lateness, logs, quarantine
from logflow.plans.sql_reports import click_report_sql
from logflow.sources.logs import ROTATED_ACCESS_LOGS, read_log_lines, read_log_tree


def _input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.paths:
        return read_log_lines(spark, args.paths)
    return read_log_tree(spark, args.logs, args.name)


def _add_input(p: argparse.ArgumentParser) -> None:
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--logs", help="folder searched at any depth for files named --name")
    src.add_argument("--paths", nargs="+", help="log paths or globs (plain or gzip)")
    p.add_argument("--name", default=ROTATED_ACCESS_LOGS, help="file-name pattern (default %(default)s)")


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def run(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> str:
    """Parse ``argv``, run the job and return the output location."""
    parser = argparse.ArgumentParser(prog="logflow", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("export", help="clicks then visits as one fully quoted CSV file")
    _add_input(p)
    p.add_argument("--parts", required=True, help="folder for the parallel parts")
    p.add_argument("--out", help="folder for the single file (omit to keep parts only)")
    p.add_argument("--click-tag", default="C")
    p.add_argument("--visit-tag", default="C")
    p.add_argument("--quoting", default="all", choices=[q.value for q in Quoting])

    p = jobs.add_parser("click-report", help="identified clicks with a method, through SQL (Parquet)")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--gzip", help="one gzip log")
    src.add_argument("--logs", help="folder searched for --name")
    p.add_argument("--name", default=ROTATED_ACCESS_LOGS)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("status-report", help="requests per method and status, one CSV file")
    _add_input(p)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("subscriber-clicks", help="clicks per subscriber with first and last time (Parquet)")
    _add_input(p)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("hourly-clicks", help="clicks and distinct subscribers per UTC hour (Parquet)")
    _add_input(p)
    p.add_argument("--out", required=True)

    p = jobs.add_parser("quarantine", help="lines that do not fit the layout, with file and line (Parquet)")
    _add_input(p)
    p.add_argument("--out", required=True)
    p.add_argument("--parsed", help="folder for the parsed good lines (Parquet)")
    p.add_argument("--root", help="make paths relative to this folder (default: --logs)")

    p = jobs.add_parser("late-lines", help="lines earlier than an earlier line of their file (Parquet)")
    _add_input(p)
    p.add_argument("--out", required=True)
    p.add_argument("--tolerance", type=int, default=0, help="seconds (default 0)")
    p.add_argument("--root", help="make paths relative to this folder (default: --logs)")

    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"logflow-{args.job}").getOrCreate()

    if args.job == "export":
        options = export.ExportOptions(
            dialect=EXPORT_DIALECT.with_quoting(args.quoting),
            click_tag=args.click_tag,
            visit_tag=args.visit_tag,
        )
        return export.interaction_export(spark, _input(spark, args), args.parts, args.out, options=options)
    if args.job == "click-report":
        if args.gzip:
            report = logs.click_report_gzip(spark, args.gzip)
        else:
            report = click_report_sql(spark, read_log_tree(spark, args.logs, args.name))
        _write_parquet(report, args.out)
        return args.out
    if args.job == "status-report":
        counts = count_by_verb_status(logs.parsed_logs(spark, _input(spark, args)))
        return logs.write_status_csv(counts, args.out)
    if args.job == "subscriber-clicks":
        _write_parquet(logs.subscriber_click_summary(spark, _input(spark, args)), args.out)
        return args.out
    if args.job == "hourly-clicks":
        _write_parquet(logs.hourly_clicks(spark, _input(spark, args)), args.out)
        return args.out
    if args.job == "quarantine":
        quarantine.quarantine_unparsed_lines(
            spark, _input(spark, args), args.out, parsed_dir=args.parsed, root=args.root or args.logs
        )
        return args.out
    if args.job == "late-lines":
        late = lateness.late_lines(
            spark, _input(spark, args), root=args.root or args.logs, tolerance_seconds=args.tolerance
        )
        _write_parquet(late, args.out)
        return args.out
    raise SystemExit(f"unknown job {args.job}")


def main() -> None:
    print(run())


if __name__ == "__main__":
    main()
