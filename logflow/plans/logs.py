"""Jobs over access-log files: rotated logs, one gzip log, or the dated archive.

Inputs are paths or globs, or a DataFrame of lines from one of the readers in
:mod:`logflow.sources.logs` (for example :func:`read_rotated_logs`); the archive jobs
select their files by folder (day, host) and never look at times inside lines,
so late lines written into a day's folder belong to that day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.csv import EXPORT_DIALECT, Quoting
from logflow.operators.banners import IMPRESSION_MARKER
from logflow.operators.csv_encoding import render_csv_rows
from logflow.operators.identity import CLICK_MARKER
from logflow.operators.interactions import click_interactions
from logflow.operators.parsing import parse_access_lines
from logflow.operators.prediction import click_predictions as predict_clicks
from logflow.operators.reports import hourly_clicks as clicks_per_hour
from logflow.operators.reports import subscriber_click_summary as clicks_per_subscriber
from logflow.operators.reports import verb_status_report as status_counts_by_verb
from logflow.plans import sql_reports
from logflow.plans.export import DEFAULT_OPTIONS, ExportOptions, export_branch, export_interactions
from logflow.sinks.text import write_text_overwrite
from logflow.sources.logs import log_lines, read_archive_day, read_gzip_log, read_lines_with_position


Logs = str | Sequence[str] | DataFrame


def parsed_logs(spark: SparkSession, logs: Logs) -> DataFrame:
    """Parsed rows of ``logs`` (paths or globs, or a DataFrame of lines).

    Lines are parsed where they are read, with no shuffle.
    """
    return parse_access_lines(log_lines(spark, logs))


def identified_clicks(spark: SparkSession, logs: Logs) -> DataFrame:
    """Which subscribers clicked an ad, when (UTC) and with what browser."""
    return click_interactions(parsed_logs(spark, logs))


def subscriber_click_summary(spark: SparkSession, logs: Logs) -> DataFrame:
    """Ad clicks per identified subscriber, with first and last click time (UTC)."""
    return clicks_per_subscriber(parsed_logs(spark, logs))


def hourly_clicks(spark: SparkSession, logs: Logs) -> DataFrame:
    """Identified ad clicks per UTC hour, with the number of distinct subscribers."""
    return clicks_per_hour(parsed_logs(spark, logs))


def click_predictions(spark: SparkSession, logs: Logs, day: dt.date, root: str | None = None) -> DataFrame:
    """How likely each ad shown from ``day`` on was to be clicked, and whether it was.

    Columns: ``path`` (relative to ``root`` when given), ``line_no``, ``clicked``
    and ``click_probability``, which rests on the days before ``day``.
    """
    ad = F.col("value").contains(IMPRESSION_MARKER) | F.col("value").contains(CLICK_MARKER)
    lines = read_lines_with_position(spark, logs, root, F.when(ad, F.col("value"))).where("value IS NOT NULL")
    key = ["path", "line_no"]
    return predict_clicks(parse_access_lines(lines, keep=key), day, key)


def verb_status_report(spark: SparkSession, logs: Logs) -> DataFrame:
    """Requests per method and status over the logs, in method order."""
    return status_counts_by_verb(parsed_logs(spark, logs))


def click_export(
    spark: SparkSession, logs: Logs, output_dir: str, options: ExportOptions = DEFAULT_OPTIONS
) -> str:
    """The export's click branch alone, as a fully quoted CSV folder."""
    return export_branch(parsed_logs(spark, logs), output_dir, "clicks", options)


def visit_export(
    spark: SparkSession, logs: Logs, output_dir: str, options: ExportOptions = DEFAULT_OPTIONS
) -> str:
    """The export's visit branch alone (every identified request), as a CSV folder."""
    return export_branch(parsed_logs(spark, logs), output_dir, "visits", options)


def click_report_gzip(
    spark: SparkSession, path: str, partitions: int | None = None, store_dir: str | None = None
) -> DataFrame:
    """The SQL click report over one gzip log.

    The file is read by one task; ``partitions`` spreads its lines for parsing.
    With ``store_dir``, the parsed rows are kept there as Parquet behind the
    table ``logs``, so that later statements don't read the log again.
    """
    return sql_reports.click_report_sql(spark, read_gzip_log(spark, path, partitions), store_dir)


def status_report_gzip(
    spark: SparkSession, path: str, partitions: int | None = None, store_dir: str | None = None
) -> DataFrame:
    """The SQL status report over one gzip log, in method order (parameters as above)."""
    return sql_reports.status_report_sql(spark, read_gzip_log(spark, path, partitions), store_dir)


def click_report_archive(
    spark: SparkSession, root: str, day: dt.date | str, host: str, store_dir: str | None = None
) -> DataFrame:
    """The SQL click report over every file one host wrote for one day (``store_dir`` as above)."""
    return sql_reports.click_report_sql(spark, read_archive_day(spark, root, day, host), store_dir)


def archive_status_report(spark: SparkSession, root: str, day: dt.date | str, host: str) -> DataFrame:
    """Requests per method and status for one host and day, in method order."""
    return status_counts_by_verb(parsed_logs(spark, read_archive_day(spark, root, day, host)))


def archive_day_export(
    spark: SparkSession,
    root: str,
    day: dt.date | str,
    parts_dir: str,
    output_dir: str,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> str:
    """The click and visit export over every file of one day, all hosts together."""
    parsed = parse_access_lines(read_archive_day(spark, root, day), layout=options.layout)
    return export_interactions(spark, parsed, parts_dir, output_dir, None, options)


def write_status_csv(counts: DataFrame, output_dir: str) -> str:
    """Write per-method, per-status counts as one CSV file in method order, numbers bare.

    The counts are an aggregate (one row per method and status), so they are
    gathered into one partition, sorted there and written as a single file.
    """
    ordered = counts.repartition(1).sortWithinPartitions(
        F.col("verb").asc_nulls_first(), F.col("response_code").asc_nulls_first()
    )
    lines = render_csv_rows(
        ordered, ["verb", "response_code", "requests"], EXPORT_DIALECT.with_quoting(Quoting.NONNUMERIC)
    )
    return write_text_overwrite(lines, output_dir)
