"""The interaction export: access logs to one CSV file of clicks then visits.

For each input line that parses and identifies a subscriber (loose rule) the
export writes one CSV line of the five interaction fields ("visits"); for each
such line that is also an ad click it writes one more line, and all click lines
come before all visit lines. Nothing is deduplicated, so a click appears twice.

Plan:

1. Read and parse the input once. When clicks and visits come from the same
   input, every identified row is exploded into its branches (click, visit)
   instead of scanning and parsing the logs twice.
2. Encode the rows as CSV lines and write them in parallel as text parts,
   partitioned into ``branch=0`` (clicks) and ``branch=1`` (visits).
3. Copy the parts into one file, clicks folder first. In a local or mounted
   folder many tasks fill it together; elsewhere one task copies the text, and
   exports too large for it skip this step and keep the parts.

Both outputs are replaced on every run, so a rerun after a finished or a
stopped run ends with exactly one clean file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.csv import EXPORT_DIALECT, CsvDialect
from logflow.functions.logtime import LOG_TIME_PATTERN, UTC_TIME_PATTERN
from logflow.functions.subscriber import MISSING
from logflow.operators.csv_encoding import render_csv_rows
from logflow.operators.identity import CLICK_MARKER
from logflow.operators.interactions import (
    DEFAULT_TAG,
    INTERACTION_COLUMNS,
    click_interactions,
    project_interactions,
    tagged_interactions,
)
from logflow.operators.parsing import COMBINED_WITH_SUBSCRIBER, LineLayout, parse_access_lines
from logflow.sinks.text import consolidate_text, write_text_overwrite
from logflow.sources.logs import log_lines

CLICK_BRANCH = 0
VISIT_BRANCH = 1


@dataclass(frozen=True)
class ExportOptions:
    """What the export hard-codes by default, as parameters."""

    dialect: CsvDialect = EXPORT_DIALECT
    click_tag: str = DEFAULT_TAG
    visit_tag: str = DEFAULT_TAG
    click_marker: str = CLICK_MARKER
    in_time_pattern: str = LOG_TIME_PATTERN
    out_time_pattern: str = UTC_TIME_PATTERN
    missing: str = MISSING
    layout: LineLayout = COMBINED_WITH_SUBSCRIBER


DEFAULT_OPTIONS = ExportOptions()


def interaction_lines(
    clicks_parsed: DataFrame,
    visits_parsed: DataFrame | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """CSV lines of the export with their ``branch`` (0 click, 1 visit).

    ``clicks_parsed`` and ``visits_parsed`` are parsed logs (or records with
    the same columns). When ``visits_parsed`` is None the same input serves
    both branches and is read once.
    """
    o = options
    time_args = (o.in_time_pattern, o.out_time_pattern, o.missing)
    if visits_parsed is None or visits_parsed is clicks_parsed:
        rows = tagged_interactions(
            clicks_parsed, o.click_tag, o.visit_tag, o.click_marker, *time_args
        )
    else:
        clicks = click_interactions(clicks_parsed, o.click_tag, o.click_marker, *time_args)
        visits = project_interactions(visits_parsed, o.visit_tag, *time_args)
        rows = clicks.select(F.lit(CLICK_BRANCH).alias("branch"), "*").unionByName(
            visits.select(F.lit(VISIT_BRANCH).alias("branch"), "*")
        )
    return render_csv_rows(rows, INTERACTION_COLUMNS, o.dialect, keep=["branch"])


def export_interactions(
    spark: SparkSession,
    clicks_parsed: DataFrame,
    parts_dir: str,
    output_dir: str | None,
    visits_parsed: DataFrame | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> str:
    """Write the export's parts to ``parts_dir`` and its single file to ``output_dir``.

    Returns ``output_dir``, which then holds exactly one data file. With
    ``output_dir`` None only the parts are written (clicks under
    ``branch=0``, visits under ``branch=1``) and ``parts_dir`` is returned:
    the choice for exports too large to be written by one task.
    """
    sep = options.dialect.line_terminator
    lines = interaction_lines(clicks_parsed, visits_parsed, options)
    write_text_overwrite(lines, parts_dir, sep, partition_by=["branch"])
    if output_dir is None:
        return parts_dir
    return consolidate_text(spark, parts_dir, output_dir, order_by="branch", line_sep=sep)


def interaction_export(
    spark: SparkSession,
    click_logs: str | Sequence[str] | DataFrame,
    parts_dir: str,
    output_dir: str | None,
    visit_logs: str | Sequence[str] | DataFrame | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> str:
    """The export over access logs.

    ``click_logs`` and ``visit_logs`` are paths or globs (plain and gzip files
    may share one pattern) or DataFrames of lines; ``visit_logs`` defaults to
    the click input, which is then read and parsed once.
    """
    same = visit_logs is None or visit_logs is click_logs or (
        not isinstance(visit_logs, DataFrame)
        and not isinstance(click_logs, DataFrame)
        and _as_list(visit_logs) == _as_list(click_logs)
    )
    clicks = parse_access_lines(log_lines(spark, click_logs), layout=options.layout)
    visits = None if same else parse_access_lines(log_lines(spark, visit_logs), layout=options.layout)
    return export_interactions(spark, clicks, parts_dir, output_dir, visits, options)


def export_branch(
    parsed: DataFrame,
    output_dir: str,
    branch: str,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> str:
    """One branch of the export alone (``"clicks"`` or ``"visits"``) as a CSV folder."""
    o = options
    time_args = (o.in_time_pattern, o.out_time_pattern, o.missing)
    if branch == "clicks":
        rows = click_interactions(parsed, o.click_tag, o.click_marker, *time_args)
    elif branch == "visits":
        rows = project_interactions(parsed, o.visit_tag, *time_args)
    else:
        raise ValueError(f"branch must be 'clicks' or 'visits', not {branch!r}")
    lines = render_csv_rows(rows, INTERACTION_COLUMNS, o.dialect)
    return write_text_overwrite(lines, output_dir, o.dialect.line_terminator)


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
