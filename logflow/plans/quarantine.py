"""Quarantine: set aside the lines that do not fit the layout, with their origin.

Instead of dropping unparsable lines silently, the job writes each of them
with the file it came from and its 1-based line number to a quarantine
table, and writes the parsed good lines to their own table. Bad lines plus
parsed lines account for every input line exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.operators.parsing import (
    COMBINED_WITH_SUBSCRIBER,
    LineLayout,
    fits_layout,
    parse_access_lines,
    unparsed_lines,
)
from logflow.sources.logs import read_lines_with_position

QUARANTINE_COLUMNS = ("path", "line_no", "value")


def quarantine_unparsed_lines(
    spark: SparkSession,
    logs: str | Sequence[str] | DataFrame,
    quarantine_dir: str,
    parsed_dir: str | None = None,
    root: str | None = None,
    layout: LineLayout = COMBINED_WITH_SUBSCRIBER,
) -> DataFrame:
    """Write bad lines to ``quarantine_dir`` (Parquet) and, when given, parsed
    good lines to ``parsed_dir``; both are replaced on every run.

    Both come from one read of the logs. Returns the quarantine table as stored.
    """
    only_bad = None if parsed_dir else F.when(~fits_layout("value", layout), F.col("value"))
    lines = read_lines_with_position(spark, logs, root, only_bad)
    bad = unparsed_lines(lines.where("value IS NOT NULL"), layout=layout).select(*QUARANTINE_COLUMNS)
    bad.write.mode("overwrite").parquet(quarantine_dir)
    if parsed_dir is not None:
        parse_access_lines(lines, layout=layout).write.mode("overwrite").parquet(parsed_dir)
    return spark.read.parquet(quarantine_dir).select(*QUARANTINE_COLUMNS)
