"""Late lines: requests written after a later request of the same file.

A log line is late when its request time (UTC) is earlier than the latest time
of any line written before it in the same file, by more than a tolerance.
Hosts write lines in arrival order, so late lines show how far event time runs
behind write order: the slack a stream's watermark must allow for. Lines with
an unreadable time are left out and do not move the latest time.

A window over whole files would put a large file into one task. Instead the
running maximum is taken per chunk of ``CHUNK_LINES`` lines, and the maximum of
the earlier chunks of the same file comes from a table of one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.functions.logtime import LOG_TIME_PATTERN, log_time_utc
from logflow.operators.parsing import COMBINED_WITH_SUBSCRIBER, LineLayout
from logflow.sources.logs import numbered_lines, relative_path

LATE_LINE_COLUMNS = ("path", "line_no", "event_time", "latest_before", "seconds_late")
CHUNK_LINES = 1_000_000


def late_lines(
    spark: SparkSession,
    logs: str | Sequence[str] | DataFrame,
    root: str | None = None,
    tolerance_seconds: int = 0,
    layout: LineLayout = COMBINED_WITH_SUBSCRIBER,
    in_pattern: str = LOG_TIME_PATTERN,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Lines more than ``tolerance_seconds`` earlier than the latest earlier line of their file.

    Columns: ``path`` (relative to ``root`` when given), ``line_no``,
    ``event_time`` and ``latest_before`` (UTC text) and ``seconds_late``.
    """
    time = F.regexp_extract("value", layout.java_line_pattern, layout.groups.index("date_time") + 1)
    timed = numbered_lines(spark, logs, log_time_utc(time, in_pattern)).where("value IS NOT NULL").select(
        "_file", "line_no", F.floor((F.col("line_no") - 1) / chunk_lines).alias("_chunk"), F.col("value").alias("_ts")
    )
    before = Window.partitionBy("_file", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier_chunks = Window.partitionBy("_file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = timed.groupBy("_file", "_chunk").agg(F.max("_ts").alias("_max"))
    carried = chunks.select("_file", "_chunk", F.max("_max").over(earlier_chunks).alias("_carry"))
    late = (
        timed.withColumn("_run", F.max("_ts").over(before))
        .join(carried, ["_file", "_chunk"])
        .withColumn("_latest", F.greatest("_run", "_carry"))
        .withColumn("seconds_late", F.timestamp_diff("SECOND", F.col("_ts"), F.col("_latest")))
        .where(F.col("seconds_late") > F.lit(tolerance_seconds))
    )
    return late.select(
        relative_path(F.col("_file"), root).alias("path"),
        "line_no",
        F.col("_ts").cast("string").alias("event_time"),
        F.col("_latest").cast("string").alias("latest_before"),
        "seconds_late",
    )
