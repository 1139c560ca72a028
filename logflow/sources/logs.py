"""Reading access logs as text: rotated files, gzip files and the dated archive.

Logs are read with Spark's text source, one row per line, split on line
feeds only (a stray CR inside a user agent stays in its line). Plain and gzip
files can be mixed under one pattern: Hadoop picks the codec from the file
extension. A plain file is split into ranges read in parallel; a gzip file
cannot be split and is read by one task, so very large gzip files should be
repartitioned before heavy parsing (see :func:`read_gzip_log`).

Paths are Hadoop paths or globs under any file system URI (``file:``,
``hdfs:``, ``s3a:``...). A glob that matches no file raises ``PATH_NOT_FOUND``;
a folder read (:func:`read_log_tree`) with no matching file raises
``FileNotFoundError``: never an empty result.

Archive layout: ``<root>/yyyy/MM/dd/access/<host>/<file>``, one folder per day
and host; rotated files are named ``access.log-<date>-<epoch>[.gz]`` next to
the live ``access.log`` and ``error.log-…`` files.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.sources.staging import stored

# Only a line feed ends a line.
LINE_SEP = "\n"

# File-name pattern of rotated access logs, plain or gzip.
ROTATED_ACCESS_LOGS = "access.log-*"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_log_lines(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str = LINE_SEP
) -> DataFrame:
    """One ``value`` row per line of every file matching ``paths``."""
    return spark.read.option("lineSep", line_sep).text(_paths(paths))


def read_log_tree(
    spark: SparkSession,
    folder: str,
    name_pattern: str | None = None,
    line_sep: str = LINE_SEP,
) -> DataFrame:
    """Lines of every file under ``folder``, at any depth, whose name matches ``name_pattern``.

    The folder is listed recursively by Spark (in parallel once a level has
    many sub-folders), which is far cheaper than expanding a glob into
    thousands of file paths. Hidden files (``.`` or ``_`` prefix) are skipped.
    A folder holding no matching file is an error, like a glob that matches
    nothing.
    """
    reader = spark.read.option("lineSep", line_sep).option("recursiveFileLookup", "true")
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    df = reader.text(folder)
    if _matches_nothing(df):
        what = f"files named {name_pattern}" if name_pattern else "files"
        raise FileNotFoundError(f"no {what} under {folder}")
    return df


def _matches_nothing(df: DataFrame) -> bool:
    """True when a file scan lists no file at all.

    A scan with data has input partitions, known from planning alone. Only
    when there are none is the file list fetched, to tell a folder of empty
    files (a valid, empty input) from one without any match. Sessions whose
    DataFrames have no RDD (Spark Connect) go straight to the file list.
    """
    try:
        if df.rdd.getNumPartitions() > 0:
            return False
    except Exception:
        pass
    return not df.inputFiles()


def rotated_logs_pattern(root: str, name_pattern: str = ROTATED_ACCESS_LOGS) -> str:
    """Glob for files named ``name_pattern`` in every day and host folder of the archive."""
    return f"{root.rstrip('/')}/*/*/*/access/*/{name_pattern}"


def read_rotated_logs(
    spark: SparkSession, root: str, name_pattern: str = ROTATED_ACCESS_LOGS
) -> DataFrame:
    """Every rotated access log under ``root`` (plain or gzip), one row per line.

    The name pattern applies in every folder of the tree; live ``access.log``
    and ``error.log-…`` files are not matched.
    """
    return read_log_tree(spark, root, name_pattern)


def _day(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def archive_folder(root: str, day: dt.date | str, host: str | None = None) -> str:
    """The archive folder of one day and host, or of the whole day when ``host`` is None."""
    d = _day(day)
    folder = f"{root.rstrip('/')}/{d:%Y}/{d:%m}/{d:%d}/access"
    return f"{folder}/{host}" if host else folder


def read_archive_day(
    spark: SparkSession, root: str, day: dt.date | str, host: str | None = None
) -> DataFrame:
    """All files one host (or every host) wrote for one day, whatever their name.

    Selection is by folder alone; the times inside lines play no part. A
    missing folder, or one without files, is an error.
    """
    return read_log_tree(spark, archive_folder(root, day, host))


def read_archive_range(
    spark: SparkSession, root: str, days: Sequence[dt.date | str], hosts: Sequence[str]
) -> DataFrame:
    """All files that the given hosts wrote for the given days: ``log_day``, ``host`` and ``value``.

    Selection is by folder alone. A day and host without files add nothing,
    and naming one twice changes nothing; a selection without any file raises
    ``PATH_NOT_FOUND``.
    """
    day_folders = ",".join(sorted({f"{_day(day):%Y/%m/%d}" for day in days}))
    host_folders = ",".join(sorted({re.sub(r"([\\*?\[\]{},])", r"\\\1", host) for host in hosts}))
    lines = read_log_lines(spark, f"{root.rstrip('/')}/{{{day_folders}}}/access/{{{host_folders}}}/*")
    folder = F.split(F.col("_metadata.file_path"), "/")
    day = F.concat_ws("-", *(F.element_at(folder, i) for i in (-6, -5, -4)))
    return lines.select(day.cast("date").alias("log_day"), file_host().alias("host"), "value")


def file_host() -> Column:
    """The host that wrote a line, over the rows of a text read: the folder that holds the file."""
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))


def read_gzip_log(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Lines of one gzip-compressed log.

    A gzip file is read by a single task. Pass ``partitions`` to spread the
    lines round-robin over that many partitions so that the parsing after
    this read runs in parallel.
    """
    df = read_log_lines(spark, path)
    return df.repartition(partitions) if partitions else df


def log_lines(spark: SparkSession, logs: str | Sequence[str] | DataFrame) -> DataFrame:
    """``logs`` as lines: a DataFrame of lines is used as it is, paths or globs are read."""
    return logs if isinstance(logs, DataFrame) else read_log_lines(spark, logs)


def numbered_lines(
    spark: SparkSession, logs: str | Sequence[str] | DataFrame, content: Column | None = None
) -> DataFrame:
    """Every line with its file and its position there: ``_file`` (URI), ``line_no`` (from 1), ``value``.

    ``content`` is what to keep of a line as ``value``, by default its text. Jobs
    that need only a part of the lines, or a field, give an expression over
    ``value`` that is null or short elsewhere, so that the logs aren't stored whole.

    Spark's text source does not number lines, and how it cuts files into
    ranges may change from one scan to the next. So the logs are read once, and
    each line is stored with the range it came from and a row index that grows
    along the range. Ranges are counted from those stored rows: only the table
    of ranges is shuffled, never the lines. The stored lines can be read by
    many tasks, also those of a large gzip file.

    ``logs`` is paths or globs, or a DataFrame straight from a text read
    (such as :func:`read_rotated_logs`), whose file metadata is used.
    """
    lines = stored(
        log_lines(spark, logs).select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
            (F.col("value") if content is None else content).alias("value"),
        )
    )
    counts = lines.groupBy("_file", "_block").agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    ranges = counts.select("_file", "_block", (before + 1 - F.col("_first")).alias("_shift"))
    return lines.join(ranges, ["_file", "_block"]).select(
        "_file", (F.col("_rid") + F.col("_shift")).alias("line_no"), "value"
    )


def read_lines_with_position(
    spark: SparkSession,
    logs: str | Sequence[str] | DataFrame,
    root: str | None = None,
    content: Column | None = None,
) -> DataFrame:
    """Lines with the file they come from and their 1-based position in it (:func:`numbered_lines`).

    Columns: ``path`` (relative to ``root`` when given, else the file URI),
    ``line_no`` and ``value``.
    """
    return numbered_lines(spark, logs, content).select(relative_path(F.col("_file"), root).alias("path"), "line_no", "value")


def relative_path(file_uri: Column, root: str | None) -> Column:
    """The part of a file URI below ``root``, decoded; the URI itself when ``root`` is None or elsewhere."""
    if root is None:
        return file_uri
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/")
    # A plus sign stands for itself in a path, unlike in a query string.
    path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    below = F.regexp_extract(path, "(?s)^[^/]*(?://[^/]*)?" + re.escape(root_path) + "/(.*)$", 1)
    return F.when(below != "", below).otherwise(file_uri)
