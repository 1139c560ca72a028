"""Tables kept in a folder as ``<name>.parquet``.

The log pipeline keeps three tables side by side:

* ``log_files``: one row per file of the archive (path, host, day, kind,
  compression, rotation time);
* ``access_lines``: one row per line of those files (file id, 1-based line
  number, text);
* ``log_records``: records another parser already split into fields, with
  the same columns as a parsed access log plus ``record_id``. A record may be
  delivered twice; copies share their ``record_id`` and are equal.

Reads are plain Parquet scans, so filters and column selections made later
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_RECORD_COLUMNS = (
    "record_id",
    "remote_addr",
    "date_time",
    "verb",
    "url",
    "response_code",
    "bytes_sent",
    "referer",
    "user_agent",
    "msisdn",
    "xcall",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parser records, columns in table order."""
    return read_table(spark, tables_dir, "log_records").select(*LOG_RECORD_COLUMNS)


def access_line_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every stored access-log line, as a ``value`` column."""
    return read_table(spark, tables_dir, "access_lines").select("value")
