"""SQL over parsed logs: the table ``logs`` and the reports written against it.

Given a folder, the parsed rows are written there as Parquet first, and every
statement over ``logs`` reads that folder, not the log files. Without one, each
statement reads and parses the logs as they are then.

The reports are plain Spark SQL. The log time conversion is a temporary SQL
function, inlined into the plan like a built-in.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from logflow.functions.logtime import register_format_log_time
from logflow.operators.parsing import COMBINED_WITH_SUBSCRIBER, LineLayout, parse_access_lines

LOGS_TABLE = "logs"

# Identified ad clicks with a method, times in UTC. The identity test is the
# strict one, under SQL logic: a null number makes it unknown and drops the row.
CLICK_REPORT_SQL = """
SELECT format_log_time(date_time) AS event_time,
       CASE WHEN msisdn = '-' THEN xcall ELSE msisdn END AS mobile_number,
       user_agent,
       url,
       'C' AS event_tag
FROM logs
WHERE (msisdn <> '-' OR xcall <> '-')
  AND verb IS NOT NULL
  AND instr(url, 'ck.php') > 0
"""

# Requests per method and status, listed by method. count(response_code)
# skips null statuses, so a null-status group shows 0.
STATUS_REPORT_SQL = """
SELECT verb, response_code, count(response_code) AS requests
FROM logs
WHERE verb IS NOT NULL
GROUP BY verb, response_code
ORDER BY verb, response_code
"""


def register_logs(
    spark: SparkSession,
    parsed: DataFrame,
    name: str = LOGS_TABLE,
    storage_level: StorageLevel | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Expose parsed rows as the temporary view ``name``.

    With ``store_dir``, the rows are written to that folder as Parquet,
    replacing what an earlier run left there, and the view reads the folder.
    ``storage_level`` caches them instead. Spark then uses the cached rows for
    every later query with the same plan, which misses files that have arrived
    since; call ``release_logs`` before such queries.

    A table registered earlier under the same name is released first, so
    re-registering does not pile up cached copies.
    """
    if spark.catalog.tableExists(name) and spark.catalog.isCached(name):
        spark.catalog.uncacheTable(name)
    table = parsed
    if store_dir is not None:
        parsed.write.mode("overwrite").parquet(store_dir)
        table = spark.read.schema(parsed.schema).parquet(store_dir)
    elif storage_level is not None:
        table = parsed.persist(storage_level)
    table.createOrReplaceTempView(name)
    return table


def release_logs(spark: SparkSession, name: str = LOGS_TABLE) -> None:
    """Drop the kept rows and the view of a logs table registered earlier."""
    if spark.catalog.tableExists(name):
        if spark.catalog.isCached(name):
            spark.catalog.uncacheTable(name)
        spark.catalog.dropTempView(name)


def register_parsed_logs(
    spark: SparkSession,
    lines: DataFrame,
    name: str = LOGS_TABLE,
    layout: LineLayout = COMBINED_WITH_SUBSCRIBER,
    storage_level: StorageLevel | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Parse raw lines and expose them as the SQL table ``name``."""
    return register_logs(spark, parse_access_lines(lines, layout=layout), name, storage_level, store_dir)


def click_report(spark: SparkSession, table: str = LOGS_TABLE) -> DataFrame:
    """The click report over an already registered logs table."""
    register_format_log_time(spark)
    return spark.sql(CLICK_REPORT_SQL.replace("FROM logs", f"FROM {table}"))


def status_report(spark: SparkSession, table: str = LOGS_TABLE) -> DataFrame:
    """The per-method, per-status report over an already registered logs table."""
    return spark.sql(STATUS_REPORT_SQL.replace("FROM logs", f"FROM {table}"))


def click_report_sql(spark: SparkSession, lines: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Parse ``lines``, expose them as ``logs`` (kept in ``store_dir`` if given) and run the click report."""
    register_parsed_logs(spark, lines, store_dir=store_dir)
    return click_report(spark)


def status_report_sql(spark: SparkSession, lines: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Parse ``lines``, expose them as ``logs`` (kept in ``store_dir`` if given) and run the status report."""
    register_parsed_logs(spark, lines, store_dir=store_dir)
    return status_report(spark)
