"""Jobs over stored access-log lines (the ``access_lines`` table).

These jobs take the text of every stored line, whatever file it came from,
and parse, store, expose or export it. Jobs that write take their output
locations as arguments and return what a reader of those locations gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logflow.functions.csv import EXPORT_DIALECT, Quoting
from logflow.operators.csv_encoding import render_csv_rows
from logflow.operators.parsing import PARSED_COLUMNS, parse_access_lines
from logflow.plans.sql_reports import LOGS_TABLE, register_logs
from logflow.sinks.text import consolidate_text, read_text_output, write_text_overwrite
from logflow.sources.tables import access_line_values

MINIMAL_DIALECT = EXPORT_DIALECT.with_quoting(Quoting.MINIMAL)


def parsed_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line that fits the access-log layout, split into fields."""
    return parse_access_lines(access_line_values(spark, tables_dir))


def sql_over_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the stored lines, expose them as the SQL table ``logs`` and select it.

    After this, any statement run through ``spark.sql`` can use ``logs``. Each
    statement reads and parses the lines as they are then; many statements over
    the same rows are faster over a table that ``store_parsed_logs`` wrote.
    """
    register_logs(spark, parsed_access_lines(spark, tables_dir))
    return spark.sql(f"SELECT * FROM {LOGS_TABLE}")


def store_parsed_logs(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Parse the stored lines once and write the rows as a Parquet table at ``store_dir``.

    A rerun replaces the stored rows. The returned DataFrame reads the
    stored table, not the lines.
    """
    parsed = parsed_access_lines(spark, tables_dir)
    parsed.write.mode("overwrite").parquet(store_dir)
    return spark.read.parquet(store_dir).select(*PARSED_COLUMNS)


def parsed_logs_csv(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """All parsed rows as a CSV folder with minimal quoting; returns the lines written."""
    lines = render_csv_rows(parsed_access_lines(spark, tables_dir), PARSED_COLUMNS, MINIMAL_DIALECT)
    write_text_overwrite(lines, output_dir)
    return read_text_output(spark, output_dir)


def write_lines_overwrite(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Every stored line written as text files into ``output_dir``, replacing it; read back."""
    write_text_overwrite(access_line_values(spark, tables_dir), output_dir)
    return read_text_output(spark, output_dir)


def write_lines_single_file(
    spark: SparkSession, tables_dir: str, parts_dir: str, output_dir: str
) -> DataFrame:
    """Every stored line written as parts, then consolidated into one file; read back.

    The parts stay in ``parts_dir``; ``output_dir`` holds exactly one data file.
    """
    write_text_overwrite(access_line_values(spark, tables_dir), parts_dir)
    consolidate_text(spark, parts_dir, output_dir)
    return read_text_output(spark, output_dir)


# --- expected rows, in DuckDB SQL -------------------------------------------

_LINE_RE = (
    r'^(\S+) \S+ \S+ \[([^\]]+)\] "([^"]*)" (\d{3}) (\S+) "([^"]*)" "(.*)" "([^"]*)" "([^"]*)"$'
)
_REQUEST_RE = r"^([A-Z]+) (\S+) HTTP/\S+$"
_GROUPS = (
    "remote_addr", "date_time", "request", "response_code", "bytes_sent",
    "referer", "user_agent", "msisdn", "xcall",
)


def parsed_lines_sql(lines_sql: str, keep: tuple[str, ...] = ()) -> str:
    """SQL parsing the ``value`` column of ``lines_sql`` into the parsed-log columns.

    ``keep`` names columns of ``lines_sql`` carried in front of the parsed ones.
    """
    groups = ", ".join(f"regexp_extract(value, '{_LINE_RE}', {i + 1}) AS {n}" for i, n in enumerate(_GROUPS))
    request_ok = f"regexp_matches(request, '{_REQUEST_RE}')"
    carried = "".join(f"{k}, " for k in keep)
    return (
        f"SELECT {carried}remote_addr, date_time, "
        f"CASE WHEN {request_ok} THEN regexp_extract(request, '{_REQUEST_RE}', 1) END AS verb, "
        f"CASE WHEN {request_ok} THEN regexp_extract(request, '{_REQUEST_RE}', 2) END AS url, "
        "response_code, bytes_sent, referer, user_agent, msisdn, xcall FROM ("
        f"SELECT {carried}{groups} FROM ({lines_sql}) WHERE regexp_matches(value, '{_LINE_RE}'))"
    )


def unparsed_lines_filter_sql() -> str:
    return f"NOT regexp_matches(value, '{_LINE_RE}')"


PARSED_ACCESS_LINES_EXPECTED_SQL = parsed_lines_sql("SELECT value FROM access_lines")
