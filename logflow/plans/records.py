"""Jobs over parser records: rows another parser already split into fields.

Each job takes the folder holding the ``log_records`` table and returns a
DataFrame. Records may arrive twice (an identical copy with the same
``record_id``); jobs that report per record keep one row per ``record_id``.
As copies are equal rows, that is a ``distinct`` over the columns the job
needs: a hash aggregate that combines copies map-side before the shuffle, so
even a record copied very many times costs one row per map task on the wire.
(``dropDuplicates`` on the id alone would carry the other columns through
``first()``, which Spark can only run as a sort-based aggregate.) Jobs that
filter or project keep every copy, as the records arrived.

Beside each job, ``*_EXPECTED_SQL`` states its rows in plain SQL over the
same table (DuckDB dialect), for checking the job against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.csv import EXPORT_DIALECT, CsvDialect, Quoting
from logflow.functions.logtime import reformat_log_time as utc_time_of
from logflow.functions.logtime import register_format_log_time
from logflow.functions.subscriber import resolve_mobile_number as number_of
from logflow.operators import identity, interactions, reports
from logflow.operators.csv_encoding import encode_fields, render_csv_rows
from logflow.plans.sql_reports import click_report, register_logs
from logflow.plans.logs import write_status_csv
from logflow.sources.tables import LOG_RECORD_COLUMNS, log_records

# Fields encoded by the CSV field jobs, after record_id.
ENCODED_FIELDS = ("user_agent", "msisdn", "response_code", "bytes_sent")

# A caller-chosen dialect: semicolon, single quote, every field quoted.
SEMICOLON_DIALECT = CsvDialect(delimiter=";", quote="'", quoting=Quoting.ALL)


def _one_per_record(df: DataFrame) -> DataFrame:
    """One row per record: copies are equal rows, so a distinct over ``df``'s columns."""
    return df.distinct()


# --- expected rows, in DuckDB SQL -------------------------------------------

# UTC text of a log time, or null: the SQL twin of reformat_log_time.
_UTC_TIME = r"""CASE WHEN regexp_full_match(date_time,
      '\d\d/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
    THEN strftime(try_strptime(left(date_time, 20), '%d/%b/%Y:%H:%M:%S')
      - (CASE WHEN substr(date_time, 22, 1) = '-' THEN -1 ELSE 1 END)
        * to_minutes(CAST(substr(date_time, 23, 2) AS INTEGER) * 60
                     + CAST(substr(date_time, 25, 2) AS INTEGER)),
      '%Y-%m-%d %H:%M:%S') END"""

_LOOSE = "(msisdn IS DISTINCT FROM '-' OR (xcall IS DISTINCT FROM '-' AND verb IS NOT NULL))"
_STRICT = "((msisdn <> '-' OR xcall <> '-') AND verb IS NOT NULL)"
_CLICK = "coalesce(contains(url, 'ck.php'), false)"
_NUMBER = "CASE WHEN msisdn = '-' THEN xcall ELSE msisdn END"
_RECORDS = "(SELECT DISTINCT * FROM log_records)"
_INTERACTION = f"{_UTC_TIME} AS event_time, {_NUMBER} AS mobile_number, user_agent, url"


def _quoted_sql(c: str, q: str = '"') -> str:
    qq = q.replace("'", "''")
    return f"'{qq}' || replace(coalesce(CAST({c} AS VARCHAR), ''), '{qq}', '{qq}{qq}') || '{qq}'"


def _minimal_sql(c: str) -> str:
    v = f"coalesce({c}, '')"
    return (
        f"CASE WHEN contains({v}, chr(13)) OR contains({v}, chr(10)) OR contains({v}, '\"') "
        f"OR contains({v}, ',') THEN {_quoted_sql(c)} ELSE {v} END"
    )


def _none_sql(c: str) -> str:
    return f"replace(coalesce({c}, ''), ',', '\\,')"


def _nonnumeric_sql(c: str) -> str:
    v = f"coalesce({c}, '')"
    return (
        f"CASE WHEN regexp_full_match({v}, '(\\p{{Nd}}+(\\.\\p{{Nd}}*)?)?') "
        f"THEN {v} ELSE {_quoted_sql(c)} END"
    )


def _fields_sql(enc) -> str:
    cols = ", ".join(f"{enc(c)} AS {c}" for c in ENCODED_FIELDS)
    return f"SELECT record_id, {cols} FROM {_RECORDS}"


def _row_sql(q: str, sep: str) -> str:
    sep_sql = sep.replace("'", "''")
    joined = f" || '{sep_sql}' || ".join(_quoted_sql(c, q) for c in LOG_RECORD_COLUMNS)
    return f"SELECT record_id, {joined} AS value FROM {_RECORDS}"


def _status_sql() -> str:
    return (
        "SELECT verb, response_code, count(response_code) AS requests FROM log_records "
        "WHERE verb IS NOT NULL GROUP BY verb, response_code"
    )


# --- filters ----------------------------------------------------------------


def identified_loose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that identify a subscriber by the export job's rule, copies kept."""
    return identity.identified_loose(log_records(spark, tables_dir))


IDENTIFIED_LOOSE_EXPECTED_SQL = f"SELECT * FROM log_records WHERE {_LOOSE}"


def identified_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that identify a subscriber by the SQL report's rule, copies kept."""
    return identity.identified_strict(log_records(spark, tables_dir))


IDENTIFIED_STRICT_EXPECTED_SQL = f"SELECT * FROM log_records WHERE {_STRICT}"


def click_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose target holds the click marker, copies kept."""
    return identity.click_requests(log_records(spark, tables_dir))


CLICK_REQUESTS_EXPECTED_SQL = f"SELECT * FROM log_records WHERE {_CLICK}"


def identity_filter_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record the loose rule keeps and the strict rule drops."""
    rows = identity.identity_disagreement(log_records(spark, tables_dir))
    return _one_per_record(rows.select("record_id", "msisdn", "xcall", "verb"))


IDENTITY_FILTER_DISAGREEMENT_EXPECTED_SQL = (
    "SELECT DISTINCT record_id, msisdn, xcall, verb FROM log_records "
    f"WHERE {_LOOSE} AND NOT coalesce({_STRICT}, false)"
)


# --- scalar functions per record --------------------------------------------


def resolve_mobile_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record with its subscriber number (fallback when the main one is '-')."""
    rows = _one_per_record(log_records(spark, tables_dir).select("record_id", "msisdn", "xcall"))
    return rows.select("record_id", "msisdn", "xcall", number_of().alias("mobile_number"))


RESOLVE_MOBILE_NUMBER_EXPECTED_SQL = (
    f"SELECT record_id, msisdn, xcall, {_NUMBER} AS mobile_number FROM {_RECORDS}"
)


def reformat_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record with its request time re-printed in UTC (null if unreadable)."""
    rows = _one_per_record(log_records(spark, tables_dir).select("record_id", "date_time"))
    return rows.select("record_id", "date_time", utc_time_of("date_time").alias("event_time"))


REFORMAT_LOG_TIME_EXPECTED_SQL = f"SELECT record_id, date_time, {_UTC_TIME} AS event_time FROM {_RECORDS}"


def invalid_log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record whose request time cannot be read; it exports with an empty time."""
    rows = log_records(spark, tables_dir).where(utc_time_of("date_time").isNull())
    return _one_per_record(rows.select("record_id", "date_time"))


INVALID_LOG_TIMES_EXPECTED_SQL = (
    f"SELECT record_id, date_time FROM {_RECORDS} WHERE ({_UTC_TIME}) IS NULL"
)


def sql_format_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time conversion called by name from a SQL statement over the records."""
    _one_per_record(log_records(spark, tables_dir).select("record_id", "date_time")).createOrReplaceTempView(
        "record_times"
    )
    name = register_format_log_time(spark)
    return spark.sql(f"SELECT record_id, date_time, {name}(date_time) AS event_time FROM record_times")


SQL_FORMAT_LOG_TIME_EXPECTED_SQL = REFORMAT_LOG_TIME_EXPECTED_SQL


# --- interactions -----------------------------------------------------------


def project_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction rows of every identified record, copies kept."""
    return interactions.project_interactions(log_records(spark, tables_dir))


PROJECT_INTERACTIONS_EXPECTED_SQL = (
    f"SELECT {_INTERACTION}, 'C' AS event_tag FROM log_records WHERE {_LOOSE}"
)


def union_clicks_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click interactions followed by all interactions, every duplicate kept.

    Read once: identified records are exploded into their branches.
    """
    rows = interactions.tagged_interactions(log_records(spark, tables_dir))
    return rows.drop("branch")


UNION_CLICKS_VISITS_EXPECTED_SQL = (
    f"SELECT {_INTERACTION}, 'C' AS event_tag FROM log_records WHERE {_LOOSE} AND {_CLICK} "
    f"UNION ALL SELECT {_INTERACTION}, 'C' AS event_tag FROM log_records WHERE {_LOOSE}"
)


def records_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL click report over the records, exposed as the table ``logs``."""
    register_logs(spark, log_records(spark, tables_dir), storage_level=None)
    return click_report(spark)


RECORDS_CLICK_REPORT_EXPECTED_SQL = (
    f"SELECT {_INTERACTION}, 'C' AS event_tag FROM log_records "
    f"WHERE {_STRICT} AND contains(url, 'ck.php')"
)


# --- reports ----------------------------------------------------------------


def count_by_verb_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per method and status (null status its own group, counted as 0)."""
    return reports.count_by_verb_status(log_records(spark, tables_dir))


COUNT_BY_VERB_STATUS_EXPECTED_SQL = _status_sql()


def order_by_verb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-method, per-status counts in ascending method order."""
    return reports.verb_status_report(log_records(spark, tables_dir))


ORDER_BY_VERB_EXPECTED_SQL = _status_sql() + " ORDER BY verb, response_code"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 1, repeatable: bool = False) -> DataFrame:
    """The first ``n`` click records with a method, for a quick look."""
    clicks = identity.click_requests(log_records(spark, tables_dir)).where(F.col("verb").isNotNull())
    return reports.preview_rows(clicks, n, repeatable)


# --- CSV --------------------------------------------------------------------


def _encoded(spark: SparkSession, tables_dir: str, quoting: Quoting) -> DataFrame:
    rows = _one_per_record(log_records(spark, tables_dir).select("record_id", *ENCODED_FIELDS))
    return encode_fields(rows, ENCODED_FIELDS, EXPORT_DIALECT.with_quoting(quoting), keep=["record_id"])


def csv_quote_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four record fields as always-quoted CSV fields."""
    return _encoded(spark, tables_dir, Quoting.ALL)


CSV_QUOTE_ALL_EXPECTED_SQL = _fields_sql(_quoted_sql)


def csv_quote_minimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four record fields quoted only when they must be."""
    return _encoded(spark, tables_dir, Quoting.MINIMAL)


CSV_QUOTE_MINIMAL_EXPECTED_SQL = _fields_sql(_minimal_sql)


def csv_quote_none(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four record fields never quoted, each comma escaped with a backslash."""
    return _encoded(spark, tables_dir, Quoting.NONE)


CSV_QUOTE_NONE_EXPECTED_SQL = _fields_sql(_none_sql)


def csv_quote_nonnumeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four record fields, number-looking text bare and the rest quoted."""
    return _encoded(spark, tables_dir, Quoting.NONNUMERIC)


CSV_QUOTE_NONNUMERIC_EXPECTED_SQL = _fields_sql(_nonnumeric_sql)


def _rendered(spark: SparkSession, tables_dir: str, dialect: CsvDialect) -> DataFrame:
    rows = _one_per_record(log_records(spark, tables_dir))
    return render_csv_rows(rows, LOG_RECORD_COLUMNS, dialect, keep=["record_id"])


def csv_render_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as one CSV line in the export's dialect."""
    return _rendered(spark, tables_dir, EXPORT_DIALECT)


CSV_RENDER_ROWS_EXPECTED_SQL = _row_sql('"', ",")


def csv_custom_dialect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as one CSV line with ';' and single quotes."""
    return _rendered(spark, tables_dir, SEMICOLON_DIALECT)


CSV_CUSTOM_DIALECT_EXPECTED_SQL = _row_sql("'", ";")


def status_report_csv(spark: SparkSession, tables_dir: str, output_dir: str) -> str:
    """The per-method, per-status counts as one CSV file in method order, numbers bare."""
    return write_status_csv(reports.count_by_verb_status(log_records(spark, tables_dir)), output_dir)
