"""Log request times: parse the access-log time and print it in UTC.

An access log writes each request time in the writing host's local zone with
its UTC offset, e.g. ``07/Mar/2016:02:54:59 -0300``. Downstream consumers want
one zone, so the time is re-printed as the UTC instant ``2016-03-07 05:54:59``.

The result never depends on the session time zone: the instant is turned into
epoch seconds and added to the UTC epoch as a ``TIMESTAMP_NTZ``, which prints
without any zone conversion. Text that is not a valid time (unpadded day,
impossible date such as 30 February, ISO strings, junk) gives null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Time layout written by nginx in access logs: day/month-name/year:time offset.
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"

# Layout of the normalized output; this is also how Spark prints a
# TIMESTAMP_NTZ with whole seconds, so the default needs no formatter.
UTC_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

_EPOCH_NTZ = "1970-01-01 00:00:00"

# English month abbreviations as nginx writes them; Spark's parser alone would
# also take other letter cases.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_time_utc(c: Column | str, in_pattern: str = LOG_TIME_PATTERN) -> Column:
    """The instant named by a log time, as a UTC ``TIMESTAMP_NTZ`` (null if unreadable)."""
    text = _col(c)
    parsed = F.try_to_timestamp(text, F.lit(in_pattern))
    if in_pattern == LOG_TIME_PATTERN:
        parsed = F.when(F.substring(text, 4, 3).isin(*MONTHS), parsed)
    seconds = F.unix_seconds(parsed)
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def reformat_log_time(
    c: Column | str,
    in_pattern: str = LOG_TIME_PATTERN,
    out_pattern: str = UTC_TIME_PATTERN,
) -> Column:
    """Re-print a log time as UTC text; null when the text is not a real time.

    With the default ``out_pattern`` the result is exact in every session
    zone. Another ``out_pattern`` goes through ``date_format``, which prints
    the UTC wall clock through the session zone; set the session zone to UTC
    when using one.
    """
    utc = log_time_utc(c, in_pattern)
    if out_pattern == UTC_TIME_PATTERN:
        return utc.cast("string")
    return F.date_format(utc, out_pattern)


def format_log_time_sql(arg: str, in_pattern: str = LOG_TIME_PATTERN) -> str:
    """The SQL expression of :func:`reformat_log_time` applied to ``arg``."""
    pattern = in_pattern.replace("'", "''")
    parsed = f"try_to_timestamp({arg}, '{pattern}')"
    if in_pattern == LOG_TIME_PATTERN:
        months = ", ".join(f"'{m}'" for m in MONTHS)
        parsed = f"CASE WHEN substring({arg}, 4, 3) IN ({months}) THEN {parsed} END"
    return f"CAST(timestampadd(SECOND, unix_seconds({parsed}), TIMESTAMP_NTZ'{_EPOCH_NTZ}') AS STRING)"


def register_format_log_time(
    spark: SparkSession,
    name: str = "format_log_time",
    in_pattern: str = LOG_TIME_PATTERN,
) -> str:
    """Make the time conversion callable from SQL as ``name(text)``.

    It is registered as a temporary SQL function, so it is inlined into the
    query plan like any built-in expression: no Python worker runs per row.
    Returns the name it was registered under.
    """
    body = format_log_time_sql("s", in_pattern)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN {body}"
    )
    return name
