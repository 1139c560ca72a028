"""Column-level functions: log times, subscriber numbers and CSV fields."""

from logflow.functions.csv import (
    EXPORT_DIALECT,
    CsvDialect,
    Quoting,
    csv_line,
    encode_field,
    field_text,
    quote_all,
    quote_minimal,
    quote_none,
    quote_nonnumeric,
)
from logflow.functions.logtime import (
    LOG_TIME_PATTERN,
    UTC_TIME_PATTERN,
    format_log_time_sql,
    log_time_utc,
    reformat_log_time,
    register_format_log_time,
)
from logflow.functions.subscriber import MISSING, has_number, resolve_mobile_number

__all__ = [
    "EXPORT_DIALECT",
    "LOG_TIME_PATTERN",
    "MISSING",
    "UTC_TIME_PATTERN",
    "CsvDialect",
    "Quoting",
    "csv_line",
    "encode_field",
    "field_text",
    "format_log_time_sql",
    "has_number",
    "log_time_utc",
    "quote_all",
    "quote_minimal",
    "quote_none",
    "quote_nonnumeric",
    "reformat_log_time",
    "register_format_log_time",
    "resolve_mobile_number",
]
