"""Sources: access-log text files and the tables kept beside them."""

from logflow.sources.logs import (
    LINE_SEP,
    ROTATED_ACCESS_LOGS,
    archive_folder,
    numbered_lines,
    read_archive_day,
    read_archive_range,
    read_gzip_log,
    read_lines_with_position,
    read_log_lines,
    read_rotated_logs,
    rotated_logs_pattern,
)
from logflow.sources.tables import (
    LOG_RECORD_COLUMNS,
    access_line_values,
    log_records,
    read_table,
    table_path,
)

__all__ = [
    "LINE_SEP",
    "LOG_RECORD_COLUMNS",
    "ROTATED_ACCESS_LOGS",
    "access_line_values",
    "archive_folder",
    "log_records",
    "numbered_lines",
    "read_archive_day",
    "read_archive_range",
    "read_gzip_log",
    "read_lines_with_position",
    "read_log_lines",
    "read_rotated_logs",
    "read_table",
    "rotated_logs_pattern",
    "table_path",
]
