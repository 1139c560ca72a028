"""Streaming versions of the log jobs, driven by arriving log files."""

from logflow.streaming.jobs import (
    read_status_counts,
    start_click_report_stream,
    start_interaction_export_stream,
    start_status_counts_stream,
    stream_log_lines,
)
from logflow.streaming.windows import read_click_windows, start_click_windows_stream

__all__ = [
    "read_click_windows",
    "start_click_windows_stream",
    "read_status_counts",
    "start_click_report_stream",
    "start_interaction_export_stream",
    "start_status_counts_stream",
    "stream_log_lines",
]
