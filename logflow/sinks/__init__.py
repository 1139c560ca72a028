"""Sinks: text folders replaced on every run, and single-file delivery."""

from logflow.sinks.text import consolidate_text, read_text_output, write_single_file, write_text_overwrite

__all__ = ["consolidate_text", "read_text_output", "write_single_file", "write_text_overwrite"]
