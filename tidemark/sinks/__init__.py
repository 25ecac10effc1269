"""Sinks: plain text folders, headerless CSV lines and fan-out to several named targets."""

from tidemark.sinks.files import csv_lines, fan_out, materialize, write_csv_lines, write_text

__all__ = ["csv_lines", "fan_out", "materialize", "write_csv_lines", "write_text"]
