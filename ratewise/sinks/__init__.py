"""Text sinks: delimited part files with no header or quoting, and ordered report lines."""

from ratewise.sinks.text import delimited_line, write_delimited, write_report_lines

__all__ = ["delimited_line", "write_delimited", "write_report_lines"]
