"""Outputs: the CSV manifest writer and day-partitioned tables."""

from callscope.sinks.csv_manifest import CsvRun, header_record, number_rows, run_folder, write_manifest_csv
from callscope.sinks.day_table import publish_days, quarantine, read_days, read_published

__all__ = [
    "CsvRun",
    "header_record",
    "number_rows",
    "publish_days",
    "quarantine",
    "read_days",
    "read_published",
    "run_folder",
    "write_manifest_csv",
]
