"""Reading inputs and writing published tables."""

from tokomart.sources.csv import read_csv_export, with_row_positions, write_csv
from tokomart.sources.export import read_export, read_table, table_path
from tokomart.sources.publish import Publisher, read_published

__all__ = [
    "Publisher",
    "read_csv_export",
    "read_export",
    "read_published",
    "read_table",
    "table_path",
    "with_row_positions",
    "write_csv",
]
