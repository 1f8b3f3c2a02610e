"""Readers and writers of the accident warehouse."""

from roadstar.sources.feed import MissingColumnError, read_feed, require_columns
from roadstar.sources.delimited import decode_records, file_headers
from roadstar.sources.warehouse import Warehouse, read_star_table

__all__ = [
    "MissingColumnError",
    "Warehouse",
    "decode_records",
    "file_headers",
    "read_feed",
    "read_star_table",
    "require_columns",
]
