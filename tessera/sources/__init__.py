"""Readers: stored tables and directories of raw files."""

from tessera.sources.files import (
    scan_csv_header,
    scan_file_listing,
    scan_image_windows,
    scan_images,
    scan_text_lines,
    scan_whole_files,
)
from tessera.sources.tables import read_table, range_source

__all__ = [
    "read_table",
    "range_source",
    "scan_csv_header",
    "scan_file_listing",
    "scan_image_windows",
    "scan_images",
    "scan_text_lines",
    "scan_whole_files",
]
