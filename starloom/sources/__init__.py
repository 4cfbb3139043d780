"""Sources and sinks: declared-schema reads, CSV scans, manifest extraction, JDBC export."""

from starloom.sources.csv import NULL_TOKENS, read_csv_table
from starloom.sources.manifest import Extracted, extract_sources
from starloom.sources.tables import (
    bind_by_name,
    read_source,
    read_source_dir,
    read_sources,
    source_paths,
)

__all__ = [
    "NULL_TOKENS",
    "Extracted",
    "bind_by_name",
    "extract_sources",
    "read_csv_table",
    "read_source",
    "read_source_dir",
    "read_sources",
    "source_paths",
]
