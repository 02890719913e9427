"""Sources and sinks: declared-schema table reads, lookup checks, table and CSV writers."""

from cohortspark.sources.tables import SCHEMAS, SourceTables, read_table
from cohortspark.sources.lookups import (
    LOOKUP_KEYS,
    checked_broadcast,
    duplicate_lookup_keys,
    read_csv_lookup,
    require_unique_lookups,
)

__all__ = [
    "SCHEMAS",
    "SourceTables",
    "read_table",
    "LOOKUP_KEYS",
    "checked_broadcast",
    "duplicate_lookup_keys",
    "read_csv_lookup",
    "require_unique_lookups",
]
