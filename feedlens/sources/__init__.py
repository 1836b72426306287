"""Reading the network tables and writing results."""

from feedlens.sources.tables import (
    SCHEMAS,
    TABLES,
    MissingColumnError,
    Network,
    conform,
    load_table,
    struct_type,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "TABLES",
    "MissingColumnError",
    "Network",
    "conform",
    "load_table",
    "struct_type",
    "table_path",
]
