"""Readers, declared schemas and file sinks."""

from cohortlens.sources.tables import (
    CATALOG_SCHEMA,
    EVENTS_SCHEMA,
    USERS_SCHEMA,
    Tables,
    load_events,
    load_users,
    read_catalog,
    read_events,
    read_table,
    read_users,
    table_path,
)

__all__ = [
    "CATALOG_SCHEMA",
    "EVENTS_SCHEMA",
    "USERS_SCHEMA",
    "Tables",
    "load_events",
    "load_users",
    "read_catalog",
    "read_events",
    "read_table",
    "read_users",
    "table_path",
]
