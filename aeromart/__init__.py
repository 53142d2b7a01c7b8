"""Airline operations analytics on PySpark: a daily airport mart and its supporting jobs."""

from aeromart.session import build_session
from aeromart.sources import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    Tables,
    open_tables,
    read_dump,
)

__all__ = [
    "CatalogStore",
    "ConnectorStore",
    "FolderStore",
    "Tables",
    "build_session",
    "open_tables",
    "read_dump",
]
