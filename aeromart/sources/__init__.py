"""Table I/O: declared schemas, stores, versioned tables and scratch space."""

from aeromart.sources.catalog_table import CatalogTable
from aeromart.sources.dump import read_dump
from aeromart.sources.schemas import SCHEMAS, SchemaError
from aeromart.sources.scratch import (
    ScratchTable,
    materialize,
    scratch_scope,
    scratch_tables,
)
from aeromart.sources.stores import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    Store,
    Target,
    open_target,
    open_target_folder,
)
from aeromart.sources.tables import Source, Tables, open_tables
from aeromart.sources.versioned import VersionedTable

__all__ = [
    "SCHEMAS",
    "CatalogStore",
    "CatalogTable",
    "ConnectorStore",
    "FolderStore",
    "SchemaError",
    "ScratchTable",
    "Source",
    "Store",
    "Tables",
    "Target",
    "VersionedTable",
    "materialize",
    "open_tables",
    "open_target",
    "open_target_folder",
    "read_dump",
    "scratch_scope",
    "scratch_tables",
]
