"""Readers for run logs, catalog snapshots and source tables."""

from loadwright.sources.catalog import CATALOG_RELATIONS, Catalog, load_catalog, load_catalogs, union_snapshots
from loadwright.sources.tables import read_source, read_table

__all__ = [
    "CATALOG_RELATIONS",
    "Catalog",
    "load_catalog",
    "load_catalogs",
    "read_source",
    "read_table",
    "union_snapshots",
]
