"""Typed reads of the auction tables, ingestion and table schemas."""

from gavel.sources.schemas import RAW_SCHEMAS, TABLE_NAMES
from gavel.sources.tables import AuctionTables, load_tables, read_table

__all__ = ["RAW_SCHEMAS", "TABLE_NAMES", "AuctionTables", "load_tables", "read_table"]
