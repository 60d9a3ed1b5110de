"""Inputs and outputs: declared schemas, table readers and file/database I/O."""

from tidemark.sources.schemas import SCHEMAS, schema_of
from tidemark.sources.tables import read_table, write_table

__all__ = ["SCHEMAS", "schema_of", "read_table", "write_table"]
