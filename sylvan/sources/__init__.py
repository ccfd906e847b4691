"""Readers with declared schemas, and table writers."""

from sylvan.sources.schemas import SCHEMAS, schema_of
from sylvan.sources.readers import read_delimited, read_table, stack_layers, table_path
from sylvan.sources.sinks import write_partitioned, write_table

__all__ = ["SCHEMAS", "schema_of", "read_table", "table_path", "read_delimited",
           "stack_layers", "write_table", "write_partitioned"]
