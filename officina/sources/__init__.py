"""Reading and writing the network tables with their declared types."""

from .schemas import NETWORK_TABLES, SCHEMAS
from .tables import Tables, load_tables, read_table, table_path, tables_from_frames

__all__ = ["NETWORK_TABLES", "SCHEMAS", "Tables", "load_tables", "read_table",
           "table_path", "tables_from_frames"]
