"""Reading exported billing tables with fixed schemas, and writing job outputs."""

from billforge.sources.tables import TABLE_NAMES, Tables, read_table

__all__ = ["TABLE_NAMES", "Tables", "read_table"]
