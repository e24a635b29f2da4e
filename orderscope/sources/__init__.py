"""Reading source exports, landing them as text with lineage, and storing
layer tables (raw, cleaned, star) with full-overwrite semantics."""
from orderscope.sources.tables import SOURCE_TABLES, read_csv_sources, read_sources

__all__ = [
    "SOURCE_TABLES",
    "read_csv_sources",
    "read_sources",
]
