"""Writers: JSON records, text lines and versioned Parquet tables, each with a save mode."""
from ledgerflow.sinks.versioned import Published, VersionedTable

__all__ = ["Published", "VersionedTable"]
