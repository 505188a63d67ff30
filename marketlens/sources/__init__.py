"""Sources and sinks: typed table reads, CSV loads and exports, partitioned appends."""

from marketlens.sources import storage, tables

__all__ = ["storage", "tables"]
