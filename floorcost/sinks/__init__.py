"""Sinks that write results atomically, so readers never see a partial write."""

from floorcost.sinks.tables import KeyedTable, SnapshotTable
from floorcost.sinks.versions import Versions

__all__ = ["KeyedTable", "SnapshotTable", "Versions"]
