"""Readers for the stored tables and for raw text that needs repair."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
