"""Spark analytics over road-crash records: persons, vehicles, charges, damages and licences."""

from crashlens.sources.tables import load_tables, load_tables_from

__all__ = ["load_tables", "load_tables_from"]
__version__ = "0.1.0"
