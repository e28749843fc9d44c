"""Inputs and outputs: typed table scans, raw CSV export lines, CSV files and
stored tables."""

from pulsegrid.sources.tables import TableSource, load_table

__all__ = ["TableSource", "load_table"]
