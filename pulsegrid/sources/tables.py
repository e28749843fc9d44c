"""Typed scans of the input tables.

Every table is read with its explicit schema, so a drifted file fails at scan
time instead of producing silently different types, and Parquet column
pruning and filter pushdown apply to every job built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schemas import INPUT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in ``tables_dir`` (``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class TableSource:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return load_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
