"""Tables whose columns are declared before they are filled.

A declared table keeps its types whatever a query returns. Rows are inserted by
column position: names don't matter, values are cast to the declared types where that
loses nothing by kind (an integer into a wider one or a double), and any other type, such as
text for a number, stops the write before a row is stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def declare_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """An empty catalog table ``name`` with the columns of ``schema``, stored as Parquet at ``path``."""
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def append_by_position(rows: DataFrame, name: str) -> None:
    """Add rows to the table ``name``, first column to first column."""
    rows.write.insertInto(name)


def filled_table(rows: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """``rows`` by position as a declared table at ``path``, in place of what it held before.

    The catalog's entry lasts as long as the write; the files stay.
    """
    spark, name = rows.sparkSession, f"declared_{uuid.uuid4().hex}"
    declare_table(spark, name, schema, path)
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        # An external table: only the name goes.
        spark.sql(f"DROP TABLE {name}")
    return spark.read.schema(schema).parquet(path)
