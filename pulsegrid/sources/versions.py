"""Partitioned tables that change by whole new versions of their partitions.

A change writes the touched partitions to a hidden folder, which then becomes a version of
the table by one rename. Readers take the newest version of each partition. A change
that stops at any moment therefore leaves the table as it was, and can simply be
repeated. One writer at a time changes a table.

Superseded versions stay in the table's folder, so its size grows with the changes. To be rid
of them, store ``current_rows`` as a new table.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsegrid.sources.sinks import _fs

_FOLDER = re.compile(r"version=(\d+)/([^/=]+=[^/]*)$")


def partition_folders(spark: SparkSession, table_path: str) -> dict[str, tuple[int, str]]:
    """The newest version and its folder for each partition, such as ``day=2031-03-02``."""
    fs, path, jvm = _fs(spark, table_path)
    newest: dict[str, tuple[int, str]] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, "version=*/*=*")) or []:
        folder = status.getPath().toString()
        version, partition = _FOLDER.search(folder).groups()
        newest[partition] = max(newest.get(partition, (0, "")), (int(version), folder))
    return newest


def write_version(rows: DataFrame, table_path: str, partition_by: str) -> None:
    """Replace the partitions that ``rows`` has rows for; all others stay as they are."""
    spark = rows.sparkSession
    staging = f"{table_path.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    rows.write.partitionBy(partition_by).parquet(staging)
    fs, path, jvm = _fs(spark, table_path)
    stored = [status.getPath().getName() for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, "version=*")) or []]
    version = 1 + max((int(name.partition("=")[2]) for name in stored), default=0)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(path, f"version={version}")):
        raise RuntimeError(f"could not make {staging} a version of {table_path}")


def current_rows(spark: SparkSession, table_path: str, schema: T.StructType,
                 partitions: list[str] | None = None) -> DataFrame:
    """The table's rows, or those of the given partitions only; no rows if none is stored.

    ``schema`` names the partition column too.
    """
    folders = [folder for partition, (_, folder) in partition_folders(spark, table_path).items()
               if partitions is None or partition in partitions]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_path).parquet(*folders).select(*schema.names)
