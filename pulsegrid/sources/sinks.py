"""Stored tables and CSV exports.

Tables are written as Parquet.  ``write_table_atomic`` first writes into a
staging folder next to the target and then renames it into place, so a
reader (or a restarted job) sees either the complete table or none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    With ``cluster_by``, rows are first range-partitioned on the partition
    columns followed by ``cluster_by``, so each task writes a contiguous run
    of partition folders (a few files per folder instead of one per task and
    folder) and sorts little.  The range bounds come from a sample and may
    fall inside one partition value, so a folder holding a large share of the
    rows is still spread over several tasks when ``cluster_by`` separates
    its rows.
    """
    if partition_by and cluster_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    # A full rewrite replaces all partitions, whatever the session's default is.
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # With its known schema, a table without rows or files can be read too.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, labels: list[str] | None = None) -> None:
    """Export with a header, NULL written as the text NULL and millisecond times.

    ``labels`` renames the columns in order, for dashboards that expect the
    original column names.
    """
    if labels:
        df = df.toDF(*labels)
    (df.write.mode("overwrite")
     .option("header", True)
     .option("nullValue", "NULL")
     .option("emptyValue", "")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSS")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write finished (its _SUCCESS marker)."""
    fs, hpath, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def write_table_atomic(df: DataFrame, path: str,
                       partition_by: list[str] | None = None) -> DataFrame:
    """Write a table so that it appears at ``path`` only once complete.

    The rows go to a staging folder created for this call; on success the
    folder is renamed to ``path``.  If ``path`` already holds a complete
    table it is kept and returned unchanged, so a restarted run skips it.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return spark.read.parquet(path)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    write_table(df, staging, partition_by)
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        raise RuntimeError(f"{path} exists but is incomplete; remove it to rebuild")
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise RuntimeError(f"could not move {staging} to {path}")
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one stream batch's rows as partition ``batch_id`` of a table.

    Rewriting the same batch replaces its partition, so appends driven by a
    stream stay exactly-once when a batch is replayed after a failure.
    """
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")


def newest_rows(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The latest version of each key in a table written batch by batch.

    A batch appends its rows under its own id and touches no others, so its cost
    doesn't grow with the table, and a stop while it writes loses nothing.
    """
    rows = spark.read.parquet(table_path)
    columns = [c for c in rows.columns if c != "batch_id"]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_newest"))
            .select("_newest.*"))


def write_csv_atomic(df: DataFrame, path: str, labels: list[str] | None = None) -> None:
    """CSV export that appears at ``path`` only once complete; skipped when a
    complete export is already there."""
    spark = df.sparkSession
    if is_complete(spark, path):
        return
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    write_csv(df, staging, labels)
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        raise RuntimeError(f"{path} exists but is incomplete; remove it to rebuild")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise RuntimeError(f"could not move {staging} to {path}")
