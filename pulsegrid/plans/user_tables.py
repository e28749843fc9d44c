"""Stored tables whose rows follow from all that a user has ever sent.

Batches may arrive in any order. Each is kept under its own id, so a repeated batch
replaces itself, and the rows of its users are then derived anew from everything
received. The rows of all others stay as stored. Users are dealt into buckets, and a
merge reads and rewrites only those it touches, as new versions
(:mod:`pulsegrid.sources.versions`): a merge that stops at any moment loses
nothing and can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.plans.incremental import USER_BUCKETS, user_bucket
from pulsegrid.sources.versions import current_rows, write_version


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])


def merge_batch(batch: DataFrame, table_dir: str, batch_id: int, schema: T.StructType,
                derive: Callable[[DataFrame], DataFrame], buckets: int = USER_BUCKETS) -> None:
    """Add a batch of rows with an ``id`` to the table in ``table_dir``.

    ``derive`` makes the table's rows, of the given schema, from all received rows of some
    users. ``buckets`` must stay the same for a table; a bucket should hold a few
    hundred megabytes at most.
    """
    spark = batch.sparkSession
    received = f"{table_dir}/received"
    (batch.withColumn("bucket", user_bucket("id", buckets)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{received}/batch_id={batch_id}"))
    sent = _with_bucket(batch.schema)
    users = (spark.read.schema(sent).parquet(f"{received}/batch_id={batch_id}")
             .select("bucket", F.col("id").alias("user")).distinct())
    # No more than there are buckets.
    touched = [row[0] for row in users.select("bucket").distinct().collect()]
    if not touched:
        return
    same_user = F.col("id").eqNullSafe(F.col("user"))
    users = users.drop("bucket")
    history = spark.read.schema(sent).parquet(received).where(F.col("bucket").isin(touched)).join(users, same_user, "left_semi")
    others = (current_rows(spark, f"{table_dir}/table", _with_bucket(schema), [f"bucket={b}" for b in touched])
              .join(users, same_user, "left_anti"))
    derived = derive(history.select(*batch.columns)).withColumn("bucket", user_bucket("id", buckets))
    write_version(others.unionByName(derived), f"{table_dir}/table", "bucket")


def stored_rows(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The table as it stands."""
    return current_rows(spark, f"{table_dir}/table", _with_bucket(schema)).drop("bucket")
