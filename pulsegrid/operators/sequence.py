"""Per-user sequence operators that stay balanced when one user is huge.

A window partitioned by user sends all of a user's rows to one task.  When a
single id can hold a large share of all rows (a shared device id), that task
becomes the straggler of the whole job.  ``previous_row`` therefore splits
each user's sequence into buckets (calendar days): the lag is taken inside
each (user, bucket) partition, and the first row of a bucket takes the last
row of the nearest earlier bucket from a per-bucket summary, which holds one
row per user and bucket and so stays small whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, user: str, bucket: Column, order_cols: list[str],
                 carry_cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row
    of the same user, in ascending ``order_cols`` order (NULL on the first).

    ``bucket`` must be non-decreasing along that order (e.g. the day of the
    ordering timestamp).  ``order_cols`` should make the order total over
    distinct rows so that tied rows are ordered the same way in both levels;
    rows that are equal in every ordering column are interchangeable.
    """
    tagged = df.withColumn("_bucket", bucket)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    inner = Window.partitionBy(user, "_bucket").orderBy(*order)
    row = F.struct(*[F.col(c).alias(c) for c in carry_cols])
    ranked = (tagged
              .withColumn("_prev", F.lag(row).over(inner))
              .withColumn("_first", F.row_number().over(inner) == 1))
    # The last row of each (user, bucket): the largest ordering key.  Struct
    # comparison orders NULL fields first, as the ascending window does.
    key = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order_cols)], row.alias("_row"))
    last = (tagged.groupBy(user, "_bucket").agg(F.max(key).alias("_last"))
            .withColumn("_prev_bucket_last",
                        F.lag("_last._row").over(Window.partitionBy(user).orderBy("_bucket")))
            .select(user, "_bucket", "_prev_bucket_last"))
    joined = ranked.join(last, [user, "_bucket"], "left")
    prev = F.when(F.col("_first"), F.col("_prev_bucket_last")).otherwise(F.col("_prev"))
    joined = joined.withColumn("_p", prev)
    for c in carry_cols:
        joined = joined.withColumn(prefix + c, F.col(f"_p.{c}"))
    return joined.drop("_bucket", "_prev", "_first", "_prev_bucket_last", "_p")


def rows_per_user(df: DataFrame, user: str, name: str, weight: str | None = None) -> DataFrame:
    """Add ``name``: the number of rows of the row's user (NULL for NULL users),
    each row counting ``weight`` times when a weight column is given.

    Counted with a partially aggregated ``groupBy`` and joined back, instead
    of an unordered window that would gather each user in one task.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(user).isNotNull()).groupBy(user).agg(n.cast("long").alias(name))
    return df.join(counts, [user], "left")


def last_known(df: DataFrame, user: str, bucket: Column, order_cols: list[str], value: str,
               name: str) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the user's rows up to and including this one.

    As in ``previous_row``, rows are ordered inside each (user, ``bucket``) only, and
    a summary with one row per user and bucket carries values from bucket to bucket.
    Rows that are equal in ``order_cols`` are in any order.
    """
    tagged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(user, "_bucket").orderBy(*order_cols)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = tagged.where(F.col(value).isNotNull())
    last = known.groupBy(user, "_bucket").agg(F.max_by(value, F.struct(*order_cols)).alias("_last"))
    before = Window.partitionBy(user).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (tagged.select(user, "_bucket").distinct().join(last, [user, "_bucket"], "left")
               .withColumn("_earlier", F.last("_last", ignorenulls=True).over(before)).drop("_last"))
    return (tagged.withColumn("_here", F.last(value, ignorenulls=True).over(upto))
            .join(earlier, [user, "_bucket"], "left")
            .withColumn(name, F.coalesce("_here", "_earlier")).drop("_bucket", "_here", "_earlier"))
