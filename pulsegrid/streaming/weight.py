"""Streaming maintenance of the enriched weight log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.plans.incremental import USER_BUCKETS, user_bucket
from pulsegrid.plans.weight import ENRICHED_COLUMNS, enrich_weight_log
from pulsegrid.schemas import INPUT_SCHEMAS, STORED_WEIGHT_LOG
from pulsegrid.session import new_run_dir
from pulsegrid.sources.versions import current_rows, write_version
from pulsegrid.streaming.sources import run_until_caught_up, stream_table


def weight_log_change_stream(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None,
                             buckets: int = USER_BUCKETS,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep weight changes and log counts current as weigh-ins stream in.

    Every micro-batch is first stored as its own partition of the received
    log (a replayed batch replaces its earlier attempt).  The user buckets it
    touches are then re-enriched from all weigh-ins received so far, so a
    late weigh-in between two stored ones corrects its successor's change.
    """
    out = output_dir or new_run_dir(spark, "weight_log_change_stream")
    received = f"{out}/received"
    schema = INPUT_SCHEMAS["weight_log_info"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", user_bucket("id", buckets)).persist()
        try:
            touched = [r[0] for r in rows.select("bucket").distinct().collect()]
            if not touched:
                return
            (rows.write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{received}/batch_id={batch_id}"))
            history = (spark.read.schema(rows.schema.add("batch_id", "long")).parquet(received)
                       .where(F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id))
                       .select(*schema.fieldNames()))
            enriched = enrich_weight_log(history).withColumn("bucket", user_bucket("id", buckets))
            write_version(enriched, f"{out}/table", "bucket")
        finally:
            rows.unpersist()

    weigh_ins = stream_table(spark, tables_dir, "weight_log_info", max_files_per_trigger)
    run_until_caught_up(weigh_ins.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return current_rows(spark, f"{out}/table", STORED_WEIGHT_LOG).select(*ENRICHED_COLUMNS)
