"""Streaming ingestion of CSV export lines into typed tables and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import new_run_dir
from pulsegrid.sources.export_lines import EXPORT_KINDS, judge_lines
from pulsegrid.sources.sinks import path_exists, write_batch
from pulsegrid.streaming.sources import run_until_caught_up, stream_table


def export_lines_stream_ingest(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Route streamed export lines to the four typed tables and a quarantine
    table; return valid, rejected and skipped line counts per kind.

    Each micro-batch is written as its own ``batch_id`` partition of every
    output table, so a batch replayed after a restart replaces its earlier
    attempt instead of adding to it.
    """
    out = output_dir or new_run_dir(spark, "export_lines_stream_ingest")
    lines = stream_table(spark, tables_dir, "export_lines", max_files_per_trigger)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            judged = None
            for kind in EXPORT_KINDS.values():
                j = judge_lines(batch, kind).persist()
                write_batch(j.where(F.col("status") == "valid")
                            .select("file_name", "line_no", *kind.columns),
                            f"{out}/{kind.name}", batch_id)
                part = j.select("line_id", "file_name", "line_no", "line", "kind",
                                "status", "reason")
                judged = part if judged is None else judged.unionByName(part)
                j.unpersist()
            write_batch(judged.where(F.col("status") == "rejected")
                        .select("line_id", "file_name", "line_no", "kind", "reason", "line"),
                        f"{out}/quarantine", batch_id)
            write_batch(judged.groupBy("kind", "status").agg(F.count(F.lit(1)).alias("n")),
                        f"{out}/counts", batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(route), f"{out}/checkpoint")
    kinds = spark.createDataFrame([(k,) for k in EXPORT_KINDS], "kind string")
    if not path_exists(spark, f"{out}/counts"):
        counts = spark.createDataFrame([], "kind string, status string, n bigint")
    else:
        counts = spark.read.parquet(f"{out}/counts")

    def total(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("n"))), F.lit(0))

    per_kind = counts.groupBy("kind").agg(total("valid").alias("valid_rows"),
                                          total("rejected").alias("rejected_rows"),
                                          total("skipped").alias("skipped_lines"))
    return (kinds.join(per_kind, ["kind"], "left")
            .select("kind", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ["valid_rows", "rejected_rows", "skipped_lines"]]))
