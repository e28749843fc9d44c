"""File-stream sources over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.schemas import INPUT_SCHEMAS
from pulsegrid.sources.sinks import _fs


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``tables_dir``.

    ``<name>.parquet`` may be a folder that new files land in, or a single
    file; in that case the folder holding it is watched for that file name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    fs, hpath, _ = _fs(spark, path)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
