"""Session construction and the shared storage location of stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces partitions at
# run time and splits skewed join partitions; the session zone only matters
# for zoned timestamps, which the library never produces.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pulsegrid",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and staging folders all live below it,
    so they are visible to every executor and survive the loss of any one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; stored tables need a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the storage root for one run of ``purpose``."""
    return f"{storage_root(spark)}/pulsegrid/{purpose}/run-{uuid.uuid4().hex[:12]}"
