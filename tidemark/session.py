"""Session set-up shared by jobs and tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC days and windows, adaptive execution
#: (runtime broadcast, partition coalescing, skew-join splitting).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session configured for the warehouse jobs.

    ``checkpoint_dir`` is only applied when the cluster has not named one in
    ``spark.checkpoint.dir`` already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Days, hours and window bounds of the warehouse are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints and written tables."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and required:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return value


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for one job's state or output.

    A local-mode session without a configured root gets a fresh folder of its
    own; a cluster session must name a shared one in ``spark.checkpoint.dir``.
    """
    root = checkpoint_root(spark, required=False)
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        root = checkpoint_root(spark)
    return os.path.join(root, *parts)
