"""Spark session settings for the analytics jobs, and the shared output folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans at run time: it turns
# a join into a broadcast only when the side's measured size (after its shuffle
# stage ran) is under the adaptive threshold, splits skewed join partitions, and
# coalesces small shuffle partitions.  The adaptive threshold is set above the
# static one so that the active-SKU key set -- a few tens of MB for millions of
# SKUs -- is broadcast into the PO-line semi join instead of shuffling every line
# by SKU; the static planner keeps the default, since its estimates are not
# measured.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app: str = "stockroom",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the job settings applied.

    On a cluster leave ``master`` unset (the launcher decides) and size
    ``shuffle_partitions`` to the data (adaptive execution coalesces the excess);
    locally it defaults to the core count.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    A session that runs in one process (master ``local[...]``) and names none gets a
    fresh temporary folder.  On a cluster a missing setting is an error: each machine
    would write to its own disk and later reads would miss rows.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="stockroom-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location (see ``checkpoint_root``)."""
    return "/".join([checkpoint_root(spark), *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
