"""Session settings and lineage checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clock, ANSI casts, adaptive execution with
# skew-join splitting, and a broadcast threshold that Spark checks at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # Child tables semi-joined to a filtered notice set get a runtime bloom filter
    # before their shuffle, so an export window does not shuffle whole child tables.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "procurelake") -> SparkSession:
    """A local session with the settings above and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables that the cluster names in ``spark.checkpoint.dir``.

    Where the setting is absent, a local session uses a temporary folder and any other
    session a folder in its warehouse, which all its executors share.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if sc.master.startswith("local[") or sc.master == "local":
            current = tempfile.mkdtemp(prefix="procurelake-ckpt-")
        else:
            current = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored once in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
