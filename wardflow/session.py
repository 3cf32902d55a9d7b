"""Session settings the jobs are designed for.

The jobs leave join and partition choices to Catalyst and adaptive query
execution; these settings turn on what they rely on at scale.  Adaptive
execution coalesces small shuffle partitions and splits skewed ones (one
doctor can hold a tenth of all appointments), so the initial shuffle width can
be generous: it should let the largest shuffle's partitions fit comfortably
in executor memory, and adaptive execution shrinks it for small stages.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "wardflow",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int = 2000,
    master: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``checkpoint_dir`` must be shared storage on a cluster.

    An already active session is returned as it is, so a caller's own
    settings are never changed behind its back.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        if checkpoint_dir and not active.sparkContext.getCheckpointDir():
            active.sparkContext.setCheckpointDir(checkpoint_dir)
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED, **{"spark.sql.shuffle.partitions": str(shuffle_partitions)}, **(extra or {}))
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
