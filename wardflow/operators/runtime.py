"""Session-level helpers: checkpointing and scratch folders.

Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster), never with local
checkpoints, so lost executors are recovered from durable data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        d = spark.sparkContext.getCheckpointDir()
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/wardflow-{name}-{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def distinct_rows(df: DataFrame, *by: str) -> DataFrame:
    """``df`` without repeated rows, dealt by the columns ``by`` (all, if not given) for joins and groups that follow.

    Rows are dealt before they are compared, over all shuffle partitions, so
    no task holds a whole file split or several joined partitions in memory.
    """
    return df.repartition(default_parallelism(df.sparkSession), *(by or df.columns)).distinct()
