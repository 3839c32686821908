"""Where jobs put data they write for themselves: checkpoints and fresh run folders.

A cluster names its shared checkpoint folder in ``spark.checkpoint.dir``. Jobs read that
setting from the session. Where it is unset, a local session uses a folder under its
warehouse; on a cluster, where that may be a machine's own disk, jobs refuse to start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse only if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run's outputs, beside the checkpoints."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, partition_by: str | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and read it back.

    Cuts the lineage: a lost executor costs its running tasks, not the steps before. The
    reread table also has a known size, by which Spark decides on broadcasts. With
    ``partition_by``, reading one value of that column leaves the others' files alone.
    ``compression`` is a Parquet codec, the session's unless given.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
