"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _create_temp_folder() -> str:
    """Create a local temporary directory that is deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="meterflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, for results that are reused or built iteratively."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to `checkpoint_dataframe` when readers need only a subset."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.partitionBy(*partition_cols).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
