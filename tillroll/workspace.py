"""The shared folder in which jobs store checkpoints and intermediate tables.

All lineage truncation goes through this folder, so results survive executor loss.
"""

import sys
import tempfile
import uuid
from functools import cache

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured shared folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
            )
        folder = _local_temp_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``frame`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_counted(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(frame, rows=count("*"))
    return checkpointed_df, metrics["rows"]


def materialise_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``frame`` as Parquet. Unlike a checkpoint, this gives the optimizer accurate size statistics."""
    spark = frame.sparkSession
    folder = unique_folder_path(spark, prefix)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def ship_module_with_tasks(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
