"""Materialise intermediate tables in shared storage.

A materialised step survives executor loss and lets Spark clean up the shuffle files that produced it. An operator
therefore needs only enough disk for its largest step, rather than for all steps combined.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.workspace import unique_folder_path

# Each task holds several copies of a text batch across the JVM and Python, so Spark's 64 MB default is too large.
SMALL_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# A single row can be several megabytes, so keep row groups small and check their size frequently.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 4,
}


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


class Scratch:
    """A unique folder of intermediate tables. Deleted on exiting a ``with`` block; otherwise kept to back a result."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = unique_folder_path(spark, label)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        with _temporary_conf(self._spark, *_SHUFFLE_CLEANUP_CONF), _temporary_conf(
            self._spark, *SMALL_ARROW_BATCH_CONF
        ):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialise ``df`` and collect the given aggregate metrics in the same pass."""
        observation = Observation()
        stored_df = self.store(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return stored_df, observation.get

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        sc = self._spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
