"""DataFrame and SparkSession utilities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from tillroll.functions.text import named


def with_columns_computed_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that Spark does not re-evaluate their expressions in downstream filters."""
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select("*", inline(array(values)))


def nested_to_json(frame: DataFrame) -> DataFrame:
    """Serialise array, map and struct columns to JSON strings, for sinks that do not support nested types."""
    nested = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    return frame.withColumns({name: to_json(named(name)) for name in nested})


def ensure_parallelism(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` ahead of expensive processing if the file scan has fewer partitions than cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if frame.rdd.getNumPartitions() >= cores
        else frame.repartition(cores, key)
    )


def shuffle_task_count(spark: SparkSession) -> int:
    """Return the task count for a shuffle stage: the larger of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
