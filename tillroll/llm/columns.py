"""Helpers for adding result columns without name collisions between temporary and input columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct, xxhash64


def unused_column_name(frame: DataFrame) -> str:
    """Return a column name that does not exist in ``frame``."""
    return "_" * (max(map(len, frame.columns)) + 1)


def with_struct_fields(frame: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of ``struct_column`` as a top-level column."""
    temp_name = unused_column_name(frame)
    frame = frame.withColumn(temp_name, struct_column)
    return frame.withColumns(
        {
            field: col(temp_name)[field]
            for field in frame.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def wrap_row(frame: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` alongside it."""
    return frame.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap_row(frame: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Select the original columns nested by :func:`wrap_row`, followed by ``result_columns``."""
    original_columns = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return frame.select(
        *(col("row")[name].alias(name) for name in original_columns), *result_columns
    )


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic bucket number in ``[0, num_buckets)``."""
    return pmod(xxhash64(*keys), lit(num_buckets).cast("long"))


def explode_range(stop: Column | int) -> Column:
    """Generate one row per integer in ``[0, stop)``. ``stop`` must be positive."""
    return explode(sequence(lit(0).cast("long"), lit(stop).cast("long") - 1))
