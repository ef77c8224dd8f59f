"""Deduplication for tables in which most rows are unique.

Spark runs a partial aggregation in each input task before the shuffle. With few duplicates, that task ends up holding
its entire decompressed input. This module repartitions first, choosing the partition count from the data size. Only
heavily duplicated rows (hot keys) are aggregated map-side, so that they do not skew a single task.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, rand, when, xxhash64

from tillroll.functions.money import zero_if_null, sum_or_zero
from tillroll.functions.text import named
from tillroll.operators.joins import HOT_KEYS, estimate_size_bytes
from tillroll.workspace import checkpoint_with_metrics

_TASK_BYTES = 128 * 2**20
# Hash table overhead per row.
_ENTRY_BYTES = 80
# A shuffle to more partitions than this buffers its rows, so partitions first grow to a multiple of their target size.
_BYPASS_MERGE_THRESHOLD = 200
_TASK_GROWTH_FACTOR = 4
_SAMPLE_FRACTION = 0.01
_SAMPLED_DUPLICATES_THRESHOLD = 10


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows. ``rows`` is scanned more than once."""
    return _merge_duplicates(rows, lambda df: df.distinct())


def distinct_rows_with_counts(rows: DataFrame, name: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in the column ``name``."""
    return _merge_duplicates(
        rows, lambda df: df.groupBy(*map(named, df.columns)).agg(count("*").alias(name))
    )


def _choose_partition_count(spark: SparkSession, size: int) -> int:
    target_count = ceil(size / _TASK_BYTES)
    return max(
        spark.sparkContext.defaultParallelism,
        min(target_count, _BYPASS_MERGE_THRESHOLD),
        ceil(target_count / _TASK_GROWTH_FACTOR),
    )


def _merge_duplicates(
    rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` with skew handling. Sampling and hashing only route rows; both paths compare full rows."""
    columns = [named(name) for name in rows.columns]
    row_hash = xxhash64(*columns)
    # Unsampled rows form a single group, so the same pass estimates the size of the whole table.
    grouped = rows.groupBy(when(rand(0) < _SAMPLE_FRACTION, row_hash).alias("_hash"))
    sampled_count = when(col("_hash").isNotNull(), col("rows"))
    sample_df, metrics = checkpoint_with_metrics(
        grouped.agg(count("*").alias("rows"), estimate_size_bytes(rows).alias("size")),
        size=sum_or_zero(col("size") + col("rows") * _ENTRY_BYTES),
        sampled=sum_or_zero(sampled_count),
        most=zero_if_null(F.max(sampled_count)),
    )
    num_partitions = _choose_partition_count(rows.sparkSession, metrics["size"])
    hot_key_threshold = max(
        _SAMPLED_DUPLICATES_THRESHOLD, metrics["sampled"] // HOT_KEYS
    )
    if metrics["most"] <= hot_key_threshold:
        return deduplicate(rows.repartition(num_partitions, *columns))
    hot_keys_df = broadcast(
        sample_df.filter(sampled_count > hot_key_threshold).select("_hash")
    )
    skewed_df, regular_df = (
        rows.join(hot_keys_df, row_hash == hot_keys_df["_hash"], how)
        for how in ("left_semi", "left_anti")
    )
    return deduplicate(regular_df.repartition(num_partitions, *columns)).unionByName(
        deduplicate(skewed_df)
    )
