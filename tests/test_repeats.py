"""Test that deduplication is exact and that partition sizes stay bounded regardless of table size or skew."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from tests.compare import assert_rows
from tillroll.operators import repeats


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("copies", [2, 5_000])
def test_deduplication_keeps_distinct_rows_on_hash_collision(spark, copies):
    # Spark's hash functions skip nulls, so ("a", None) and (None, "a") collide.
    rows = [("a", None)] * copies + [
        (None, "a"),
        ("A", None),
        ("a ", None),
        ("a", ""),
        (None, None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "size string, rows string")
    assert_rows(repeats.distinct_rows(df), set(rows))
    assert_rows(
        repeats.distinct_rows_with_counts(df, "copies"),
        [(*row, count) for row, count in Counter(rows).items()],
    )


def test_partition_size_stays_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_TASK_BYTES", 100_000)
    for row_count in (10_000, 40_000):
        partition_sizes = count_rows_per_partition(
            repeats.distinct_rows(spark.range(row_count))
        )
        assert sum(partition_sizes) == row_count
        assert max(partition_sizes) < 1_200


def test_hot_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(60_000, numPartitions=6).select(
        when(col("id") % 2 == 0, col("id")).alias("line_id")
    )
    partition_sizes = count_rows_per_partition(
        repeats._merge_duplicates(df, lambda subset_df: subset_df)
    )
    assert sum(partition_sizes) == 60_000
    assert partition_sizes.count(5_000) == 6
