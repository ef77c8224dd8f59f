"""Test that the range-partitioned operators match a standard window over the whole group."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lead,
    lit,
    ntile,
    percentile,
    spark_partition_id,
    timestamp_add,
)

from tests.compare import assert_rows, collect_rows
from tillroll.operators.ordering import descending, slice_by_range, sort_key
from tillroll.operators.quantiles import (
    exact_quantiles,
    top_n_with_ntiles,
    weighted_ntile,
    with_ntiles,
)


def create_skewed_df(spark, count: int):
    """Create a DataFrame with nulls, ties and about a third of its rows in one group."""
    rng = random.Random(count)
    groups = ["hot"] * 20 + [
        None,
        "",
        'say "x"',
        "～",
        "\U0001f4e6",
        *map(str, range(35)),
    ]
    rows = [
        (row_id, rng.choice(groups), rng.choice([None, 7, rng.randint(-50, 50)]))
        for row_id in range(count)
    ]
    return spark.createDataFrame(rows, "id bigint, label string, value bigint")


@pytest.mark.parametrize("group_by", [[], ["label"]])
def test_running_totals(spark, group_by):
    df = create_skewed_df(spark, 3000)
    window = Window.partitionBy(*group_by).orderBy("value", "id")
    expected_df = df.select(
        "*", F.count("*").over(window), coalesce(F.sum("value").over(window), lit(0))
    )
    slices = slice_by_range(df, group_by=group_by, order_by=["value", "id"])
    assert_rows(
        slices.with_running_totals({"number": lit(1), "so_far": col("value")}),
        collect_rows(expected_df),
    )


def test_hot_key_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    slices = slice_by_range(
        spark.range(50_000).withColumn("label", lit("hot")),
        group_by=["label"],
        order_by=["id"],
    )
    numbered_df = slices.with_running_totals({"number": lit(1)})
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count_if(col("number") > 0))
        .collect()
    )
    assert max(row_count for _, row_count in partition_sizes) < 50_000 / 3


def test_next_value_matches_lead_at_microsecond_precision(spark):
    timestamp = timestamp_add(
        "MICROSECOND", "id", lit("2024-03-10 02:30:00").cast("timestamp_ntz")
    )
    df = create_skewed_df(spark, 3000).select("label", timestamp.alias("moment"))
    expected_df = df.select(
        "*", lead("moment").over(Window.partitionBy("label").orderBy("moment"))
    )
    slices = slice_by_range(df, group_by=["label"], order_by=["moment"])
    assert_rows(slices.with_next_value("next", "moment"), collect_rows(expected_df))


def test_exact_quantiles(spark):
    df = (
        create_skewed_df(spark, 3000)
        .dropna(subset=["value"])
        .withColumn("value", col("value").cast("double"))
    )
    probabilities = {"least": 0, "third": 0.333, "median": 0.5, "greatest": 1}
    expected_df = df.groupBy("label").agg(
        F.count("*"), *(percentile("value", float(p)) for p in probabilities.values())
    )
    histogram_df = df.groupBy("label", "value").count()
    extra_aggs = [F.sum("count").alias("rows")]
    result_df = exact_quantiles(
        histogram_df,
        probabilities,
        value="value",
        weight="count",
        group_by=["label"],
        beside=extra_aggs,
    )
    assert_rows(result_df, collect_rows(expected_df))


def asc_and_desc_sort_keys() -> dict:
    return {
        "up": sort_key("value", "id"),
        "down": sort_key(*descending(col("value")), "id"),
    }


def with_reference_ntiles(df, num_tiles: int):
    windows = Window.orderBy("value", "id"), Window.orderBy(desc("value"), "id")
    return df.select(
        "*", *(ntile(num_tiles).over(window).cast("bigint") for window in windows)
    )


@pytest.mark.parametrize(
    "count, tiles", [(0, 4), (1, 4), (3, 4), (6, 4), (7, 1), (101, 10), (1000, 4)]
)
def test_ntiles(spark, count, tiles):
    df = create_skewed_df(spark, count)
    assert_rows(
        with_ntiles(df, asc_and_desc_sort_keys(), tiles),
        collect_rows(with_reference_ntiles(df, tiles)),
    )


@pytest.mark.parametrize("count, leaders", [(0, 5), (3, 5), (103, 60), (103, 70)])
def test_top_n_ntiles_are_computed_over_all_rows(spark, count, leaders):
    df = create_skewed_df(spark, count)
    result_df = top_n_with_ntiles(
        df, asc_and_desc_sort_keys(), 4, order_by=[desc("id")], count=leaders
    )
    assert_rows(
        result_df,
        sorted(collect_rows(with_reference_ntiles(df, 4)), reverse=True)[:leaders],
        ordered=True,
    )


@pytest.mark.parametrize("count", [4, 1003])
def test_weighted_ntile_splits_ties_across_tiles(spark, count):
    df = create_skewed_df(spark, count)
    expected = Counter(
        collect_rows(df.select("value", ntile(10).over(Window.orderBy("value"))))
    )
    result_df = weighted_ntile(
        df.groupBy("value").count(),
        "tile",
        weight="count",
        order_by=["value"],
        tiles=10,
    )
    assert_rows(
        result_df,
        [(value, row_count, tile) for (value, tile), row_count in expected.items()],
    )


def test_zero_tiles_raises(spark):
    with pytest.raises(ValueError, match="at least 1"):
        with_ntiles(create_skewed_df(spark, 3), asc_and_desc_sort_keys(), 0)
