"""Tests for applying the change feed in batches: reported results, partition rewrites, idempotency and recovery."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows
from tests.faults import stopped_before
from tests.samples import frame, make_order_line, make_change_message
from tillroll.jobs import updates
from tillroll.operators.changes import LineKeyFilter
from tillroll.sources.store import Table


@pytest.fixture
def lines(spark):
    return frame(
        spark,
        "order_lines",
        [
            make_order_line(1, line_id=1, order_date="2023-01-02", product_id="a"),
            *[make_order_line(2, line_id=2, order_date="2023-02-02", product_id="b")]
            * 2,
            make_order_line(3, line_id=3, order_date="2023-03-02", product_id="c"),
            make_order_line(4, line_id=None, order_date="2023-03-02", product_id="a"),
        ],
    )


@pytest.fixture
def feed(spark):
    return frame(
        spark,
        "order_feed",
        [
            make_change_message(
                1,
                "amend",
                2,
                minute=9,
                price=20,
                order_date="2023-04-02",
                product_id="a",
            ),
            make_change_message(2, "cancel", 3, minute=9),
            make_change_message(
                3, "new", 5, minute=1, price=50, order_date=None, product_id="d"
            ),
            make_change_message(4, "new", 3, minute=1, price=30),
            make_change_message(
                5, "new", 5, minute=1, price=None, order_date=None, product_id="d"
            ),
            make_change_message(6, "amend", 1, minute=None),
        ],
    )


def test_append_is_idempotent_and_preserves_existing_files(
    spark, tmp_path, either_join, lines, feed
):
    table = Table(spark, str(tmp_path))
    table.replace(lines)
    existing_folders = table.folders()
    assert updates.append_new_lines(table, feed) == updates.AppendResult(
        appended_lines=1, skipped_messages=5
    )
    assert updates.append_new_lines(table, feed) == updates.AppendResult(
        appended_lines=0, skipped_messages=6
    )
    assert_rows(
        table.read().exceptAll(lines).select("line_id", "list_price"),
        [(5, Decimal(50))],
    )
    assert table.folders()[:-1] == existing_folders


def test_merge_rewrites_only_affected_partitions_and_recovers_from_interruption(
    tmp_path, either_join, lines, feed
):
    table = updates.write_monthly_table(lines, f"{tmp_path}/lines")
    january_folder = table.folders()[0]
    with stopped_before("lines", version=2):
        updates.merge_changes(table, feed)

    result = updates.merge_changes(table, feed)
    updates.merge_changes(table, feed)

    assert result == updates.MergeResult(
        1, 1, 1, (None, "202302", "202303", "202304"), ignored_messages=1
    )
    expected = [(1, "202301"), (2, "202304"), (None, "202303"), (5, None)]
    assert_rows(table.read().select("line_id", "year_month"), expected)
    assert [folder for folder in table.folders() if "=v1-" in folder] == [
        january_folder
    ]


def test_totals_count_replayed_or_interrupted_batch_exactly_once(
    tmp_path, either_join, lines, feed
):
    first_batch, second_batch = updates.split_by_arrival_day(feed, 2)
    totals = updates.IncrementalTotals(lines, str(tmp_path))
    totals.apply(first_batch)
    with stopped_before("totals", version=3):
        totals.apply(second_batch)

    resumed = updates.IncrementalTotals(lines, str(tmp_path))
    for batch in (first_batch, second_batch, feed):
        resumed.apply(batch)
    assert_rows(resumed.read(), [("a", 3, 25.0, 25.0), ("d", 1, None, None)])


def test_batches_contain_each_message_once_with_extreme_timestamps(spark):
    timestamps = [
        datetime.datetime.min,
        datetime.datetime(1969, 12, 31, 23, 59),
        datetime.datetime.max,
    ]
    feed = frame(
        spark,
        "order_feed",
        [{"message_id": i, "received_at": ts} for i, ts in enumerate(timestamps)],
    )
    batches = updates.split_by_arrival_day(feed, 6)
    assert [row.message_id for batch in batches for row in batch.collect()] == [0, 1, 2]


def test_totals_recover_interrupted_batch_when_next_batch_differs(
    tmp_path, lines, feed
):
    with stopped_before("totals", version=2):
        updates.IncrementalTotals(lines, str(tmp_path)).apply(
            feed.filter("message_id <= 2")
        )
    resumed = updates.IncrementalTotals(lines, str(tmp_path))
    resumed.apply(feed)
    assert_rows(resumed.read(), [("a", 3, 25.0, 25.0), ("d", 1, None, None)])


def test_empty_feed_produces_no_batches(spark):
    assert updates.split_by_arrival_day(frame(spark, "order_feed", []), 2) == []


@pytest.mark.parametrize(
    "find, hot_id", [(LineKeyFilter.among, 6), (LineKeyFilter.apart_from, 3)]
)
def test_skewed_line_id_is_spread_across_partitions(
    spark, settings, large_joins, find, hot_id
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_lines = spark.range(60_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS line_id"
    )
    key_filter = LineKeyFilter(spark.range(0, 60_000, 2).toDF("line_id"))
    partition_sizes = dict(
        find(key_filter, skewed_lines).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(partition_sizes.values()) == 40_000 and max(partition_sizes.values()) < 6000
    )
