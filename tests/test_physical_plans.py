"""Test that physical plans are scalable and that the code paths for large inputs return the same rows."""

import re

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.compare import assert_rows, connect_duckdb
from tillroll.analyses import customers
from tillroll.operators import ranking
from tillroll.plans import sql
from tillroll.plans.catalogue import discover_jobs


@pytest.fixture
def plan_of(spark, awkward, capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain_job(name: str) -> str:
        discover_jobs()[name](spark, awkward).explain()
        return capsys.readouterr().out

    return explain_job


def test_top_products_prunes_columns_shuffles_once_and_avoids_full_sort(plan_of):
    plan = plan_of("top_products")
    scanned_columns = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert scanned_columns == [
        "product_id",
        "list_price",
        "discount_percent",
        "cost_price",
    ]
    assert plan.count("Exchange") == 1 and "TakeOrderedAndProject" in plan


def test_top_products_by_region_applies_window_group_limit_before_shuffle(
    plan_of, monkeypatch
):
    # Bypass the checkpoint, which would truncate the lineage and hide the upstream plan.
    monkeypatch.setattr(ranking, "checkpoint_counted", lambda df: (df, 10**9))
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_products_by_region"))


def test_ranking_tied_rows_avoids_partition_skew(spark, settings, either_join):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tied_df = spark.range(50_000).withColumn("region", col("id") < 0)
    ranked_df = ranking.top_ranks_per_group(
        tied_df,
        "rank",
        group_by=["region"],
        member="id",
        greatest=tied_df.id < 0,
        ranks=1,
    )
    partition_sizes = dict(
        ranked_df.groupBy(spark_partition_id())
        .agg(count_if(col("rank") == 1))
        .collect()
    )
    assert sum(partition_sizes.values()) == 50_000
    assert max(partition_sizes.values()) < 50_000 / 3


@pytest.mark.parametrize(
    "name", ["monthly_growth", "profit_growth_by_sub_category", "sales_growth_bridge"]
)
def test_year_filter_is_pushed_down_to_file_scan(plan_of, name):
    assert (
        "GreaterThanOrEqual(order_date,2022-01-01)"
        in plan_of(name).partition("PushedFilters")[2]
    )


@pytest.mark.parametrize(
    "name",
    ["peak_month_by_category", "sales_rollup", "cohort_retention", "null_profile"],
)
def test_multi_level_aggregations_scan_table_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["product_abc_classes", "spend_quartile_migration", "customer_order_history"],
)
def test_global_ordering_avoids_single_partition_window(plan_of, name):
    plan = plan_of(name)
    assert "Window" in plan
    assert not re.search(
        r"Sort .*\n.*Exchange SinglePartition|CartesianProduct|NestedLoop", plan
    )


def test_order_history_is_unchanged_when_days_are_joined_in_multiple_chunks(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(customers, "_ORDERS_PER_RUN", 2)
    name = "customer_order_history"
    assert_rows(
        discover_jobs()[name](spark, awkward),
        connect_duckdb(awkward).execute(sql.render_statement(name)).fetchall(),
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_products_by_region",
        "latest_file_deliveries",
        "repeated_lines",
        "price_outliers",
        "regional_rank_shifts",
        "thin_margin_bestsellers",
        "loss_leader_products",
        "frequent_product_sets",
        "product_bundle_groups",
    ],
)
def test_results_are_unchanged_when_join_sides_are_too_large_to_broadcast(
    spark, awkward, large_joins, name
):
    assert_rows(
        discover_jobs()[name](spark, awkward),
        connect_duckdb(awkward).execute(sql.render_statement(name)).fetchall(),
    )
