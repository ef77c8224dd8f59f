"""Tests that streaming results are unaffected by arrival order and mid-batch interruptions."""

import os
import random

import pyarrow.parquet as pq
import pytest

from tests import plain_python as plain
from tests.compare import assert_rows, connect_duckdb
from tests.faults import stopped_before
from tests.samples import make_arrow_table, make_order_line, make_change_message
from tillroll.plans import sql
from tillroll.sources.tables import SCHEMAS, read_table, table_path
from tillroll.streaming.base import StreamJob, read_inbox
from tillroll.streaming.boards import CustomerMetrics, DailySales, ProductBoard
from tillroll.streaming.changes import ChangeMerger, RedeliveryFilter
from tillroll.streaming.ingest import ExportLoader, QualityMonitor


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes each table to a new inbox file, then runs the job on all pending files."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_process(job: StreamJob, *tables) -> None:
        for table in tables:
            pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")
        job.catch_up(
            read_inbox(spark, str(inbox), SCHEMAS[job.source], files_per_batch=1)
        )

    return write_and_process


def shuffle_and_split(folder: str, table_name: str):
    table = pq.read_table(table_path(folder, table_name))
    table = table.take(random.Random(2).sample(range(len(table)), len(table)))
    return table[: len(table) // 2], table[len(table) // 2 :]


@pytest.mark.parametrize(
    "kind, statement, table, version",
    [
        (QualityMonitor, "stream_quality_monitor", "hourly_quality", 2),
        (RedeliveryFilter, "stream_drop_redeliveries", "change_log", 2),
        (ChangeMerger, "stream_merge_changes", "df_orders", 3),
        (DailySales, "stream_daily_sales", "daily_sales", 2),
        (ProductBoard, "stream_top_products_by_region", "top_products_by_region", 2),
        (CustomerMetrics, "stream_customer_metrics", "customer_metrics", 2),
    ],
)
def test_stream_with_large_batches_resumes_after_interruption(
    spark, awkward, tmp_path, deliver, large_joins, kind, statement, table, version
):
    job = kind(spark, str(tmp_path))
    if kind is ChangeMerger:
        job.start_from(read_table(spark, awkward, "order_lines"))
    with stopped_before(table, version):
        deliver(job, *shuffle_and_split(awkward, job.source))

    resumed = kind(spark, str(tmp_path))
    deliver(resumed)

    assert_rows(
        resumed.read(),
        connect_duckdb(awkward).execute(sql.render_statement(statement)).fetchall(),
    )


def test_exports_load_exactly_once_when_interrupted_between_table_writes(
    spark, awkward, tmp_path, deliver
):
    job = ExportLoader(spark, str(tmp_path))
    with stopped_before("rejected_files", version=2):
        deliver(job, *shuffle_and_split(awkward, "order_files"))
    deliver(job)

    exports = [
        plain.ParsedExport(row["csv_text"])
        for row in plain.read_table_rows(awkward, "order_files")
    ]
    accepted = [export for export in exports if export.accepted]
    assert job.read().count() == sum(len(export.values) for export in accepted)
    assert job.left_out.read().count() == sum(
        len(export.records) - len(export.values) for export in accepted
    )
    assert job.rejected.read().count() == len(exports) - len(accepted)


def test_late_amend_does_not_restore_cancelled_line(spark, tmp_path, deliver, caplog):
    caplog.set_level("INFO", logger="tillroll")
    job = ChangeMerger(spark, str(tmp_path))
    deliver(
        job,
        make_arrow_table(
            "order_feed",
            [
                make_change_message(1, "cancel", 7, minute=9),
                make_change_message(2, "new", 8, minute=9),
            ],
        ),
    )
    deliver(
        job,
        make_arrow_table(
            "order_feed",
            [
                make_change_message(3, "amend", 7, minute=1),
                make_change_message(4, None, 8, minute=10),
            ],
        ),
    )
    assert_rows(job.read().select("line_id"), [(8,)])
    assert "ignored_messages=1" in caplog.text


def test_cancelling_only_line_removes_customer_from_metrics(spark, tmp_path, deliver):
    job = CustomerMetrics(spark, str(tmp_path))
    deliver(
        job,
        make_arrow_table(
            "order_feed", [make_change_message(1, "new", 7, minute=1, customer_id=5)]
        ),
    )
    assert job.read().count() == 1
    deliver(
        job,
        make_arrow_table("order_feed", [make_change_message(2, "cancel", 7, minute=2)]),
    )
    assert job.read().count() == 0


def test_customer_buckets_grow_and_batch_rewrites_only_affected_buckets(
    spark, tmp_path, deliver
):
    job = CustomerMetrics(spark, str(tmp_path), customers_per_bucket=5)
    job.keep_versions(1)
    initial_messages = [
        make_change_message(i, "new", i, minute=1, customer_id=i) for i in range(30)
    ]
    amend_messages = [
        make_change_message(30, "amend", 7, minute=2, customer_id=7, price=25)
    ]
    deliver(job, make_arrow_table("order_feed", initial_messages))
    deliver(job, make_arrow_table("order_feed", amend_messages))
    assert_rows(
        job.read().select("customer_id", "total_spent"),
        [(i, 25.0 if i == 7 else 10.0) for i in range(30)],
    )
    assert (
        job.customers.read_last_write().count() < 10
        and not job.customers.superseded_folders()
    )


def test_refund_removes_product_from_leaderboard(spark, tmp_path, deliver):
    job = ProductBoard(spark, str(tmp_path), ranks=1)
    deliver(
        job,
        make_arrow_table(
            "order_lines",
            [make_order_line(9, product_id="a"), make_order_line(5, product_id="b")],
        ),
    )
    assert_rows(job.read().select("product_id"), [("a",)])
    deliver(job, make_arrow_table("order_lines", [make_order_line(-9, product_id="a")]))
    assert_rows(job.read().select("product_id"), [("b",)])


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, deliver):
    job = QualityMonitor(spark, str(tmp_path))
    deliver(
        job,
        make_arrow_table("order_feed", [make_change_message(1, "new", 7, minute=1)]),
    )
    late_file = tmp_path / "inbox" / "late.parquet"
    pq.write_table(
        make_arrow_table("order_feed", [make_change_message(2, "new", 8, minute=1)]),
        late_file,
    )
    os.utime(late_file, (1e9, 1e9))
    deliver(job)
    assert job.read().count() == 2
