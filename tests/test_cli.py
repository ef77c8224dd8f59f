"""End-to-end CLI tests, from an input archive to printed reports. The export is synthetic test data."""

import sqlite3

import pyarrow.parquet as pq

from tests.compare import assert_rows, collect_rows
from tests.samples import (
    HEADER,
    make_arrow_table,
    make_order_line,
    make_change_message,
    create_priced_lines_df,
)
from tillroll.cli import main
from tillroll.jobs.reporting import read_report
from tillroll.jobs.scripts import run_script
from tillroll.plans.catalogue import discover_jobs
from tillroll.streaming.boards import DailySales

EXPORT_CSV = f"{HEADER},Product Id\n2022-04-01,10,20,5,kettle\n03/04/2023,30,0,5,kettle\n2023-04-05,1,0,0,?\n"


def test_missing_source_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["load", str(tmp_path / "absent.csv"), str(tmp_path)]) == 1
    assert "absent.csv" in caplog.text and "Traceback" not in caplog.text


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()


def test_run_command_preserves_row_order_in_saved_result(spark, awkward, tmp_path):
    assert (
        main(["run", "top_products_by_region", awkward, "--output", str(tmp_path)]) == 0
    )
    expected = collect_rows(discover_jobs()["top_products_by_region"](spark, awkward))
    assert_rows(
        read_report(spark, f"{tmp_path}/results", "top_products_by_region"),
        expected,
        ordered=True,
    )


def test_stream_command_ingests_files_from_directory(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("order_feed", [make_change_message(1, "new", 7, minute=1)]),
        tmp_path / "inbox" / "1.parquet",
    )
    assert main(["stream", "daily-sales", str(tmp_path / "inbox"), str(tmp_path)]) == 0
    assert_rows(
        DailySales(spark, str(tmp_path)).read().select("line_count", "total_sales"),
        [(1, 10.0)],
    )


def test_sql_scripts_support_comments_quoted_semicolons_and_strftime(spark):
    script = """
        -- the shop's first question; with a comment
        SELECT strftime('%Y%m;%w', order_date) FROM df_orders GROUP BY strftime('%Y%m;%w', order_date);
        /* and; a second */ SELECT extract(YEAR FROM order_date) FROM df_orders; -- the end
    """
    assert [
        collect_rows(result_df)
        for result_df in run_script(
            create_priced_lines_df(spark, [make_order_line()]), script
        )
    ] == [[("202301;1",)], [(2023,)]]
