"""Compare each job that has a reference SQL statement with that statement's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_rows, connect_duckdb
from tillroll.jobs.reporting import standard_reports
from tillroll.plans import sql
from tillroll.plans.catalogue import discover_jobs


def compare(spark, name: str, folder: str) -> None:
    expected = connect_duckdb(folder).execute(sql.render_statement(name))
    result_df = discover_jobs()[name](spark, folder)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows(result_df, expected.fetchall(), ordered=name in standard_reports())


@pytest.fixture(scope="module", params=sql.names())
def comparisons(request, spark, delivered, awkward, empty):
    """Run one job's comparisons on all datasets concurrently, since a single one leaves most cores idle."""
    folders = {"delivered": delivered, "awkward": awkward, "empty": empty}
    with ThreadPoolExecutor() as pool:
        yield {
            dataset: pool.submit(compare, spark, request.param, folder)
            for dataset, folder in folders.items()
        }


@pytest.mark.parametrize("tables", ["delivered", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
