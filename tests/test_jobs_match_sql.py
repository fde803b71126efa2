"""Check that every job with a SQL definition matches it on ordinary, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter.plans.catalog import get_all_jobs, get_sql_definition
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_sql_definition(job)
}
MAX_CONCURRENT_JOBS = 6


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_rows(
        JOBS_WITH_SQL[name](spark, data_dir),
        run_sql(get_sql_definition(JOBS_WITH_SQL[name]), data_dir),
    )


@pytest.fixture(scope="class")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because one small job leaves cores idle."""
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.cls is request.cls
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:

        def submit_comparison(name, tables):
            data_dir = request.getfixturevalue(tables)
            return pool.submit(
                assert_job_matches_sql, spark.newSession(), name, data_dir
            )

        yield {
            (case["name"], case["tables"]): submit_comparison(**case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


class TestEveryJob:
    @pytest.mark.parametrize("tables", ["small_data", "messy_data", "empty_data"])
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_its_sql(self, comparisons, name, tables):
        comparisons[name, tables].result()


@pytest.mark.usefixtures("no_broadcast", "many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "fact_crime",
        "dimension_extend",
        "insert_if_absent",
        "report_corrections_upsert",
        "monthly_summary_refresh",
        "skipped_versions",
        "star_repair",
        "volume_filter",
        "stream_warehouse_load",
    ],
)
def test_large_table_code_path_matches_sql(spark, messy_data, name):
    assert_job_matches_sql(spark, name, messy_data)


@pytest.mark.parametrize(
    "name",
    [
        "insert_if_absent",
        "report_corrections_upsert",
        "monthly_summary_refresh",
        "skipped_versions",
    ],
)
def test_bloom_filter_false_positives_do_not_affect_results(
    spark, messy_data, monkeypatch, name
):
    monkeypatch.setattr("blotter.operators.joins.FILTER_WORDS", 4)
    assert_job_matches_sql(spark, name, messy_data)
