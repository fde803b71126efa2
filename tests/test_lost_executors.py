"""Check that jobs return correct results when shuffle output is repeatedly lost, simulating executor loss."""

import pytest

from blotter.plans import maintenance, replays, star_schema
from blotter.plans.catalog import get_sql_definition
from tests.support import assert_same_rows, run_sql


@pytest.mark.usefixtures("vanishing_shuffles", "many_partitions")
@pytest.mark.parametrize(
    "job",
    [
        star_schema.surrogate_keys,
        star_schema.fact_crime,
        maintenance.insert_if_absent,
        replays.stream_quality_monitor,
    ],
)
def test_stage_retries_do_not_affect_results(spark, small_data, job):
    assert_same_rows(
        job(spark, small_data), run_sql(get_sql_definition(job), small_data)
    )
