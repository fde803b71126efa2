"""Tests for the physical plan properties that the library relies on to scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.operators.dedupe import find_rows_to_insert
from blotter.operators.joins import with_dimension_key
from blotter.plans import (
    cleaning,
    demand,
    measures,
    places,
    reporting,
    star_schema,
    weapon_risk,
)
from blotter.sources.inputs import read_feed, read_raw
from blotter.warehouse.dimensions import DATE, extract_members
from tests.support import get_physical_plan, collect_sorted_tuples

REPORT_SHUFFLE_PATTERN = r"(?<!\], )Exchange hashpartitioning\(dr_no.*\n"
GROUP_LIMIT_SHUFFLE_PATTERN = REPORT_SHUFFLE_PATTERN + r".*WindowGroupLimit .*Partial"


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.mark.parametrize(
    "job",
    [
        demand.division_volatility_rank,
        demand.citywide_correlation,
        demand.monthly_demand_forecast,
        places.approx_repeat_locations,
        places.risk_zone_grid,
        reporting.area_comparison,
        reporting.victim_demographics,
        reporting.weapon_usage,
        weapon_risk.weapon_flags,
        weapon_risk.weapon_rate_intervals,
    ],
)
def test_reports_are_shuffled_once_after_partial_group_limit(spark, small_data, job):
    plan = get_physical_plan(job(spark, small_data))
    assert len(re.findall(REPORT_SHUFFLE_PATTERN, plan)) == 1
    assert re.search(GROUP_LIMIT_SHUFFLE_PATTERN, plan)
    assert not re.search("NestedLoop|Cartesian|Python", plan)


def test_analysis_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(demand.division_volatility_rank(spark, small_data))
    required_columns = {
        "load_seq",
        "dr_no",
        "date_occ",
        "area",
        "area_name",
        "rpt_dist_no",
    }
    assert get_scanned_columns(plan) == [required_columns]


def test_star_schema_query_joins_only_required_dimensions(spark, small_data):
    plan = get_physical_plan(measures.monthly_counts(spark, small_data))
    assert plan.count("BroadcastHashJoin") == 2
    assert {"date_key", "area_key"} in get_scanned_columns(plan)


def test_null_filters_are_pushed_down(spark, small_data):
    plan = get_physical_plan(cleaning.filter_not_null(spark, small_data))
    assert "PushedFilters: [IsNotNull(weapon_used_cd)]" in plan


def test_date_dimension_deduplicates_strings_before_parsing(spark, small_data):
    plan = get_physical_plan(extract_members(DATE, read_raw(spark, small_data)))
    assert "RLIKE" in plan and "RLIKE" not in plan.rpartition("Exchange")[2]


def test_small_dimensions_are_broadcast(spark, settings, small_data):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(star_schema.lookup_stored_keys(spark, small_data))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 6


@pytest.mark.usefixtures("no_broadcast")
def test_large_dimensions_are_not_broadcast(spark, small_data):
    assert "Broadcast" not in get_physical_plan(
        star_schema.lookup_stored_keys(spark, small_data)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_large_dimension_lookup_uses_skew_join_for_hot_key(spark, settings, namespace):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    dimension_df = namespace.write(
        "members", spark.range(100).selectExpr("id AS key", "id AS code")
    )
    fact_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id", "IF(id < 99, id, 7) AS code"
    )
    assert "skew=true" in get_physical_plan(
        with_dimension_key(fact_df, dimension_df, ["code"], "key")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_large_insert_applies_partial_group_limit_before_join(spark, small_data):
    existing_df = read_raw(spark, small_data)
    incoming_df = read_feed(spark, small_data)
    plan = get_physical_plan(
        find_rows_to_insert(existing_df, incoming_df, "dr_no", ["load_seq"])
    )
    assert len(re.findall(REPORT_SHUFFLE_PATTERN, plan)) == 2 and re.search(
        GROUP_LIMIT_SHUFFLE_PATTERN, plan
    )
    assert {"dr_no"} in get_scanned_columns(plan)


@pytest.mark.parametrize(
    "job, table",
    [
        (star_schema.fact_layout, "arranged_fact"),
        (star_schema.warehouse_build, "fact_crime"),
    ],
)
def test_fact_table_layout_enables_file_skipping(
    spark, medium_data, namespace, job, table
):
    job(spark, medium_data, namespace.root)
    for file in Path(namespace.path(table)).rglob("*.parquet"):
        dates = pq.ParquetFile(file).read()["date_key"].drop_null().to_pylist()
        assert dates == sorted(dates)
    fact_df = spark.read.parquet(namespace.path(table))
    for key in ("date_key", "area_key"):
        non_null_df = fact_df.where(F.isnotnull(key))
        file_ranges = collect_sorted_tuples(
            non_null_df.groupBy("_metadata.file_name").agg(F.min(key), F.max(key))
        )
        values = collect_sorted_tuples(non_null_df.select(key).distinct())
        files_scanned = sum(
            low <= value <= high for (value,) in values for _, low, high in file_ranges
        )
        assert files_scanned / len(values) < len(file_ranges) / 2
