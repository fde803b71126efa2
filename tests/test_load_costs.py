"""Check that load and lookup I/O scales with the incoming batch, not with the size or age of the table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter import schemas
from blotter.operators.key_ranges import cluster_by_key, filter_by_key_ranges
from blotter.sources.keyed_log import (
    COMPACTION_FAN_IN,
    KeyedLog,
    get_sorted_runs_before,
)
from blotter.streaming.versions import record_signed_changes
from blotter.warehouse import lookup
from blotter.warehouse.build import build_warehouse
from blotter.warehouse.corrections import CurrentReports
from blotter.warehouse.dimensions import AGE_GROUP, build_age_dimension
from blotter.warehouse.incremental import insert_if_absent, load_delivery
from blotter.warehouse.star import Warehouse
from blotter.warehouse.summary import MonthlySummary
from tests.builders import DEFAULT_REPORT, make_feed, make_df, make_reports
from tests.support import collect_sorted_tuples

INCREMENTAL_BATCH = [{"dr_no": dr_no} for dr_no in (50_000, 50_001, 10**9, 10**9 + 1)]


@pytest.fixture
def bytes_read(spark, settings):
    """Return a function that runs a callable and measures the bytes it reads from files."""
    # Vectored reads bypass the file system's counters.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )

    def measure(action):
        bytes_before = storage_stats.get("file").getLong("bytesRead")
        action()
        return storage_stats.get("file").getLong("bytesRead") - bytes_before

    return measure


def generate_reports(spark, num_rows):
    default_columns = {name: F.lit(value) for name, value in DEFAULT_REPORT.items()}
    ids_df = spark.range(num_rows).selectExpr("id AS load_seq", "id AS dr_no")
    return ids_df.withColumns(default_columns).to(schemas.RAW)


def warehouse_load(raw, namespace):
    build_warehouse(raw, Warehouse(namespace))
    return lambda: load_delivery(
        make_feed(raw.sparkSession, INCREMENTAL_BATCH), Warehouse(namespace), "stream"
    )


def insert(raw, namespace):
    insert_if_absent(namespace, "reports", raw, "dr_no")
    batch_df = make_reports(raw.sparkSession, INCREMENTAL_BATCH)
    return lambda: insert_if_absent(namespace, "reports", batch_df, "dr_no")


def merge(raw, namespace):
    CurrentReports(namespace).create_if_absent(raw)
    return lambda: CurrentReports(namespace).merge(
        make_feed(raw.sparkSession, INCREMENTAL_BATCH)
    )


def refresh(raw, namespace):
    MonthlySummary(namespace).create_if_absent(raw)
    return lambda: MonthlySummary(namespace).refresh(
        make_feed(raw.sparkSession, INCREMENTAL_BATCH)
    )


def retraction(raw, namespace):
    record_signed_changes(
        namespace, 0, raw.selectExpr("dr_no", "load_seq", "false AS replaces")
    )
    updates_df = make_reports(raw.sparkSession, INCREMENTAL_BATCH).selectExpr(
        "dr_no", "load_seq", "true AS replaces"
    )
    return lambda: record_signed_changes(namespace, 1, updates_df).collect()


def report_lookup(raw, namespace):
    lookup.store_by_report_number(raw.to(schemas.FACT), namespace)
    return lambda: lookup.look_up_reports(
        namespace, make_feed(raw.sparkSession, INCREMENTAL_BATCH)
    ).collect()


@pytest.mark.parametrize(
    "job", [warehouse_load, insert, merge, refresh, retraction, report_lookup]
)
def test_bytes_read_grow_sublinearly_with_table_size(spark, namespace, bytes_read, job):
    small_table_bytes, large_table_bytes = (
        bytes_read(
            job(generate_reports(spark, num_rows), namespace.child(str(num_rows)))
        )
        for num_rows in (120_000, 1_200_000)
    )
    assert 0 < large_table_bytes < 2.5 * small_table_bytes


def test_drill_through_skips_most_of_fact_table(spark, namespace, bytes_read):
    fact_df = spark.range(600_000).selectExpr(
        "xxhash64(id) AS dr_no", "id % 8 + 1 AS age_group_key"
    )
    lookup.store_for_drill_through(fact_df.to(schemas.FACT), namespace)

    def measure_drill_through(*bands):
        bands = {"age_group_key": bands}
        filtered_df = lookup.drill_through(
            namespace, {AGE_GROUP: build_age_dimension(spark)}, bands
        )
        return bytes_read(filtered_df.agg(F.max("dr_no")).collect)

    assert measure_drill_through(7) < measure_drill_through(*range(1, 9)) / 3


@pytest.mark.parametrize("batches", [1, 2, 8, 9, 10, 65, 4096, 10**6])
def test_sorted_runs_cover_each_batch_once_and_stay_below_fan_in(batches):
    runs = get_sorted_runs_before(batches)
    assert [run.start for run in runs] + [batches] == [0] + [run.stop for run in runs]
    assert max(Counter(map(len, runs[1:])).values(), default=0) < COMPACTION_FAN_IN


def test_log_search_reads_compacted_runs(spark, namespace):
    log = KeyedLog(namespace, "log", "id", spark.range(0).schema)
    for batch_id in range(11):
        log.write(batch_id, spark.range(batch_id, 20, 2, numPartitions=1))
    matched_df = log.search(10, spark.range(12, 13)).where("id = 12")
    assert collect_sorted_tuples(matched_df) == [
        (12, batch_id) for batch_id in (0, 2, 4, 6, 8)
    ]
    assert len({file.rpartition("/")[0] for file in matched_df.inputFiles()}) == 3


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("step", [None, 1, 7, 400])
def test_key_range_filter_returns_each_lookup_key_exactly_once(spark, namespace, step):
    keys = [-(2**63), *range(-(10**7), 10**7, 1000), 2**63 - 1]
    table_df = namespace.write(
        "keys", cluster_by_key(make_df(spark, "id bigint", zip(keys)), "id")
    )
    lookup_keys = keys[::step] if step else []
    rows = collect_sorted_tuples(
        filter_by_key_ranges(
            table_df, make_df(spark, "id bigint", zip([*lookup_keys, None])), "id"
        )
    )
    assert len(set(rows)) == len(rows) and set(zip(lookup_keys)) <= set(rows)
    assert len(rows) == len(lookup_keys) or len(lookup_keys) > 512


def test_build_scans_raw_table_seven_times(spark, namespace, warehouse):
    scan_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_scan():
        scan_count.add(1)
        return True

    raw = namespace.write("raw", make_reports(spark, [{}]))
    build_warehouse(raw.where(count_scan.asNondeterministic()()), warehouse).collect()
    assert scan_count.value == 7
