"""Tests that full report rows are scanned and shuffled only as often as a sorted write requires."""

import math
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import IntegrityCheckError
from blotter.operators.dedupe import first_per_key
from blotter.operators.joins import anti_join_keys
from blotter.operators.key_ranges import measure_key_distribution
from blotter.plans.cleaning import dedupe_by_key
from blotter.sources.archive import ARCHIVE_SCHEMA, DeliveryArchive
from blotter.sources.namespace import Namespace
from blotter.warehouse.corrections import (
    BASE_TABLE,
    CURRENT_REPORT_SCHEMA,
    CurrentReports,
)
from blotter.warehouse.incremental import UNNUMBERED_TABLE, insert_if_absent
from tests.builders import make_feed, make_df, make_reports
from tests.support import get_physical_plan, count_shuffled_rows, collect_sorted_tuples

REPORT_COUNT = 2_000
INITIAL_VERSIONS = [(dr_no, dr_no) for dr_no in range(1, REPORT_COUNT + 1)]
# The last two values are equal when cast to double.
BIGINT_EDGE_CASES = [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1]


@pytest.fixture
def raw(spark, namespace):
    """Write synthetic reports where 1% have a later version and 1% have an exact duplicate."""
    revisions = [{"dr_no": dr_no} for dr_no in range(1, REPORT_COUNT, 100)]
    duplicates = [
        {"dr_no": dr_no, "load_seq": dr_no} for dr_no in range(2, REPORT_COUNT, 100)
    ]
    reports_df = make_reports(spark, [{}] * REPORT_COUNT + revisions + duplicates)
    return namespace.write("raw_incidents.parquet", reports_df)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to Namespace.write and Namespace.append, in call order."""
    captured_dfs = []

    def make_spy(write):
        def spy(namespace, name, df, *args):
            captured_dfs.append(df)
            return write(namespace, name, df, *args)

        return spy

    for method in ("write", "append"):
        monkeypatch.setattr(Namespace, method, make_spy(getattr(Namespace, method)))
    return captured_dfs


@pytest.fixture
def scans_of(spark):
    """Return a function that counts how many times an operation scans a stored table."""

    def count_scans(df, operation):
        rows_scanned = spark.sparkContext.accumulator(0)

        @F.udf("boolean")
        def count_row():
            rows_scanned.add(1)
            return True

        operation(df.where(count_row.asNondeterministic()()))
        return rows_scanned.value / df.count()

    return count_scans


def assert_small_non_overlapping_files(df, max_rows_per_file):
    file_stats_df = df.groupBy(F.input_file_name()).agg(
        F.min("dr_no"), F.max("dr_no"), F.count("*")
    )
    file_stats = sorted(row[1:] for row in collect_sorted_tuples(file_stats_df))
    assert max(row_count for _, _, row_count in file_stats) <= max_rows_per_file
    assert all(previous[1] < current[0] for previous, current in pairwise(file_stats))


@pytest.mark.parametrize(
    "filter_words", [1, 2**22], ids=["crowded filter", "roomy filter"]
)
def test_wide_deduplication_keeps_first_row_per_key(spark, monkeypatch, filter_words):
    monkeypatch.setattr("blotter.operators.joins.FILTER_WORDS", filter_words)
    keys = [(number % 260, "a") for number in range(300)]
    keys += [(None, "a"), (None, "a"), (1, None), (None, None), (None, None)]
    rows = [(*key, index) for index, key in enumerate(keys)]
    df = make_df(spark, "number int, kind string, place int", rows + rows[100:105])
    deduped_df = first_per_key(df, ["number", "kind"], [F.desc("place")], wide=True)
    assert collect_sorted_tuples(deduped_df, "place") == sorted(
        {row[:2]: row[2:] for row in rows}.values()
    )


def test_initial_insert_shuffles_full_rows_about_once(namespace, raw, written):
    insert_if_absent(namespace, "reports", raw, "dr_no")
    assert (
        collect_sorted_tuples(
            namespace.read("reports", schemas.RAW), "dr_no", "load_seq"
        )
        == INITIAL_VERSIONS
    )
    assert (
        REPORT_COUNT
        <= count_shuffled_rows(written[-1], "crm_cd_desc")
        < 1.1 * REPORT_COUNT
    )


def test_large_insert_is_range_partitioned_into_bounded_files(
    namespace, raw, monkeypatch
):
    monkeypatch.setattr("blotter.operators.key_ranges.ROWS_PER_SORT", 100)
    insert_if_absent(namespace, "reports", raw, "dr_no")
    assert_small_non_overlapping_files(namespace.read("reports", schemas.RAW), 200)


def test_insert_scans_input_twice_initially_and_four_times_incrementally(
    namespace, raw, scans_of
):
    def insert(df):
        insert_if_absent(namespace, "reports", df, "dr_no")

    assert [scans_of(raw, insert), scans_of(raw, insert)] == [2, 4]
    assert (
        collect_sorted_tuples(
            namespace.read("reports", schemas.RAW), "dr_no", "load_seq"
        )
        == INITIAL_VERSIONS
    )


@pytest.mark.parametrize("hot_key_rows", [1, 100], ids=["hot keys", "no hot key"])
def test_insert_keeps_first_row_for_edge_case_keys(
    spark, namespace, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("blotter.operators.key_ranges.ROWS_PER_SORT", 2)
    monkeypatch.setattr("blotter.operators.key_ranges.HOT_KEY_ROWS", hot_key_rows)
    first_batch = [
        {"dr_no": dr_no, "load_seq": seq}
        for dr_no in BIGINT_EDGE_CASES
        for seq in (8, 7, 7)
    ]
    later_batch = [
        {"dr_no": dr_no, "load_seq": seq} for dr_no in (0, 5) for seq in (1, None)
    ]
    for batch in (
        [*first_batch, {"dr_no": None}],
        [],
        later_batch,
        [{"dr_no": None}],
        later_batch,
    ):
        insert_if_absent(namespace, "reports", make_reports(spark, batch), "dr_no")
    stored_df = spark.read.parquet(namespace.path("reports"))
    assert stored_df.schema == schemas.RAW
    expected = sorted([(5, None), *((dr_no, 7) for dr_no in BIGINT_EDGE_CASES)])
    assert collect_sorted_tuples(stored_df, "dr_no", "load_seq") == expected


def test_empty_initial_insert_creates_empty_table(spark, namespace):
    insert_if_absent(namespace, "reports", make_reports(spark, []), "dr_no")
    stored_df = spark.read.parquet(namespace.path("reports"))
    assert stored_df.schema == schemas.RAW and stored_df.isEmpty()


def test_hot_key_is_deduplicated_before_range_partitioning(
    spark, namespace, written, monkeypatch
):
    monkeypatch.setattr("blotter.operators.key_ranges.ROWS_PER_SORT", 500)
    monkeypatch.setattr("blotter.operators.key_ranges.HOT_KEY_ROWS", 100)
    skewed_rows = [{"dr_no": 7}, {"dr_no": 7, "load_seq": 7}] * 500
    insert_if_absent(
        namespace,
        "reports",
        make_reports(spark, [{}] * REPORT_COUNT + skewed_rows),
        "dr_no",
    )
    assert (
        collect_sorted_tuples(
            namespace.read("reports", schemas.RAW), "dr_no", "load_seq"
        )
        == INITIAL_VERSIONS
    )
    assert count_shuffled_rows(written[-1], "crm_cd_desc") < 1.1 * REPORT_COUNT


def test_ranges_stay_balanced_with_more_partitions_than_initial_quantiles(
    spark, monkeypatch
):
    monkeypatch.setattr("blotter.operators.key_ranges.ROWS_PER_SORT", 100)
    monkeypatch.setattr("blotter.operators.key_ranges.QUANTILES", 10)
    df = spark.range(3_000).selectExpr("id * id * id AS key")
    partition_sizes_df = (
        measure_key_distribution(df, "key")
        .in_ranges(df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert [
        80 < size < 120 for _, size in collect_sorted_tuples(partition_sizes_df)
    ] == [True] * 30


def test_report_table_creation_shuffles_full_rows_about_once(namespace, raw, written):
    CurrentReports(namespace).create_if_absent(raw)
    assert (
        collect_sorted_tuples(CurrentReports(namespace).read(), "dr_no", "load_seq")
        == INITIAL_VERSIONS
    )
    assert (
        REPORT_COUNT
        <= count_shuffled_rows(written[-1], "crm_cd_desc")
        < 1.1 * REPORT_COUNT
    )


def test_report_table_creation_scans_input_twice(namespace, raw, scans_of):
    assert scans_of(raw, CurrentReports(namespace).create_if_absent) == 2


def test_merge_avoids_range_partitioner_sampling(spark, namespace, raw, written):
    current_reports = CurrentReports(namespace, compaction_share=0)
    current_reports.create_if_absent(raw)
    current_reports.merge(make_feed(spark, [{"load_seq": 9_001}, {"load_seq": 9_002}]))
    assert ["rangepartitioning" in get_physical_plan(df) for df in written] == [
        False
    ] * 3


@pytest.mark.parametrize("hot_key_rows", [1, 100], ids=["hot keys", "no hot key"])
def test_report_table_preserves_edge_case_and_null_keys(
    spark, namespace, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("blotter.operators.key_ranges.ROWS_PER_SORT", 2)
    monkeypatch.setattr("blotter.operators.key_ranges.HOT_KEY_ROWS", hot_key_rows)
    keys = [*BIGINT_EDGE_CASES, None]
    versions = [
        {"dr_no": dr_no, "load_seq": seq} for dr_no in keys for seq in (8, 7, 7)
    ]
    revisions = [
        {"dr_no": dr_no, "load_seq": seq} for dr_no in (0, 5, None) for seq in (1, 2, 2)
    ]
    current_reports = CurrentReports(namespace, compaction_share=100)
    current_reports.create_if_absent(make_reports(spark, versions))
    for batch in ([], revisions):
        current_reports.merge(make_feed(spark, batch))
    current_reports.compact()

    base_df = spark.read.parquet(namespace.path(f"{BASE_TABLE}/batch_id=1"))
    assert base_df.schema == CURRENT_REPORT_SCHEMA
    expected = dict.fromkeys(keys, (7, "kept")) | {
        0: (2, "updated"),
        5: (2, "inserted"),
    }
    rows = collect_sorted_tuples(base_df, "dr_no", "load_seq", "action")
    assert len(rows) == len(expected) and {row[0]: row[1:] for row in rows} == expected
    assert collect_sorted_tuples(
        namespace.read(UNNUMBERED_TABLE, schemas.FEED), "load_seq"
    ) == [(1,), (2,)]
    assert_small_non_overlapping_files(base_df.where("dr_no IS NOT NULL"), 3)


def test_large_revision_set_avoids_shuffling_unchanged_reports(
    spark, namespace, raw, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("blotter.operators.joins.BROADCAST_KEYS", 1)
    current_reports = CurrentReports(namespace, compaction_share=100)
    current_reports.create_if_absent(raw)
    current_reports.merge(make_feed(spark, [{"load_seq": 9_001}, {"load_seq": 9_002}]))
    expected = [(1, 9_001), (2, 9_002), *INITIAL_VERSIONS[2:]]
    assert (
        collect_sorted_tuples(current_reports.read(), "dr_no", "load_seq") == expected
    )
    assert (
        0
        < count_shuffled_rows(current_reports.read(), "crm_cd_desc")
        < 0.1 * REPORT_COUNT
    )


def test_anti_join_with_saturated_filter_excludes_only_matching_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("blotter.operators.joins.BROADCAST_KEYS", 1)
    monkeypatch.setattr("blotter.operators.joins.FILTER_WORDS", 1)
    rows = [*((number, "a") for number in range(200)), (199, "a"), (None, "a")]
    df = make_df(spark, "number bigint, kind string", rows)
    excluded_keys_df = make_df(
        spark, "number int, kind string", [*rows[:40], (50, "b"), (None, "a")]
    )
    assert (
        collect_sorted_tuples(anti_join_keys(df, excluded_keys_df, "number", "kind"))
        == rows[40:]
    )


@pytest.mark.usefixtures("raw")
def test_deduplication_avoids_shuffling_most_unique_reports(spark, namespace):
    assert (
        collect_sorted_tuples(dedupe_by_key(spark, namespace.root), "dr_no", "load_seq")
        == INITIAL_VERSIONS
    )
    shuffled_count = count_shuffled_rows(
        dedupe_by_key(spark, namespace.root), "crm_cd_desc"
    )
    assert 0 < shuffled_count < 0.1 * REPORT_COUNT


@pytest.mark.parametrize("repeats", [20, 1_000], ids=["few copies", "hot row"])
def test_compaction_shuffles_full_rows_about_once(
    spark, namespace, written, monkeypatch, repeats
):
    monkeypatch.setattr("blotter.operators.key_ranges.ROWS_PER_SORT", 500)
    monkeypatch.setattr("blotter.operators.key_ranges.HOT_KEY_ROWS", 100)
    archive = DeliveryArchive(namespace)
    archive.add(
        make_feed(spark, [{}] * REPORT_COUNT + [{"dr_no": 1, "load_seq": 1}] * repeats)
    )
    archive.compact()
    expected_counts = [
        (1, repeats + 1),
        *((seq, 1) for seq in range(2, REPORT_COUNT + 1)),
    ]
    assert (
        collect_sorted_tuples(archive.read(), "load_seq", "copies") == expected_counts
    )
    assert (
        REPORT_COUNT
        <= count_shuffled_rows(written[-1], "crm_cd_desc")
        < 1.1 * REPORT_COUNT
    )
    assert_small_non_overlapping_files(
        namespace.read("compacted-1", ARCHIVE_SCHEMA), 550
    )


@pytest.mark.parametrize("hot_key_rows", [1, 100], ids=["hot keys", "no hot key"])
def test_compaction_merges_only_exact_duplicates(
    spark, namespace, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("blotter.operators.key_ranges.ROWS_PER_SORT", 4)
    monkeypatch.setattr("blotter.operators.key_ranges.HOT_KEY_ROWS", hot_key_rows)
    edge_cases = [
        {"status": ""},
        {"status": None},
        {"lat": math.nan},
        {"lat": -0.0},
        {"lat": 0.0},
    ]
    rows = [
        {"load_seq": seq, "dr_no": None} | overrides
        for seq in (1, None)
        for overrides in edge_cases
    ]
    feed_df = make_feed(
        spark, [*rows, *rows[1:], dict.fromkeys(schemas.FEED.names), {"lon": -0.0}]
    )
    archive = DeliveryArchive(namespace)
    archive.add(feed_df)
    archive.compact()
    assert spark.read.parquet(namespace.path("compacted-1")).schema == ARCHIVE_SCHEMA
    expected_df = feed_df.groupBy(*feed_df.columns).count()
    assert repr(collect_sorted_tuples(archive.read())) == repr(
        collect_sorted_tuples(expected_df)
    )


def test_compacting_empty_load_creates_empty_table(spark, namespace):
    archive = DeliveryArchive(namespace)
    archive.add(make_feed(spark, []))
    archive.compact()
    assert namespace.has("compacted-1") and archive.read().isEmpty()


def test_compaction_row_count_mismatch_preserves_original_loads(
    spark, namespace, monkeypatch
):
    archive = DeliveryArchive(namespace)
    archive.add(make_feed(spark, [{}] * 3))
    original_write = Namespace.write
    monkeypatch.setattr(
        Namespace,
        "write",
        lambda self, name, df: original_write(self, name, df.limit(2)),
    )
    with pytest.raises(IntegrityCheckError, match="2 of 3 rows"):
        archive.compact()
    assert archive.read().count() == 3
