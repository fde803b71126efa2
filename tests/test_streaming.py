"""Tests that streams match batch results despite out-of-order rows and failed micro-batches."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from blotter import schemas
from blotter.plans import replays
from blotter.plans.catalog import get_sql_definition
from blotter.sources import extracts
from blotter.sources.inputs import read_extract_lines, read_feed
from blotter.sources.namespace import Namespace
from blotter.streaming import ingest, monitors
from blotter.streaming.runtime import INBOX, STATE_STORE_DEFAULTS, stream_table
from blotter.streaming.warehouse_load import WarehouseStream
from blotter.warehouse.build import build_warehouse
from blotter.warehouse.star import WITHDRAWN_TABLE, Star
from tests.builders import DEFAULT_REPORT, csv_line, make_feed, make_reports
from tests.support import (
    Stop,
    assert_same_rows,
    run_sql,
    stop_at_write,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the inbox and runs a streaming query to completion.

    If a failure is given, the query first fails with it injected and is then restarted.
    """
    landing = Namespace(spark, str(tmp_path))

    def append_and_process(batch_df, start_query, failure=None):
        landing.append("inbox", batch_df)
        stream_df = stream_table(spark, landing.path("inbox"), batch_df.schema)
        if failure:
            with failure, pytest.raises(StreamingQueryException, match="Stop"):
                start_query(stream_df).awaitTermination()
        query = start_query(stream_df)
        query.awaitTermination()
        return query

    return append_and_process


def split_into_unordered_batches(df, parts=3):
    """Split rows round-robin, ignoring load_seq order and spreading duplicates across batches."""
    labelled_df = df.coalesce(1).withColumn(
        "part", F.monotonically_increasing_id() % parts
    )
    return [
        labelled_df.where(F.col("part") == part).drop("part") for part in range(parts)
    ]


@pytest.mark.parametrize(
    "start, table, job",
    [
        (monitors.start_capacity_gaps, "capacity_gaps", replays.stream_capacity_gaps),
        (monitors.start_daily_quality, "daily_quality", replays.stream_quality_monitor),
        (
            monitors.start_weapon_rate_windows,
            "weapon_rate_windows",
            replays.stream_weapon_rate_windows,
        ),
    ],
)
def test_counting_monitors_match_batch_results(
    spark, messy_data, namespace, deliver, start, table, job
):
    failures = [stop_at_write(table), stop_at_write(table, after=True), None]
    for batch_df, failure in zip(
        split_into_unordered_batches(read_feed(spark, messy_data)), failures
    ):
        deliver(batch_df, lambda stream_df: start(stream_df, namespace), failure)
    expected = run_sql(get_sql_definition(job), messy_data)
    assert_same_rows(spark.read.parquet(namespace.path(table)), expected)


def test_description_drift_matches_batch_result(spark, messy_data, namespace, deliver):
    def start_query(stream_df):
        star = Star.from_inputs(spark, messy_data)
        return monitors.start_description_drift(
            stream_df, lambda: star.dimensions, namespace
        )

    for batch_df in split_into_unordered_batches(read_feed(spark, messy_data), parts=2):
        query = deliver(
            batch_df, start_query, stop_at_write(monitors.DESCRIPTION_DRIFT, after=True)
        )
    expected = run_sql(get_sql_definition(replays.stream_description_drift), messy_data)
    assert_same_rows(
        spark.read.parquet(namespace.path(monitors.DESCRIPTION_DRIFT)), expected
    )
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_DEFAULTS)


def test_warehouse_load_matches_batch_result(spark, messy_data, warehouse, deliver):
    initial_star = Star.from_inputs(spark, messy_data)
    warehouse.replace(initial_star)
    job = WarehouseStream(warehouse)
    failures = [
        stop_at_write("ledger"),
        stop_at_write("fact_crime", after=True),
        stop_at_write(WITHDRAWN_TABLE, after=True),
    ]
    for batch_df, failure in zip(
        split_into_unordered_batches(read_feed(spark, messy_data)), failures
    ):
        deliver(batch_df, job.start, failure)
    expected = run_sql(get_sql_definition(replays.stream_warehouse_load), messy_data)
    assert_same_rows(job.added().view().select(expected.column_names), expected)
    for name, table_df in warehouse.read().tables().items():
        assert initial_star.tables()[name].exceptAll(table_df).isEmpty()
    for dimension, dimension_df in warehouse.dimensions().items():
        assert (
            dimension_df.select(dimension.key).distinct().count()
            == dimension_df.count()
        )


def test_late_arriving_earlier_version_keeps_facts_visible_without_rewriting_files(
    spark, warehouse, tmp_path
):
    warehouse.reset()
    warehouse.register_views("streamed")
    job = WarehouseStream(warehouse)
    inbox = str(tmp_path / "inbox")
    make_feed(spark, [{"load_seq": 8}, {"load_seq": 9}]).write.parquet(inbox)
    stream_df = stream_table(spark, inbox, schemas.FEED)
    job.start(stream_df).awaitTermination()
    published_files = set(warehouse.read().fact.inputFiles())

    make_feed(spark, [{"load_seq": 1, "vict_age": 1}]).write.mode("append").parquet(
        inbox
    )
    for table in ("fact_crime", WITHDRAWN_TABLE):
        with stop_at_write(table), pytest.raises(StreamingQueryException, match="Stop"):
            job.start(stream_df).awaitTermination()
        assert set(collect_sorted_tuples(warehouse.read().fact, "dr_no")) == {
            (1,),
            (2,),
        }
    job.start(stream_df).awaitTermination()
    assert published_files < set(warehouse.read().fact.inputFiles())
    for fact_df in (warehouse.read().fact, spark.table("streamed.fact_crime")):
        assert collect_sorted_tuples(fact_df, "dr_no", "vict_age") == [(1, 1), (2, 30)]


def test_stream_does_not_replace_facts_written_by_rebuild(spark, warehouse, deliver):
    warehouse.reset()
    job = WarehouseStream(warehouse)
    deliver(make_feed(spark, [{"load_seq": 8}, {"load_seq": 9}]), job.start)
    build_warehouse(make_reports(spark, [{"vict_age": 50}]), warehouse)
    deliver(make_feed(spark, [{"load_seq": 1, "vict_age": 1}]), job.start)
    assert collect_sorted_tuples(warehouse.read().fact, "dr_no", "vict_age") == [
        (1, 50)
    ]


def test_batch_retried_after_rebuild_uses_new_surrogate_keys(
    spark, tmp_path, warehouse
):
    warehouse.reset()
    job = WarehouseStream(warehouse)
    make_feed(spark, [{}, {"crm_cd": 500}]).write.parquet(str(tmp_path / "inbox"))
    stream_df = stream_table(spark, str(tmp_path / "inbox"), schemas.FEED)
    with stop_at_write("fact_crime"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        job.start(stream_df).awaitTermination()
    build_warehouse(make_reports(spark, [{"crm_cd": 7}]), warehouse)
    job.start(stream_df).awaitTermination()
    assert collect_sorted_tuples(warehouse.read().view(), "dr_no", "crm_cd") == [
        (1, 7),
        (2, 500),
    ]


def test_line_ingest_matches_batch_result(spark, messy_data, namespace, deliver):
    lines_df = read_extract_lines(spark, messy_data)
    failures = [
        stop_at_write(extracts.QUARANTINE_TABLE),
        stop_at_write("file_audit", after=True),
    ]
    for batch_df, failure in zip(
        split_into_unordered_batches(lines_df, parts=2), failures
    ):
        deliver(
            batch_df,
            lambda stream_df: ingest.start_line_ingest(stream_df, namespace),
            failure,
        )
    expected = run_sql(get_sql_definition(replays.stream_extract_ingest), messy_data)
    assert_same_rows(ingest.file_audit(namespace), expected)
    accepted_df, _ = extracts.parse_lines(lines_df)
    assert_same_rows(
        namespace.read(extracts.RAW_TABLE, accepted_df.schema), accepted_df
    )


def test_csv_files_are_ingested_once_in_arrival_order(namespace, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    header = ",".join(schemas.REPORT.names)
    first_line, second_line = (
        csv_line(DEFAULT_REPORT | {"dr_no": dr_no}) for dr_no in (1, 2)
    )
    for name, lines in [
        ("z.csv", [second_line, "", first_line]),
        ("a.csv", [first_line]),
        ("b.csv", []),
    ]:
        (inbox / name).write_text("\n".join([header, *lines]) + "\n")
        ingest.start_file_ingest(str(inbox), namespace).awaitTermination()
    ingest.start_file_ingest(str(inbox), namespace).awaitTermination()

    expected_audit = [("a.csv", 2, 1, 0), ("b.csv", 1, 0, 0), ("z.csv", 4, 2, 1)]
    assert collect_sorted_tuples(ingest.file_audit(namespace)) == expected_audit
    raw_rows = collect_sorted_tuples(
        namespace.read(extracts.RAW_TABLE, schemas.RAW), "load_seq", "dr_no"
    )
    assert [dr_no for _, dr_no in raw_rows] == [2, 1, 1]
    rejected_df = namespace.spark.read.parquet(
        namespace.path(extracts.QUARANTINE_TABLE)
    )
    assert collect_sorted_tuples(rejected_df, "file_name", "line_no", "reason") == [
        ("z.csv", 3, "field_count")
    ]


def test_replay_resumes_after_failure(spark, messy_data, namespace):
    job = replays.stream_quality_monitor
    with stop_at_write(INBOX, skip=1), pytest.raises(Stop):
        job(spark, messy_data, namespace.root)
    expected = run_sql(get_sql_definition(job), messy_data)
    for _ in range(2):
        assert_same_rows(job(spark, messy_data, namespace.root), expected)


def test_replay_processes_rows_appended_to_feed(spark, namespace, tmp_path):
    first_batch = [{"load_seq": seq} for seq in (10, 20, 30, 40)]
    later_batch = [{"load_seq": seq} for seq in (5, 20, 50)]
    for rows, expected_counts in ((first_batch, (4, 0)), (later_batch, (7, 1))):
        make_feed(spark, rows).write.mode("append").parquet(
            f"{tmp_path}/incident_feed.parquet"
        )
        quality_df = replays.stream_quality_monitor(
            spark, str(tmp_path), namespace.root
        )
        assert collect_sorted_tuples(quality_df, "row_count", "repeated_rows") == [
            expected_counts
        ]
