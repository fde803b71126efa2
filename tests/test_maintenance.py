import shutil
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pytest

from blotter import schemas
from blotter.errors import LiveWarehouseError, IncompleteBuildError
from blotter.functions.codes import UNKNOWN_LABEL
from blotter.quality import reconciliation
from blotter.quality.integrity import compare_age_bands, require_valid_build
from blotter.sources.archive import DeliveryArchive
from blotter.sources.namespace import Namespace
from blotter.warehouse import corrections
from blotter.warehouse.build import build_warehouse
from blotter.warehouse.corrections import CurrentReports
from blotter.warehouse.dimensions import CRIME
from blotter.warehouse.incremental import (
    UNNUMBERED_TABLE,
    insert_if_absent,
    load_delivery,
)
from blotter.warehouse.repair import SUSPECT_FACTS_TABLE, repair_star
from blotter.warehouse.star import Star
from blotter.warehouse.summary import MonthlySummary
from tests.builders import make_feed, make_reports
from tests.support import Stop, stop_at_write, collect_sorted_tuples

MONDAY = datetime(2026, 3, 2)
TUESDAY = datetime(2026, 3, 3)

INCREMENTAL_BATCH = [
    {"dr_no": 1, "crm_cd": 110, "crm_cd_desc": "REWORDED", "vict_age": 99},
    {"dr_no": 2, "crm_cd": 50, "crm_cd_desc": "NEW", "area_name": None},
    {"dr_no": 2, "crm_cd": 60, "crm_cd_desc": "ONLY IN A REVISION"},
    {"dr_no": None, "crm_cd": 70},
]


def assert_batch_is_loaded_once(spark, warehouse):
    assert collect_sorted_tuples(warehouse.dimension(CRIME)) == [
        (1, 110, "THEFT"),
        (2, -1, UNKNOWN_LABEL),
        (3, 50, "NEW"),
        (4, 60, "ONLY IN A REVISION"),
    ]
    fact_rows = collect_sorted_tuples(
        warehouse.read().fact, "dr_no", "crime_key", "area_key", "vict_age"
    )
    assert fact_rows == [(1, 1, 1, 30), (2, 3, None, 30)]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.audit.path(UNNUMBERED_TABLE)), "crm_cd"
    ) == [(70,)]


def test_reloading_batch_writes_no_new_star_schema_files(spark, warehouse):
    def list_table_files():
        return {
            name: sorted(df.inputFiles())
            for name, df in warehouse.read().tables().items()
        }

    build_warehouse(make_reports(spark, [{}]), warehouse)
    load_delivery(make_feed(spark, INCREMENTAL_BATCH), warehouse)
    files_after_first_load = list_table_files()
    load_delivery(make_feed(spark, INCREMENTAL_BATCH), warehouse)
    assert list_table_files() == files_after_first_load
    assert_batch_is_loaded_once(spark, warehouse)


@pytest.mark.parametrize("table", ["dim_crime", "ledger", "fact_crime"])
def test_interrupted_load_completes_on_retry(spark, warehouse, table):
    build_warehouse(make_reports(spark, [{}]), warehouse)
    with stop_at_write(table), pytest.raises(Stop):
        load_delivery(make_feed(spark, INCREMENTAL_BATCH), warehouse)
    load_delivery(make_feed(spark, INCREMENTAL_BATCH), warehouse)
    assert_batch_is_loaded_once(spark, warehouse)


def test_insert_preserves_table_without_success_marker(spark, namespace):
    writer = make_reports(spark, [{"vict_age": 50}]).write
    no_marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(namespace.path("reports"))
    insert_if_absent(namespace, "reports", make_reports(spark, [{}, {}]), "dr_no")
    assert collect_sorted_tuples(
        namespace.read("reports", schemas.RAW), "dr_no", "vict_age"
    ) == [(1, 50), (2, 30)]


def test_load_requires_built_or_reset_warehouse(spark, warehouse):
    batch_df = make_feed(spark, INCREMENTAL_BATCH[:3])
    with pytest.raises(IncompleteBuildError):
        load_delivery(batch_df, warehouse)
    warehouse.reset()
    load_delivery(batch_df, warehouse)
    require_valid_build(batch_df, warehouse.read())


REVISIONS = [
    {"dr_no": 1, "load_seq": 11, "entered_at": TUESDAY, "status": "tied"},
    {"dr_no": 1, "load_seq": 12, "entered_at": TUESDAY, "status": None},
    {"dr_no": 3, "load_seq": 13, "entered_at": None, "status": "undated"},
    {"dr_no": 1, "load_seq": 14, "entered_at": MONDAY, "status": "late"},
    {"dr_no": 3, "load_seq": 15, "entered_at": MONDAY, "status": "dated"},
    {"dr_no": None, "load_seq": 16},
]
EXPECTED_AFTER_MERGE = [
    (1, "updated", None),
    (2, "kept", "OP"),
    (3, "inserted", "dated"),
    (9, "kept", "OP"),
]


def create_report_table(spark, namespace, compaction_share):
    table = CurrentReports(namespace, compaction_share)
    table.create_if_absent(
        make_reports(spark, [{}, {}, {"dr_no": 9}, {"dr_no": 2, "status": "later"}])
    )
    return table


@pytest.fixture(params=[0, 100], ids=["always compacting", "never compacting"])
def current(spark, namespace, request):
    return create_report_table(spark, namespace, request.param)


@pytest.mark.parametrize(
    "parts", [[(0, 6), (0, 6)], [(0, 3), (3, 6)], [(3, 6), (1, 3), (0, 1)]]
)
def test_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, current, parts
):
    for start, end in parts:
        current.merge(make_feed(spark, REVISIONS[start:end]))
    assert (
        collect_sorted_tuples(current.read(), "dr_no", "action", "status")
        == EXPECTED_AFTER_MERGE
    )


def test_merge_writes_only_latest_revisions(spark, namespace):
    current = create_report_table(spark, namespace, compaction_share=100)
    files_before = set(current.read().inputFiles())
    for _ in range(2):
        current.merge(make_feed(spark, REVISIONS))
    files_after = set(current.read().inputFiles())
    assert files_before < files_after
    assert collect_sorted_tuples(
        spark.read.parquet(*map(unquote, files_after - files_before)), "load_seq"
    ) == [(12,), (15,)]


def test_compacted_table_is_readable_from_latest_base_snapshot_alone(
    spark, namespace, tmp_path
):
    create_report_table(spark, namespace, compaction_share=0).merge(
        make_feed(spark, REVISIONS)
    )
    latest_base = f"{corrections.BASE_TABLE}/batch_id=1"
    shutil.copytree(namespace.path(latest_base), tmp_path / "copy" / latest_base)
    table_copy = CurrentReports(Namespace(spark, str(tmp_path / "copy")))
    assert (
        collect_sorted_tuples(table_copy.read(), "dr_no", "action", "status")
        == EXPECTED_AFTER_MERGE
    )


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize(
    "table", [UNNUMBERED_TABLE, corrections.REVISIONS_TABLE, corrections.BASE_TABLE]
)
def test_merge_recovers_from_failure_before_or_after_any_write(
    spark, namespace, table, after
):
    current = create_report_table(spark, namespace, compaction_share=0)
    with stop_at_write(table, after=after), pytest.raises(Stop):
        current.merge(make_feed(spark, REVISIONS))
    current.merge(make_feed(spark, REVISIONS))
    assert (
        collect_sorted_tuples(current.read(), "dr_no", "action", "status")
        == EXPECTED_AFTER_MERGE
    )


def test_partial_writes_are_invisible_to_readers_and_can_be_retried(
    spark, namespace, current
):
    rows_before = collect_sorted_tuples(current.read())
    for batch in ("base/batch_id=1", "revisions-0/batch_id=0"):
        batch_dir = Path(namespace.path(f"current_reports/{batch}"))
        batch_dir.mkdir(parents=True)
        # Simulate a truncated Parquet file left by an interrupted write.
        (batch_dir / "part-0.parquet").write_text("PAR1")
    assert collect_sorted_tuples(current.read()) == rows_before
    current.merge(make_feed(spark, REVISIONS))
    assert (
        collect_sorted_tuples(current.read(), "dr_no", "action", "status")
        == EXPECTED_AFTER_MERGE
    )


def test_create_if_absent_preserves_existing_report_table(spark, current):
    current.merge(make_feed(spark, REVISIONS))
    current.create_if_absent(make_reports(spark, [{}]))
    assert (
        collect_sorted_tuples(current.read(), "dr_no", "action", "status")
        == EXPECTED_AFTER_MERGE
    )


def test_merge_requires_existing_report_table(spark, namespace):
    with pytest.raises(IncompleteBuildError):
        CurrentReports(namespace).merge(make_feed(spark, REVISIONS))


PARTITION_KEY_UPDATES = [
    {"dr_no": 1, "load_seq": 11, "entered_at": TUESDAY, "area_name": "South"},
    {"dr_no": 2, "load_seq": 12, "date_occ": None},
    {"dr_no": 3, "load_seq": 13, "date_occ": "2/1/2021"},
    {"dr_no": 4, "load_seq": 14, "date_occ": "2/1/2021"},
]
EXPECTED_AFTER_PARTITION_UPDATES = [("North", 202102, 2), ("South", 202101, 1)]


@pytest.fixture
def summary(spark, namespace):
    table = MonthlySummary(namespace)
    initial_df = table.create_if_absent(make_reports(spark, [{}, {}, {"area": None}]))
    assert collect_sorted_tuples(initial_df) == [("North", 202101, 2)]
    return table


def test_corrections_move_incidents_between_summary_groups(spark, summary):
    stale_update = {
        "dr_no": 1,
        "load_seq": 20,
        "entered_at": MONDAY,
        "area_name": "East",
    }
    for batch in (PARTITION_KEY_UPDATES, PARTITION_KEY_UPDATES, [stale_update]):
        assert (
            collect_sorted_tuples(summary.refresh(make_feed(spark, batch)))
            == EXPECTED_AFTER_PARTITION_UPDATES
        )
    summary.refresh(
        make_feed(spark, [stale_update | {"load_seq": 21, "entered_at": TUESDAY}])
    )
    assert collect_sorted_tuples(summary.read()) == [
        ("East", 202101, 1),
        ("North", 202102, 2),
    ]


def test_interrupted_refresh_preserves_previous_counts(spark, summary):
    with stop_at_write("monthly_summary"), pytest.raises(Stop):
        summary.refresh(make_feed(spark, PARTITION_KEY_UPDATES))
    assert collect_sorted_tuples(summary.read()) == [("North", 202101, 2)]
    assert (
        collect_sorted_tuples(summary.refresh(make_feed(spark, PARTITION_KEY_UPDATES)))
        == EXPECTED_AFTER_PARTITION_UPDATES
    )


@pytest.mark.parametrize("hot_key_rows", [3, 100])
def test_finds_skipped_versions_with_and_without_hot_keys(spark, hot_key_rows):
    revision = {"dr_no": 1, "load_seq": 3, "status": "op", "time_occ": None}
    rows = (
        [{"dr_no": 1, "load_seq": 1}] * 2
        + [revision] * 2
        + [{"dr_no": 1}, {}, {"dr_no": 6}, {}]
    )
    assert collect_sorted_tuples(
        reconciliation.skipped_versions(make_reports(spark, rows), hot_key_rows)
    ) == [
        (3, 1, 1, "time_occ,status", 2),
        (5, 1, 1, "", 0),
        (7, 6, 6, "", 0),
    ]


@pytest.mark.parametrize("tables", ["small_data", "messy_data"])
def test_repaired_star_schema_passes_validation_without_data_loss(
    spark, request, warehouse, tables
):
    invalid_star = Star.from_inputs(spark, request.getfixturevalue(tables))
    repair_star(invalid_star, warehouse)
    repaired_star = warehouse.read()
    require_valid_build(invalid_star.fact.where("dr_no IS NOT NULL"), repaired_star)
    assert compare_age_bands(repaired_star.fact).where("NOT correct").isEmpty()
    for dimension, dimension_df in repaired_star.dimensions.items():
        for key_columns in ([dimension.key], dimension.natural_key):
            assert (
                len(set(collect_sorted_tuples(dimension_df, *key_columns)))
                == dimension_df.count()
            )

    suspect_df = warehouse.audit.read(SUSPECT_FACTS_TABLE, schemas.FACT)
    valid_df = repaired_star.fact.join(suspect_df, "dr_no", "left_anti")
    assert valid_df.count() + suspect_df.count() == invalid_star.fact.count()
    with pytest.raises(LiveWarehouseError):
        repair_star(repaired_star, warehouse)


def test_archive_compaction_is_atomic_for_readers(spark, namespace):
    archive = DeliveryArchive(namespace)
    duplicate_row = {"load_seq": 1, "dr_no": None, "entered_at": MONDAY, "status": ""}
    archive.add(
        make_feed(
            spark,
            [duplicate_row, duplicate_row, {"entered_at": TUESDAY}, {"status": None}],
        )
    )
    uncompacted_rows = collect_sorted_tuples(archive.read())
    assert len(archive.read().inputFiles()) == 3
    for after in (False, True):
        with stop_at_write("compacted", after=after), pytest.raises(Stop):
            archive.compact()
        assert collect_sorted_tuples(archive.read()) == uncompacted_rows

    for _ in range(2):
        archive.compact()
        compacted_rows = collect_sorted_tuples(
            archive.read(), "load_seq", "status", "copies"
        )
        assert compacted_rows == [(1, "", 2), (3, "OP", 1), (4, None, 1)]
    archive.add(make_feed(spark, [duplicate_row]))
    archive.compact()
    assert collect_sorted_tuples(archive.read(), "load_seq", "copies") == [
        (1, 3),
        (3, 1),
        (4, 1),
    ]
    assert len(archive.read().inputFiles()) == 1
