from datetime import datetime

import pytest

from blotter.analytics import casework
from blotter.warehouse.revisions import build_status_history
from tests.builders import make_feed, make_reports
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def history(spark):
    versions = [
        (1, datetime(2026, 1, 5), "OP"),
        (1, datetime(2026, 1, 9), " op "),
        (1, datetime(2026, 2, 4), "CL"),
        (1, datetime(2026, 4, 1), "OP"),
        (2, datetime(2026, 1, 31, 23), "OP"),
        (2, datetime(2026, 2, 1, 1), None),
        (3, None, "OP"),
        (None, datetime(2026, 1, 1), "OP"),
    ]
    rows = [
        dict(zip(("dr_no", "entered_at", "status"), version)) for version in versions
    ]
    return build_status_history(make_feed(spark, rows))


def test_transition_duration_is_measured_from_status_start(history):
    transitions_df = casework.status_transitions(history)
    assert collect_sorted_tuples(
        transitions_df, "from_status", "to_status", "median_days", "share"
    ) == [
        ("CL", "OP", 56, 1.0),
        ("OP", "CL", 30, 0.5),
        ("OP", "UNK", 1, 0.5),
    ]


def test_reopened_case_returns_to_backlog(history):
    assert collect_sorted_tuples(
        casework.case_backlog(history).where("status = 'OP'")
    ) == [
        ("OP", 202601, 2, 0, 2),
        ("OP", 202602, 0, 2, 0),
        ("OP", 202603, 0, 0, 0),
        ("OP", 202604, 1, 0, 1),
    ]


def test_backlog_carries_forward_through_months_without_changes(history):
    assert collect_sorted_tuples(
        casework.case_backlog(history).where("status <> 'OP'")
    ) == [
        ("CL", 202602, 1, 0, 1),
        ("CL", 202603, 0, 0, 1),
        ("CL", 202604, 0, 1, 0),
        ("UNK", 202602, 1, 0, 1),
        ("UNK", 202603, 0, 0, 1),
        ("UNK", 202604, 0, 0, 1),
    ]


def test_reporting_delay_uses_only_first_version_of_new_reports(spark):
    early = {"entered_at": datetime(2021, 1, 7)}
    late = {"entered_at": datetime(2026, 1, 1)}
    rows = [
        late,
        early,
        late | {"dr_no": 2},
        late | {"date_occ": "?"},
        late | {"dr_no": None},
        {},
    ]
    delays_df = casework.reporting_delay(
        make_feed(spark, rows), known=make_reports(spark, [{"dr_no": 1}])
    )
    assert collect_sorted_tuples(delays_df) == [("North", 1, 2, 2, 2)]
