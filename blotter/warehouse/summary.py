"""Persisted monthly counts per division, updated incrementally for new, late and corrected reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.functions.dates import parse_date, to_period
from blotter.functions.places import division
from blotter.operators.dedupe import first_per_key
from blotter.operators.members import filter_not_null
from blotter.schemas import BIGINT, INT, TEXT
from blotter.sources.batches import BatchTable, add_to_totals
from blotter.sources.keyed_log import KeyedLog
from blotter.sources.namespace import Namespace
from blotter.warehouse.revisions import (
    VERSION_SCHEMA,
    build_baseline_versions,
    find_superseding_versions,
)

SUMMARY_KEYS = ("division", "period")
MONTHLY_COUNTS_SCHEMA = schemas.columns(division=TEXT, period=INT, incidents=BIGINT)
SUMMARY_LEDGER_SCHEMA = schemas.concat_schemas(
    VERSION_SCHEMA, schemas.columns(division=TEXT, period=INT)
)


class MonthlySummary:
    """Incident counts per division and YYYYMM period, based on the latest version of each report.

    A ledger tracks the division and period each report is counted under. For a corrected report,
    a refresh decrements the old group and increments the new one, so the raw table is never
    rescanned. The totals are written last and act as the commit: a refresh that fails before
    then has no visible effect and can be retried.
    """

    def __init__(self, namespace: Namespace) -> None:
        self._ledger = KeyedLog(
            namespace, "report_placements", "dr_no", SUMMARY_LEDGER_SCHEMA
        )
        self._totals = BatchTable(namespace, "monthly_summary")

    def create_if_absent(self, raw_df: DataFrame) -> DataFrame:
        """Return the initial counts, building them from each report's first version if absent."""
        if self._totals.has(0):
            return self._totals.read(0, MONTHLY_COUNTS_SCHEMA)
        baseline_df = self._ledger.write(
            0, build_baseline_versions(_assign_summary_keys(raw_df))
        )
        return add_to_totals(
            self._totals, 0, _to_count_deltas(baseline_df, +1), SUMMARY_KEYS
        )

    def refresh(self, feed_df: DataFrame) -> DataFrame:
        """Apply a feed batch idempotently and return the updated counts."""
        batch_id = self._totals.finished_batches()
        current_df = first_per_key(
            self._ledger.search(batch_id, feed_df), ["dr_no"], [F.desc("batch_id")]
        )
        superseding_df = find_superseding_versions(
            current_df, _assign_summary_keys(feed_df, "entered_at")
        )
        updates_df = self._ledger.write(batch_id, superseding_df)
        deltas_df = _to_count_deltas(updates_df, +1).unionByName(
            _to_count_deltas(updates_df.select("replaced.*"), -1)
        )
        return add_to_totals(self._totals, batch_id, deltas_df, SUMMARY_KEYS)

    def read(self) -> DataFrame:
        """Return the counts as of the last completed refresh."""
        return self._totals.read(
            self._totals.finished_batches() - 1, MONTHLY_COUNTS_SCHEMA
        )


def compare_summaries(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two summaries and compute the net change, treating missing counts as 0."""
    before_counts_df = before_df.withColumnRenamed("incidents", "incidents_before")
    after_counts_df = after_df.withColumnRenamed("incidents", "incidents_after")
    return (
        before_counts_df.join(after_counts_df, list(SUMMARY_KEYS), "full")
        .fillna(0, ["incidents_before", "incidents_after"])
        .withColumn("net_change", F.expr("incidents_after - incidents_before"))
    )


def _assign_summary_keys(reports_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    period = to_period(parse_date("date_occ"))
    return reports_df.select(
        "dr_no",
        "load_seq",
        *passthrough_cols,
        division().alias("division"),
        period.alias("period")
    )


def _to_count_deltas(ledger_df: DataFrame, sign: int) -> DataFrame:
    return filter_not_null(ledger_df, *SUMMARY_KEYS).select(
        *SUMMARY_KEYS, F.lit(sign).alias("incidents")
    )
