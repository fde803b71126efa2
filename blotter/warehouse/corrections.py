"""Merge-on-read table holding the latest version of each report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import IncompleteBuildError
from blotter.operators.dedupe import first_per_key
from blotter.operators.frames import union_all
from blotter.operators.joins import anti_join_keys
from blotter.operators.key_ranges import (
    KeyDistribution,
    cluster_by_key,
    measure_key_distribution,
    prune_to_delivery_keys,
)
from blotter.session import run_concurrently
from blotter.sources import filesystem
from blotter.sources.batches import BatchTable
from blotter.sources.keyed_log import KeyedLog
from blotter.sources.namespace import Namespace, conform_to_schema
from blotter.warehouse.incremental import quarantine_unnumbered
from blotter.warehouse.revisions import (
    VERSION_SCHEMA,
    build_baseline_versions,
    find_superseding_versions,
)

BASE_TABLE = "current_reports/base"
REVISIONS_TABLE = "current_reports/revisions"
CURRENT_REPORT_SCHEMA = schemas.concat_schemas(
    schemas.FEED, schemas.columns(action=schemas.TEXT)
)

# A merge triggers compaction when the revision log exceeds this fraction of the base's size.
COMPACTION_RATIO = 0.25


class CurrentReports:
    """One row per report, stored as a base snapshot plus a log of later revisions.

    Corrections can affect reports of any age, so updating in place would rewrite nearly every file
    on each delivery. Instead, a merge appends only the superseding rows, and the log is compacted
    into a new base once it grows large enough. Each is a single atomic write, so an interrupted
    merge is applied either fully or not at all and is safe to retry. The base and the log are both
    sorted by `dr_no`, so a merge scans only the key ranges around the incoming reports.
    """

    def __init__(
        self, namespace: Namespace, compaction_share: float = COMPACTION_RATIO
    ) -> None:
        self._namespace = namespace
        self._compaction_share = compaction_share
        self._bases = BatchTable(namespace, BASE_TABLE)

    def create_if_absent(self, raw: DataFrame) -> None:
        """Initialize the table with the first version of each report in `raw`, unless it exists."""
        if self._bases.finished_batches() == 0:
            distribution = measure_key_distribution(raw, "dr_no")
            self._write_base(
                build_baseline_versions(raw, spread=distribution), distribution
            )

    def read(self) -> DataFrame:
        """Return the base snapshot with the latest revisions applied."""
        base, revision_log = self._parts()
        revisions = revision_log.batches.finished(CURRENT_REPORT_SCHEMA)
        unchanged = anti_join_keys(base, revisions, "dr_no")
        return conform_to_schema(
            unchanged.unionByName(_get_latest_versions(revisions)),
            CURRENT_REPORT_SCHEMA,
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the reports in `feed` that are new or supersede the stored version."""
        base, revision_log = self._parts()
        batch_id = revision_log.batches.finished_batches()
        distribution = measure_key_distribution(feed, "dr_no")
        stored_versions = [
            prune_to_delivery_keys(
                base, feed, "dr_no", delivered=distribution.rows
            ).select(*VERSION_SCHEMA.names),
            revision_log.search(batch_id, feed, delivered=distribution.rows),
        ]
        upserts = find_superseding_versions(
            _get_latest_versions(union_all(stored_versions)), feed
        )
        run_concurrently(
            self._namespace.spark,
            lambda: revision_log.write(
                batch_id,
                conform_to_schema(upserts, CURRENT_REPORT_SCHEMA),
                spread=distribution,
            ),
            lambda: quarantine_unnumbered(feed, self._namespace),
        )
        log_bytes, base_bytes = (
            filesystem.folder_size(self._namespace.spark, folder)
            for folder in (
                self._namespace.path(revision_log.name),
                self._bases.path(self._base_id()),
            )
        )
        if log_bytes > self._compaction_share * base_bytes:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a new base snapshot with an empty revision log."""
        base, revision_log = self._parts()
        versions = union_all([base, revision_log.batches.finished(VERSION_SCHEMA)])
        self._write_base(self.read(), measure_key_distribution(versions, "dr_no"))

    def _write_base(self, reports: DataFrame, distribution: KeyDistribution) -> None:
        clustered = cluster_by_key(reports, "dr_no", spread=distribution)
        self._bases.write(
            self._base_id() + 1, conform_to_schema(clustered, CURRENT_REPORT_SCHEMA)
        )

    def _base_id(self) -> int:
        return self._bases.finished_batches() - 1

    def _parts(self) -> tuple[DataFrame, KeyedLog]:
        """Return the latest base snapshot and its revision log."""
        base_id = self._base_id()
        if base_id < 0:
            raise IncompleteBuildError(
                f"{self._namespace.path(BASE_TABLE)} has not been created"
            )
        revision_log = KeyedLog(
            self._namespace, f"{REVISIONS_TABLE}-{base_id}", "dr_no", VERSION_SCHEMA
        )
        return self._bases.read(base_id, CURRENT_REPORT_SCHEMA), revision_log


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each report's row from its latest batch. Base rows have a null `batch_id` and sort last."""
    return first_per_key(versions, ["dr_no"], [F.desc_nulls_last("batch_id")]).drop(
        "batch_id"
    )
