"""Report revisions: latest-version resolution and case status history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.operators.dedupe import first_per_key
from blotter.operators.key_ranges import KeyDistribution
from blotter.operators.members import filter_not_null
from blotter.operators.runs import build_validity_periods
from blotter.schemas import BIGINT, LOCAL_TIME, TEXT
from blotter.warehouse.fact import select_first_versions, with_natural_keys

# Values of `action`: how deliveries have changed a report since the raw table was loaded.
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
# The columns needed to decide whether an incoming row supersedes a stored one.
VERSION_SCHEMA = schemas.columns(
    dr_no=BIGINT, load_seq=BIGINT, entered_at=LOCAL_TIME, action=TEXT
)


def build_baseline_versions(
    raw: DataFrame, *, spread: KeyDistribution | None = None
) -> DataFrame:
    """Return each report's first raw row as a baseline that any delivered version supersedes."""
    return select_first_versions(raw, spread=spread).withColumns(
        {"entered_at": F.lit(None).cast(LOCAL_TIME), "action": F.lit(KEPT)}
    )


def find_superseding_versions(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed's latest versions that are new or supersede `current` (one row per report).

    Versions are ordered by `entered_at`, with null as oldest, and then by `load_seq`. Each result
    row includes its `action` and the row it replaces as the struct `replaced`. Reapplying a feed
    yields no rows.
    """
    feed = filter_not_null(feed, "dr_no")
    latest_versions = first_per_key(
        feed, ["dr_no"], [F.desc_nulls_last("entered_at"), F.desc("load_seq")]
    )
    previous_versions = current.select("dr_no", F.struct("*").alias("replaced"))
    previous_action = F.col("replaced.action")
    is_newer = F.expr(
        "(entered_at, load_seq) > (replaced.entered_at, replaced.load_seq)"
    )
    action = F.when(previous_action.isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
    return (
        latest_versions.join(previous_versions, "dr_no", "left")
        .where(previous_action.isNull() | (previous_action == KEPT) | is_newer)
        .withColumn("action", action)
    )


def build_status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per validity period of a report's normalized status."""
    versions = with_natural_keys(filter_not_null(feed, "dr_no", "entered_at"))
    periods = build_validity_periods(
        versions, "dr_no", ["entered_at", "load_seq"], "status"
    )
    return periods.withColumn("is_current", F.isnull("valid_to"))
