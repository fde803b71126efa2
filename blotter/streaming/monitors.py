"""Streaming jobs that maintain dashboard tables from the report feed.

Each job has its own namespace, where it overwrites one small table after every batch. The cost of
a batch depends on its row count and the size of that table, not on how long the job has run.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.analytics.staffing import with_capacity_gap
from blotter.analytics.weapons import aggregate_weapon_rates
from blotter.functions.codes import weapon_flag_by_code
from blotter.functions.dates import parse_date, to_period
from blotter.functions.places import division
from blotter.operators.dedupe import first_per_key
from blotter.operators.frames import union_all
from blotter.operators.members import (
    count_value_frequencies,
    filter_not_null,
    select_top_values,
)
from blotter.quality.screening import fault_conditions
from blotter.sources.batches import BatchTable, add_to_totals
from blotter.sources.namespace import Namespace
from blotter.streaming.runtime import start_job
from blotter.streaming.versions import track_min_per_key, record_signed_changes
from blotter.warehouse.dimensions import (
    Dimension,
    extract_code_descriptions,
    union_coded_dimensions,
)

CAPACITY_GAPS = "capacity_gaps"
WEAPON_RATE_WINDOWS = "weapon_rate_windows"
DAILY_QUALITY = "daily_quality"
DESCRIPTION_DRIFT = "description_drift"


def start_capacity_gaps(
    feed: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain `capacity_gaps`: incident count and capacity gap per division and YYYYMM period."""
    group_cols = ["division", "period"]
    enriched_df = feed.withColumns(
        {"division": division(), "period": to_period(parse_date("date_occ"))}
    )

    def process_batch(versions_df: DataFrame, batch_id: int) -> None:
        changes_df = record_signed_changes(namespace, batch_id, versions_df)
        deltas_df = filter_not_null(changes_df, *group_cols).selectExpr(
            *group_cols, "sign AS incidents"
        )
        monthly_df = add_to_totals(
            BatchTable(namespace, "monthly_counts"), batch_id, deltas_df, group_cols
        )
        namespace.write(CAPACITY_GAPS, with_capacity_gap(monthly_df))

    first_versions_df = track_min_per_key(
        enriched_df, "dr_no", ["load_seq", *group_cols]
    )
    return start_job(
        first_versions_df, namespace, process_batch, mode="update", every=every
    )


def start_weapon_rate_windows(
    feed: DataFrame, namespace: Namespace, every: str | None = None, weeks: int = 4
) -> StreamingQuery:
    """Maintain `weapon_rate_windows`: weapon rate per division over sliding entry-time windows.

    A window starts every Monday and lasts `weeks` weeks.
    """
    group_cols = ["division", "entry_day"]
    enriched_df = feed.withColumns(
        {
            "division": division(),
            "entry_day": F.to_date("entered_at"),
            "armed": weapon_flag_by_code("weapon_used_cd"),
        }
    )
    entry_day_start = F.col("entry_day").cast("timestamp_ntz")
    # Windows are aligned to 1970-01-01, a Thursday, so offset by four days to start on Monday.
    window = F.window(entry_day_start, f"{weeks} weeks", "1 week", "4 days")

    def process_batch(versions_df: DataFrame, batch_id: int) -> None:
        changes_df = record_signed_changes(namespace, batch_id, versions_df)
        deltas_df = filter_not_null(changes_df, *group_cols).selectExpr(
            *group_cols, "sign AS incidents", "sign * armed AS weapon_incidents"
        )
        daily_df = add_to_totals(
            BatchTable(namespace, "daily_counts"), batch_id, deltas_df, group_cols
        )
        windowed_df = daily_df.withColumn("window_start", F.to_date(window.start))
        namespace.write(
            WEAPON_RATE_WINDOWS,
            aggregate_weapon_rates(windowed_df, "division", "window_start"),
        )

    first_versions_df = track_min_per_key(
        enriched_df, "dr_no", ["load_seq", *group_cols, "armed"]
    )
    return start_job(
        first_versions_df, namespace, process_batch, mode="update", every=every
    )


def start_daily_quality(
    feed: DataFrame, namespace: Namespace, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_quality`: row, duplicate and fault counts per entry date, including null."""
    faults = fault_conditions()
    counter_conditions = {
        "row_count": F.lit(True),
        "repeated_rows": F.lit(True),
        "no_dr_no": faults["no_dr_no"],
        "no_date": faults["no_date"] | faults["bad_date"],
        "no_area": faults["incomplete_area"],
        "unknown_age": faults["unknown_age"],
    }
    dated_df = feed.withColumn("entry_day", F.to_date("entered_at"))
    indicators_df = dated_df.select(
        "entry_day",
        *(c.cast("int").alias(name) for name, c in counter_conditions.items()),
    )
    # Count every row as a duplicate, then subtract one for the first occurrence of each load_seq.
    first_seen_df = track_min_per_key(dated_df, "load_seq", ["entry_day"])
    adjustments_df = first_seen_df.selectExpr("entry_day", "-1 AS repeated_rows")

    def process_batch(deltas_df: DataFrame, batch_id: int) -> None:
        totals_table = BatchTable(namespace, "daily_counters")
        namespace.write(
            DAILY_QUALITY,
            add_to_totals(totals_table, batch_id, deltas_df, ["entry_day"]),
        )

    return start_job(
        union_all([indicators_df, adjustments_df]),
        namespace,
        process_batch,
        mode="update",
        every=every,
    )


def start_description_drift(
    feed: DataFrame,
    read_dimensions: Callable[[], Mapping[Dimension, DataFrame]],
    namespace: Namespace,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `description_drift`: each code's most frequent feed description vs. the stored one.

    `state` is `new` for codes with no dimension member, and otherwise `same` or `drifted`.
    Dimensions are reloaded for every batch because other loads may have added members.
    """
    key_cols = ["dimension", "code"]
    top_descriptions_table = BatchTable(namespace, "leading_descriptions")

    def process_batch(counts_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the top description is the previous one or one updated in this batch.
        if batch_id > 0:
            counts_df = top_descriptions_table.read(
                batch_id - 1, counts_df.schema
            ).unionByName(counts_df)
        top_df = top_descriptions_table.write(
            batch_id, select_top_values(counts_df, key_cols, "description")
        )
        stored_df = first_per_key(
            union_coded_dimensions(read_dimensions()), key_cols, ["member_key"]
        )
        stored_df = stored_df.withColumnRenamed("description", "stored_description")
        drift_df = top_df.join(stored_df, key_cols, "left").selectExpr(
            *top_df.columns,
            "stored_description",
            """CASE WHEN member_key IS NULL THEN 'new'
                    WHEN description <=> stored_description THEN 'same'
                    ELSE 'drifted' END AS state""",
        )
        namespace.write(DESCRIPTION_DRIFT, drift_df)

    counts_df = count_value_frequencies(
        extract_code_descriptions(feed), key_cols, "description"
    )
    return start_job(counts_df, namespace, process_batch, mode="update", every=every)
