"""Reporting delays, status transitions and case backlog, based on the feed's entry timestamps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import (
    month_number,
    parse_date,
    to_period,
    period_of_month_number,
)
from blotter.functions.places import division
from blotter.operators.dedupe import find_rows_to_insert
from blotter.operators.frames import union_all, with_share
from blotter.operators.quantiles import compute_discrete_quantiles
from blotter.sources.scratch import checkpoint

DAY_PERCENTILES = {"median_days": 50, "p90_days": 90, "p99_days": 99}


def reporting_delay(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Compute percentiles of days from incident to first entry, per division (including null).

    A month is undercounted, and the division looks overstaffed, until about `p90_days` later.
    Excludes revisions of reports whose `dr_no` is in `known`, and reports missing a valid date or
    an entry timestamp.
    """
    delay_days = F.date_diff(F.to_date("entered_at"), parse_date("date_occ"))
    delays = feed.withColumns({"division": division(), "days": delay_days})
    new_reports = find_rows_to_insert(known, delays, "dr_no", ["load_seq"])
    return compute_discrete_quantiles(
        new_reports, ["division"], "days", DAY_PERCENTILES, "reports"
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count status transitions and compute percentiles of days spent in the previous status.

    `history` is the stored output of `build_status_history`. `share` is relative to all
    transitions out of `from_status`.
    """
    closed_versions = history.where("NOT is_current").select(
        "dr_no",
        (F.col("version") + 1).alias("version"),
        F.col("status").alias("from_status"),
        F.date_diff(F.to_date("valid_to"), F.to_date("valid_from")).alias("days"),
    )
    next_versions = history.select(
        "dr_no", "version", F.col("status").alias("to_status")
    )
    transitions = closed_versions.join(
        next_versions.where("version > 1"), ["dr_no", "version"]
    )
    group_cols = ["from_status", "to_status"]
    summary = compute_discrete_quantiles(
        transitions, group_cols, "days", DAY_PERCENTILES, "changes"
    )
    return with_share(summary, "changes", within=["from_status"])


def case_backlog(history: DataFrame) -> DataFrame:
    """Return the `entered`, `departed` and month-end `cases` counts per status and month.

    `history` is the stored output of `build_status_history`. Each status has a row for every month
    from its first appearance to the end of the history, including months with no activity. Only
    the endpoints of each validity interval are counted, so cost is independent of its length.
    """
    deltas = [
        history.select(
            "status", to_period("valid_from").alias("period"), F.lit(1).alias("move")
        ),
        history.select(
            "status", to_period("valid_to").alias("period"), F.lit(-1).alias("move")
        ),
    ]
    monthly = checkpoint(
        union_all(deltas)
        .where("period IS NOT NULL")
        .groupBy("status", month_number("period").alias("month"))
        .agg(
            F.expr("count_if(move > 0) AS entered"),
            F.expr("count_if(move < 0) AS departed"),
        )
    )
    status_window = Window.partitionBy("status").orderBy("month")
    (last_month,) = monthly.agg(F.max("month")).first()
    backlog = monthly.withColumns(
        {
            "cases": F.sum(F.col("entered") - F.col("departed")).over(status_window),
            "until": F.coalesce(
                F.lead("month").over(status_window) - 1, F.lit(last_month)
            ),
        }
    )
    return backlog.withColumn("each", F.explode(F.sequence("month", "until"))).select(
        "status",
        period_of_month_number("each").alias("period"),
        F.expr("IF(each = month, entered, 0) AS entered"),
        F.expr("IF(each = month, departed, 0) AS departed"),
        "cases",
    )
