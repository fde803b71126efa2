"""Reconciliation between the raw table and the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import schemas
from blotter.operators.joins import (
    HOT_KEY_ROWS,
    find_hot_keys,
    prefilter_for_join,
    semi_join_keys,
)
from blotter.sources.scratch import checkpoint, materialize
from blotter.warehouse.fact import select_first_versions


def reconcile_row_counts_by_area(raw: DataFrame) -> DataFrame:
    """Break down raw row counts per area into fact rows, exact duplicates and later versions.

    Single-version reports are resolved in one shuffle. Only the few revised reports are
    aggregated again, because their versions may belong to different areas.
    """
    reports = raw.groupBy("dr_no").agg(
        F.min_by("area", "load_seq").alias("area"),
        F.count("*").alias("copies"),
        F.expr("min(load_seq) < max(load_seq) AS is_revised"),
    )
    partial_counts = checkpoint(
        reports.groupBy("area", F.expr("IF(is_revised, dr_no, NULL) AS dr_no")).agg(
            F.expr("sum(IF(is_revised, 0, copies)) AS copies"),
            F.expr("count_if(NOT is_revised) AS versions"),
            F.count("*").alias("facts"),
        )
    )
    versions = (
        semi_join_keys(raw, partial_counts, "dr_no").groupBy("load_seq", "area").count()
    )
    revised_counts = versions.selectExpr(
        "area", "count AS copies", "1 AS versions", "0 AS facts"
    )
    return (
        revised_counts.unionByName(partial_counts.drop("dr_no"))
        .groupBy("area")
        .agg(
            F.expr("sum(copies) AS raw_rows"),
            F.expr("sum(facts) AS fact_rows"),
            F.expr("sum(copies - versions) AS repeated_rows"),
            F.expr("sum(versions - facts) AS later_versions"),
            F.expr("sum(copies) = sum(facts) AS counts_match"),
        )
    )


def skipped_versions(
    raw: DataFrame, hot_key_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the later versions the load drops, with the columns that differ from the first.

    A scan of `dr_no` alone finds reports with multiple rows. Most get their first version from a
    window function. The few hot keys use a broadcast join instead to avoid skew.
    """
    compare_columns = [name for name in schemas.REPORT.names if name != "dr_no"]
    version = F.struct("load_seq", *compare_columns)
    duplicate_keys = materialize(raw.groupBy("dr_no").count().where("count > 1"))
    hot_keys = find_hot_keys(duplicate_keys, hot_key_threshold)
    is_hot_key = F.col("dr_no").isin(hot_keys)

    report_window = Window.partitionBy("dr_no").orderBy("load_seq")
    non_skewed_df = prefilter_for_join(raw, duplicate_keys, "dr_no").where(~is_hot_key)
    pairs = non_skewed_df.withColumn("kept", F.first(version).over(report_window))
    if hot_keys:
        first_versions = select_first_versions(raw.where(is_hot_key)).select(
            "dr_no", version.alias("kept")
        )
        pairs = pairs.unionByName(
            raw.where(is_hot_key).join(F.broadcast(first_versions), "dr_no")
        )

    diff_sql = ", ".join(
        f"IF({name} <=> kept.{name}, NULL, '{name}')" for name in compare_columns
    )
    return (
        pairs.where("load_seq <> kept.load_seq")
        .withColumn("changed", F.expr(f"array_compact(array({diff_sql}))"))
        .selectExpr(
            "load_seq",
            "dr_no",
            "kept.load_seq AS kept_load_seq",
            "array_join(changed, ',') AS changed_columns",
            "size(changed) AS changed_count",
        )
        .distinct()
    )


def reconcile_reports(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Classify each report's state in the fact table as `missing`, `extra`, `same` or `changed`.

    All stored rows of a report match its first version if and only if their min and max do, so
    both sides are reduced to one row per report before the join.
    """
    carried_values = F.struct(*schemas.CARRIED_COLUMNS)
    expected = select_first_versions(raw).select(
        "dr_no", carried_values.alias("reported")
    )
    stored = (
        fact.where("dr_no IS NOT NULL")
        .groupBy("dr_no")
        .agg(
            F.count("*").alias("copies"),
            F.min(carried_values).alias("low"),
            F.max(carried_values).alias("high"),
        )
    )
    return expected.join(stored, "dr_no", "full").selectExpr(
        "dr_no",
        """CASE WHEN copies IS NULL THEN 'missing'
                WHEN reported IS NULL THEN 'extra'
                WHEN reported = low AND reported = high THEN 'same'
                ELSE 'changed' END AS state""",
        "coalesce(copies, 0) AS stored_rows",
    )
