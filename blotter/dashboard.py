"""Pipelines that build each set of dashboard tables in a single run."""

from pyspark.sql import DataFrame

from blotter.analytics import baseline, volatility, weapons
from blotter.analytics.incidents import Incidents
from blotter.analytics.limits import (
    DASHBOARD_PREMISE_THRESHOLD,
    LARGE_DIVISION_THRESHOLD,
)
from blotter.analytics.reports import division_scorecard
from blotter.analytics.series import monthly_counts
from blotter.functions.dates import YearRange
from blotter.quality.integrity import require_valid_build
from blotter.session import run_concurrently
from blotter.sources.exports import export_csv
from blotter.sources.extracts import load_extract
from blotter.sources.namespace import Namespace
from blotter.warehouse.build import build_warehouse
from blotter.warehouse.star import Star, Warehouse


def refresh_dashboard(lines_df: DataFrame, namespace: Namespace) -> DataFrame:
    """Rebuild `raw`, `warehouse` and `exports` from extract lines and return the scorecard.

    The scorecard is exported only if the new star schema has one fact per report and valid keys.
    """
    raw_df, _ = load_extract(lines_df, namespace.child("raw"))
    warehouse = Warehouse(namespace.child("warehouse"))
    summary_df = build_warehouse(raw_df, warehouse)
    star = warehouse.read()
    run_concurrently(
        namespace.spark,
        lambda: warehouse.audit.write("load_summary", summary_df),
        lambda: require_valid_build(raw_df, star),
    )
    scorecard_df = division_scorecard(Incidents.from_star(star))
    return export_csv(namespace.child("exports"), "division_scorecard", scorecard_df)


def write_period_dashboards(
    star: Star,
    namespace: Namespace,
    years: YearRange | None = None,
    premise_limit: int = DASHBOARD_PREMISE_THRESHOLD,
    division_limit: int = LARGE_DIVISION_THRESHOLD,
) -> DataFrame:
    """Write the `seasonal_volatility`, `local_vs_citywide` and `weapon_risk` tables for `years`.

    If `years` is omitted, all facts with a date are used. Returns the division-premise pairs where
    both exceed their thresholds, with their weapon rate and the division's monthly volatility.
    """
    incidents = Incidents.from_star(star).dated(years)
    risk_df = weapons.risk_report(incidents, premise_limit, division_limit)
    *_, high_volume_df = run_concurrently(
        namespace.spark,
        lambda: namespace.write(
            "seasonal_volatility", volatility.seasonal_report(incidents)
        ),
        lambda: namespace.write(
            "local_vs_citywide", baseline.local_vs_citywide(incidents)
        ),
        lambda: namespace.write(
            "weapon_risk", risk_df.where("premise_kept AND division_kept")
        ),
    )
    volatility_df = volatility.summarize_volatility(monthly_counts(incidents)).drop(
        "incidents"
    )
    return high_volume_df.join(volatility_df, "division").select(
        "division", "premise", "incidents", "weapon_rate", "months", "volatility_index"
    )
