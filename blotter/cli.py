"""Build, load, check and analyse a star-schema warehouse of incident reports."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter import schemas
from blotter.analytics import (
    baseline,
    emerging,
    estimates,
    reports,
    series,
    staffing,
    volatility,
    weapons,
    zones,
)
from blotter.analytics.incidents import Incidents
from blotter.analytics.limits import VOLUME_THRESHOLDS
from blotter.dashboard import refresh_dashboard
from blotter.errors import BlotterError, RefusedInputError
from blotter.functions.dates import YearRange
from blotter.models import clusters, expected_counts, forecast
from blotter.operators.thresholds import Threshold
from blotter.plans.catalog import get_all_jobs
from blotter.quality.acceptance import run_acceptance_checks, require_acceptance
from blotter.quality.integrity import validate_keys
from blotter.session import start_session
from blotter.sources.exports import export_csv
from blotter.sources.extracts import read_csv_lines
from blotter.sources.inputs import read_reports
from blotter.sources.namespace import Namespace
from blotter.streaming import monitors
from blotter.streaming.ingest import file_audit, start_file_ingest
from blotter.streaming.runtime import stream_table
from blotter.streaming.warehouse_load import WarehouseStream
from blotter.warehouse.build import build_warehouse
from blotter.warehouse.incremental import load_delivery
from blotter.warehouse.repair import repair_star
from blotter.warehouse.star import Warehouse

ANALYSES: dict[str, Callable[[Incidents], DataFrame]] = {
    "division-volatility": volatility.division_ranking,
    "yearly-volatility": volatility.yearly_ranking,
    "district-volatility": volatility.district_ranking,
    "volatility-sources": volatility.volatility_sources,
    "level-shifts": volatility.level_shifts,
    "seasonal-volatility": volatility.seasonal_report,
    "local-vs-citywide": baseline.local_vs_citywide,
    "monthly-deviation": baseline.monthly_deviation,
    "deviation-streaks": baseline.deviation_streaks,
    "citywide-correlation": baseline.citywide_correlation,
    "monthly-pivot": series.monthly_pivot,
    "daily-spikes": staffing.daily_spikes,
    "shift-profile": staffing.hour_weekday_profile,
    "staffing": staffing.seasonal_allocation,
    "staff-transfers": staffing.staff_transfers,
    "forecast": forecast.forecast_demand,
    "expected-counts": expected_counts.seasonal_premise_baseline,
    "district-clusters": clusters.district_season_clusters,
    "weapon-risk": weapons.risk_report,
    "premise-intensity": weapons.premise_intensity,
    "top-risk-premises": weapons.top_risk_premises,
    "division-weapon-rates": weapons.division_rates,
    "weapon-rate-spread": weapons.rate_spread,
    "weapon-rate-intervals": weapons.rate_intervals,
    "adjusted-weapon-rates": weapons.premise_adjusted_rates,
    "weapon-rate-shift": weapons.rate_shift,
    "risk-grid": zones.risk_grid,
    "hot-zones": zones.hot_zones,
    "emerging-zones": emerging.emerging_zones,
    "hot-spot-persistence": zones.hot_spot_persistence,
    "place-concentration": zones.place_concentration,
    "repeat-risk": zones.repeat_risk,
    "demand-centres": clusters.demand_centres,
    "repeat-locations": estimates.repeat_locations,
    "trend": reports.trend_over_time,
    "areas": reports.area_comparison,
    "weapons": reports.weapon_usage,
    "victims": reports.victim_demographics,
    "victim-ages": estimates.victim_age_quantiles,
    "weekends": reports.weekend_vs_weekday,
    "top-offences": reports.top_offences,
    "offence-pairs": reports.offence_pairs,
    "outcomes": reports.status_by_offence,
    "scorecard": reports.division_scorecard,
    "sample": estimates.stratified_sample,
}

MONITORS = {
    "capacity-gaps": monitors.start_capacity_gaps,
    "weapon-rates": monitors.start_weapon_rate_windows,
    "quality": monitors.start_daily_quality,
}

THRESHOLD_PARAMETERS = {"premise": {"premise_limit", "reliable"}, "division": {"large"}}

MAX_DISPLAY_ROWS = 40
MAX_COLUMN_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it refuses its input or a check fails."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    try:
        result = command() if command is jobs else command(start_session(), **arguments)
    except BlotterError as error:
        print(f"blotter: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.orderBy(*result.columns).show(
            MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH, vertical=command is build
        )
    return 0


def ingest(
    spark: SparkSession, inbox: str, target: str, every: str | None
) -> DataFrame:
    """Append the CSV files of a folder to TARGET/raw_incidents, each exactly once."""
    namespace = Namespace(spark, target)
    start_file_ingest(inbox, namespace, every).awaitTermination()
    return file_audit(namespace)


def build(
    spark: SparkSession, raw: str, warehouse: str, refuse_invalid_dates: bool
) -> DataFrame:
    """Build or replace the warehouse from a raw table: a Parquet path or a catalog name."""
    rows = read_reports(spark, raw)
    target = Warehouse.at(spark, warehouse)
    return build_warehouse(rows, target, refuse_invalid_dates=refuse_invalid_dates)


def load(spark: SparkSession, delivery: str, warehouse: str) -> DataFrame:
    """Add a delivery's new members and reports to the warehouse."""
    target = Warehouse.at(spark, warehouse)
    load_delivery(read_reports(spark, delivery), target)
    return target.read().table_sizes()


def validate(
    spark: SparkSession, warehouse: str, raw: str | None, allow_null: list[str]
) -> None:
    """Check all the warehouse's keys and age bands, and given a raw table its number of facts."""
    star = Warehouse.at(spark, warehouse).read()
    checks = run_acceptance_checks(
        star, read_reports(spark, raw) if raw else None, allow_null
    )
    checks.orderBy("check_name", "subject").show(MAX_DISPLAY_ROWS)
    require_acceptance(checks)


def repair(spark: SparkSession, warehouse: str, target: str) -> DataFrame:
    """Write a copy of a damaged warehouse without doubles, orphans and wrong age bands."""
    repaired = Warehouse.at(spark, target)
    repair_star(Warehouse.at(spark, warehouse).read(), repaired)
    return validate_keys(repaired.read())


def publish(spark: SparkSession, warehouse: str, database: str) -> None:
    """Offer the warehouse's tables to SQL users as views in a catalog database."""
    Warehouse.at(spark, warehouse).register_views(database)


def dashboard(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Go from a folder of CSV files to a checked warehouse and the division scorecard."""
    return refresh_dashboard(read_csv_lines(spark, inbox), Namespace(spark, target))


def export(spark: SparkSession, warehouse: str, target: str) -> None:
    """Write the warehouse's tables as CSV folders."""
    Warehouse.at(spark, warehouse).read().export_csv(Namespace(spark, target))


def report(
    spark: SparkSession,
    name: str,
    warehouse: str,
    target: str | None,
    years: YearRange | None,
    premise_limit: int | None,
    division_limit: int | None,
) -> DataFrame:
    """Analyse the warehouse, and with a target export the whole result as CSV."""
    incidents = Incidents.from_star(Warehouse.at(spark, warehouse).read())
    options = _build_analysis_kwargs(
        name, years, {"premise": premise_limit, "division": division_limit}
    )
    result = ANALYSES[name](incidents.dated(years) if years else incidents, **options)
    return export_csv(Namespace(spark, target), name, result) if target else result


def stream(
    spark: SparkSession, name: str, inbox: str, warehouse: str, every: str | None
) -> None:
    """Follow the feed files that arrive in a folder, to load or to monitor them."""
    feed = stream_table(spark, inbox, schemas.FEED)
    target = Warehouse.at(spark, warehouse)
    namespace = target.namespace.child(f"monitors/{name}")
    if name == "load":
        query = WarehouseStream(target).start(feed, every)
    elif name == "description-drift":
        query = monitors.start_description_drift(
            feed, target.dimensions, namespace, every
        )
    else:
        query = MONITORS[name](feed, namespace, every)
    query.awaitTermination()


def run(spark: SparkSession, job: str, data: str, target: str | None) -> DataFrame:
    """Run a ready-made job on a data folder; a target receives its tables and TARGET/result."""
    function = get_all_jobs()[job]
    writes_tables = "target" in inspect.signature(function).parameters
    result = function(spark, data, target) if writes_tables else function(spark, data)
    return Namespace(spark, target).write("result", result) if target else result


def jobs() -> None:
    """List the ready-made jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _build_analysis_kwargs(
    analysis: str, years: YearRange | None, limits: Mapping[str, int | None]
) -> dict:
    """The chosen years and limits, under the names by which an analysis takes them."""
    taken = inspect.signature(ANALYSES[analysis]).parameters
    options = {name: years for name in ("years", "history") if name in taken}
    for group, limit in limits.items():
        if limit is None:
            continue
        if "limits" in taken:
            options["limits"] = options.get("limits", VOLUME_THRESHOLDS) | {
                group: Threshold(limit)
            }
        elif names := THRESHOLD_PARAMETERS[group] & taken.keys():
            options |= dict.fromkeys(names, limit)
        else:
            raise RefusedInputError(f"{analysis} has no {group} limit")
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *paths: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True)
        return subparser

    every = {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes', say",
    }
    add(ingest, "inbox", "target").add_argument("--every", **every)
    add(build, "raw", "warehouse").add_argument(
        "--refuse-invalid-dates", action="store_true"
    )
    add(load, "delivery", "warehouse")
    validating = add(validate, "warehouse")
    validating.add_argument(
        "--raw", help="the raw table, of which each report must have one fact"
    )
    validating.add_argument(
        "--allow-null",
        nargs="+",
        default=[],
        choices=schemas.FOREIGN_KEYS,
        metavar="KEY",
    )
    add(repair, "warehouse", "target")
    add(publish, "warehouse", "database")
    add(dashboard, "inbox", "target")
    add(export, "warehouse", "target")
    reporting = add(report, "warehouse")
    reporting.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help=", ".join(ANALYSES)
    )
    reporting.add_argument("--target")
    reporting.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))
    for group in THRESHOLD_PARAMETERS:
        hint = f"the incidents that a {group} must exceed for its rates to count"
        reporting.add_argument(f"--{group}-limit", type=int, metavar="N", help=hint)
    streaming = add(stream, "inbox", "warehouse")
    streaming.add_argument("name", choices=["load", "description-drift", *MONITORS])
    streaming.add_argument("--every", **every)
    running = add(run, "data")
    running.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="see `blotter jobs`"
    )
    running.add_argument("--target")
    add(jobs)
    return parser
