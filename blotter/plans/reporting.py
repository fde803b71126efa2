"""Jobs for standard reports, pivot tables and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.analytics import casework, estimates, reports
from blotter.dashboard import write_period_dashboards
from blotter.operators.frames import union_all
from blotter.plans.inputs import STUDY_YEARS, raw_incidents
from blotter.session import map_concurrently
from blotter.sources.exports import export_csv
from blotter.sources.inputs import read_feed, read_raw
from blotter.sources.namespace import Namespace
from blotter.sources.scratch import materialize
from blotter.warehouse.revisions import build_status_history
from blotter.warehouse.star import Star

DASHBOARD_RUNS = {
    "all": {"premise_limit": 0, "division_limit": 0},
    "study": {"years": STUDY_YEARS},
    "chosen": {"years": (2020, 2021), "premise_limit": 50, "division_limit": 100},
}


def trend_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citywide incidents per calendar month, with a year-over-year comparison."""
    return reports.trend_over_time(raw_incidents(spark, data_dir))


def area_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare divisions by number and share of incidents."""
    return reports.area_comparison(raw_incidents(spark, data_dir))


def weapon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per weapon, labelled with its canonical description."""
    return reports.weapon_usage(raw_incidents(spark, data_dir))


def victim_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of incidents by victim age band, sex and descent."""
    return reports.victim_demographics(raw_incidents(spark, data_dir))


def approx_victim_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of victim age for each offence."""
    return estimates.victim_age_quantiles(raw_incidents(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday incident counts, in total and per observed day."""
    return reports.weekend_vs_weekday(raw_incidents(spark, data_dir))


def top_offences_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each division's five most frequent offences and their local over-representation."""
    return reports.top_offences(raw_incidents(spark, data_dir))


def offence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of offences that co-occur on the same report."""
    return reports.offence_pairs(raw_incidents(spark, data_dir))


def status_by_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of case statuses for each offence."""
    return reports.status_by_offence(raw_incidents(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize case status transitions in the feed and their durations."""
    return casework.status_transitions(
        materialize(build_status_history(read_feed(spark, data_dir)))
    )


def case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's cases by status at the end of each month."""
    return casework.case_backlog(
        materialize(build_status_history(read_feed(spark, data_dir)))
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of new reports per division, to judge when a month is complete."""
    existing_tables = (
        read_raw(spark, data_dir),
        Star.from_inputs(spark, data_dir).fact,
    )
    known_report_ids = union_all(table.select("dr_no") for table in existing_tables)
    return casework.reporting_delay(read_feed(spark, data_dir), known_report_ids)


def incident_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a cube of the stored star schema by year, division and premise."""
    cube = reports.incident_cube(Star.from_inputs(spark, data_dir))
    return Namespace.at(spark, target).write("incident_cube", cube)


def spreadsheet_sample(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export a weighted sample of 500 incidents per division as CSV."""
    sample = estimates.stratified_sample(raw_incidents(spark, data_dir))
    return export_csv(Namespace.at(spark, target), "incident_sample", sample)


def period_dashboards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the three dashboards of the stored star schema for each entry in `DASHBOARD_RUNS`."""
    star = Star.from_inputs(spark, data_dir)
    namespace = Namespace.at(spark, target)

    def write_run(run_name: str) -> DataFrame:
        pairs = write_period_dashboards(
            star, namespace.child(run_name), **DASHBOARD_RUNS[run_name]
        )
        return pairs.select(F.lit(run_name).alias("run"), "*")

    return union_all(map_concurrently(spark, DASHBOARD_RUNS, write_run).values())
