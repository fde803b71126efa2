"""Read incidents from the raw table or the star schema in a data directory."""

from pyspark.sql import SparkSession

from blotter.analytics.incidents import Incidents
from blotter.sources.inputs import read_raw
from blotter.warehouse.star import Star

# Year range for jobs that specify a study period. All other jobs cover every year.
STUDY_YEARS = (2020, 2025)


def raw_incidents(spark: SparkSession, data_dir: str) -> Incidents:
    """Read incidents from the raw table, keeping the first version of each report."""
    return Incidents.from_reports(read_raw(spark, data_dir))


def read_stored_incidents(spark: SparkSession, data_dir: str) -> Incidents:
    """Read incidents from the stored star schema's fact table."""
    return Incidents.from_star(Star.from_inputs(spark, data_dir))
