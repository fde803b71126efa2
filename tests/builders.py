"""Builders for synthetic reports, so tests only need to specify the relevant columns."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.analytics.incidents import Incidents

DEFAULT_REPORT = {
    "date_occ": "01/05/2021 12:00:00 AM",
    "time_occ": 1200,
    "area": 1,
    "area_name": "North",
    "rpt_dist_no": 101,
    "crm_cd": 110,
    "crm_cd_desc": "THEFT",
    "premis_cd": 10,
    "premis_desc": "STREET",
    "status": "OP",
    "status_desc": "Open",
    "vict_age": 30,
    "lat": 41.5,
    "lon": -37.5,
}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples, padding short tuples with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = make_arrow_table((dict(zip(schema.names, row)) for row in rows), schema)
    return spark.createDataFrame(table, schema)


def make_reports(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = schemas.RAW
) -> DataFrame:
    """Build reports from overrides of `DEFAULT_REPORT`; `load_seq` and `dr_no` default to 1..n."""
    records = (
        DEFAULT_REPORT | {"load_seq": row_number, "dr_no": row_number} | dict(row)
        for row_number, row in enumerate(rows, start=1)
    )
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_feed(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build reports with `make_reports`, using the feed schema."""
    return make_reports(spark, rows, schemas.FEED)


def incidents(spark: SparkSession, rows: Iterable[Mapping]) -> Incidents:
    """Build `Incidents` from the output of `make_reports`."""
    return Incidents.from_reports(make_reports(spark, rows))


def make_monthly_reports(counts: Mapping[str, Mapping[int, int]]) -> list[dict]:
    """Build report rows with the given incident count per division and YYYYMM period."""
    return [
        {"area_name": division, "date_occ": f"{period % 100}/1/{period // 100}"}
        for division, period_counts in counts.items()
        for period, count in period_counts.items()
        for _ in range(count)
    ]


def csv_line(report: Mapping) -> str:
    """Format a report as a line of a CSV extract, quoting fields only where required."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(report.get(name)) for name in schemas.REPORT.names)
