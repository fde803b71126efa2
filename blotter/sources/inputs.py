"""Readers for input tables. Tables in a data directory are stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.errors import RefusedInputError
from blotter.sources import filesystem
from blotter.sources.namespace import conform_to_schema


def read_reports(spark: SparkSession, source: str) -> DataFrame:
    """Read reports from a Parquet path or catalog table and conform them to the raw schema.

    Extra columns are ignored. If `load_seq` is missing, a row hash is used as the load order, so
    the choice between versions of a report is arbitrary but deterministic.
    """
    if filesystem.exists(spark, source):
        df = spark.read.parquet(source)
    elif "/" not in source and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        raise RefusedInputError(f"{source} is neither a path nor a table")
    source_cols = {name.lower() for name in df.columns}
    if missing_cols := [
        name for name in schemas.REPORT.names if name not in source_cols
    ]:
        raise RefusedInputError(f"{source} lacks the columns {', '.join(missing_cols)}")
    if "load_seq" not in source_cols:
        # Hashing the columns directly skips nulls, so rows differing only in null positions would collide.
        row_json = F.to_json(F.struct(*schemas.REPORT.names))
        df = df.withColumn("load_seq", F.xxhash64(row_json))
    return conform_to_schema(df, schemas.RAW)


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table from `data_dir` with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet").to(schema)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer: all report versions and duplicates, with their load sequence numbers."""
    return read_input(spark, data_dir, "raw_incidents", schemas.RAW)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new and revised reports, which has at-least-once delivery."""
    return read_input(spark, data_dir, "incident_feed", schemas.FEED)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV extracts, with one row per line."""
    return read_input(spark, data_dir, "extract_lines", schemas.EXTRACT_LINES)


def read_supplement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the supplemental reports, which extend the raw layer and have their own report numbers."""
    return read_input(spark, data_dir, "supplement_incidents", schemas.RAW)


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw roster of staff units on duty per area number and month."""
    return read_input(spark, data_dir, "staff_on_duty", schemas.ROSTER)
