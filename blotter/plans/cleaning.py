"""Jobs that show the effect of each of the load's cleaning rules on the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import codes, dates
from blotter.operators import members
from blotter.operators.frames import union_all
from blotter.sources.inputs import read_raw
from blotter.warehouse.dimensions import (
    CODED_DIMENSIONS,
    extract_code_descriptions,
    extract_members,
)
from blotter.warehouse.fact import select_first_versions


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a non-null weapon code, which populate the weapon dimension."""
    filtered_df = members.filter_not_null(read_raw(spark, data_dir), "weapon_used_cd")
    return filtered_df.select("load_seq", "dr_no", "weapon_used_cd", "weapon_desc")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its row count and parsed date."""
    return _count_raw_values(spark, data_dir, "date_occ").withColumn(
        "date", dates.parse_date("date_occ")
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw row's year, month, day and weekday, or nulls if it has no valid date."""
    dates_df = read_raw(spark, data_dir).select(
        "load_seq", dates.parse_date("date_occ").alias("date")
    )
    return dates_df.withColumns(dates.date_parts("date"))


def normalize_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw status with its row count and normalized code."""
    return _count_raw_values(spark, data_dir, "status").withColumn(
        "code", codes.normalize_code("status")
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of reporting district and area number."""
    return members.select_distinct_members(
        read_raw(spark, data_dir), ["rpt_dist_no", "area"]
    )


def dominant_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent description and its count per offence, premise and weapon code."""
    descriptions_df = extract_code_descriptions(read_raw(spark, data_dir))
    return members.get_most_frequent_value(
        descriptions_df, ["dimension", "code"], "description"
    )


def unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """List coded dimension members. `is_added` flags unknown members whose code no report uses."""
    raw_df = read_raw(spark, data_dir)
    return union_all(
        extract_members(dimension, raw_df)
        .select(
            F.lit(dimension.name), dimension.code, dimension.description, "is_added"
        )
        .toDF("dimension", "code", "description", "is_added")
        for dimension in CODED_DIMENSIONS
    )


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table, keeping all columns of each report's first version."""
    return select_first_versions(read_raw(spark, data_dir), wide=True)


def _count_raw_values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_raw(spark, data_dir).groupBy(column).agg(F.count("*").alias("raw_rows"))
