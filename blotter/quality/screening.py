"""Pre-load data quality checks and profiling for reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from blotter import schemas
from blotter.functions.ages import is_known_age
from blotter.functions.columns import any_null
from blotter.functions.dates import parse_date
from blotter.operators.dedupe import top_n_per_key
from blotter.operators.frames import literal_dataframe, union_all
from blotter.operators.members import (
    frequency_order,
    count_value_frequencies,
    filter_not_null,
    select_top_values,
)
from blotter.sources.scratch import checkpoint
from blotter.warehouse.dimensions import AREA, extract_code_descriptions

SEVERE_FAULTS = ("no_dr_no", "bad_date")


def fault_conditions() -> dict[str, Column]:
    """Return named conditions under which a report is unloadable or gets a null or unknown key."""
    return {
        "no_dr_no": F.isnull("dr_no"),
        "no_date": F.isnull("date_occ"),
        "bad_date": F.isnotnull("date_occ") & parse_date("date_occ").isNull(),
        "incomplete_area": any_null(*AREA.natural_key),
        "no_offence": F.isnull("crm_cd"),
        "no_premise": F.isnull("premis_cd"),
        "no_status": F.isnull("status"),
        "unknown_age": ~is_known_age("vict_age"),
    }


def find_report_faults(reports: DataFrame) -> DataFrame:
    """Return one row per `load_seq` and fault. Only faulty rows are shuffled for deduplication."""
    faults = F.array(
        *(F.when(condition, name) for name, condition in fault_conditions().items())
    )
    return (
        reports.select("load_seq", F.explode(faults).alias("fault"), "dr_no")
        .where("fault IS NOT NULL")
        .distinct()
        .withColumn("severe", F.col("fault").isin(*SEVERE_FAULTS))
    )


def count_date_variants(reports: DataFrame) -> DataFrame:
    """Count total and unloadable rows per distinct `date_occ` string, with an example `dr_no`."""
    return reports.groupBy("date_occ").agg(
        F.count("*").alias("raw_rows"),
        F.min("dr_no").alias("first_dr_no"),
        F.count_if(any_null("dr_no", "load_seq")).alias("unloadable_rows"),
    )


def invalid_dates(date_variants: DataFrame) -> DataFrame:
    """Filter the stored output of `count_date_variants` to unparseable dates."""
    return date_variants.where(fault_conditions()["bad_date"]).drop("unloadable_rows")


def count_area_variants(reports: DataFrame) -> DataFrame:
    """Count rows per combination of area number, name and district."""
    return reports.groupBy(*AREA.natural_key).agg(F.count("*").alias("raw_rows"))


def description_conflicts(reports: DataFrame) -> DataFrame:
    """Find codes with multiple descriptions, with the top two and the most frequent one's share."""
    code_key = ["dimension", "code"]
    frequencies = checkpoint(
        count_value_frequencies(
            extract_code_descriptions(reports), code_key, "description"
        )
    )
    totals = frequencies.groupBy(*code_key).agg(
        F.count("*").alias("variants"), F.sum("votes").alias("code_rows")
    )
    top_two = top_n_per_key(
        frequencies, code_key, frequency_order("description"), 2, "place"
    )
    top_descriptions = top_two.groupBy(*code_key).agg(
        F.min_by("description", "place").alias("winner"),
        F.max("votes").alias("winner_rows"),
        F.max_by("description", "place").alias("runner_up"),
        F.min("votes").alias("runner_up_rows"),
    )
    conflicts = totals.where("variants > 1").join(top_descriptions, code_key)
    return conflicts.withColumn("winner_share", F.expr("winner_rows / code_rows"))


def find_area_conflicts(reports: DataFrame) -> DataFrame:
    """Find incomplete or inconsistent areas, each with a `fault` and a suggested correction.

    In analyses, affected reports have no division or form a small spurious one. The suggestion is
    the district's most frequent area number and that area's most frequent name.
    """
    area_variants = checkpoint(count_area_variants(reports))

    def get_most_frequent(key_column: str, value_column: str) -> DataFrame:
        grouped = filter_not_null(area_variants, key_column, value_column).groupBy(
            key_column, value_column
        )
        frequencies = grouped.agg(F.sum("raw_rows").alias("votes"))
        return select_top_values(frequencies, [key_column], value_column).drop("votes")

    district_areas = get_most_frequent("rpt_dist_no", "area").toDF(
        "rpt_dist_no", "usual_area"
    )
    area_names = get_most_frequent("area", "area_name").toDF(
        "suggested_area", "suggested_name"
    )
    fault = (
        F.when(F.isnull("area"), "no_area")
        .when(F.col("area") != F.col("suggested_area"), "other_area")
        .when(F.isnull("area_name"), "no_name")
        .when(F.col("area_name") != F.col("suggested_name"), "other_name")
        .when(F.isnull("rpt_dist_no"), "no_district")
    )
    return (
        area_variants.join(district_areas, "rpt_dist_no", "left")
        .withColumn("suggested_area", F.coalesce("usual_area", "area"))
        .join(area_names, "suggested_area", "left")
        .select(*area_variants.columns, fault.alias("fault"), *area_names.columns)
        .where("fault IS NOT NULL")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus string blanks and max length."""
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    profiles = union_all(
        _profile_columns_of_type(df, data_type) for data_type in data_types
    )
    all_columns = literal_dataframe(
        df.sparkSession,
        [(field.name, field.dataType == schemas.TEXT) for field in df.schema],
        schemas.columns(column_name=schemas.TEXT, is_text=schemas.BOOLEAN),
    )
    count_columns = ["row_count", "null_rows", "distinct_values"]
    blank_rows = F.when(F.col("is_text"), F.col("blank_rows")).alias("blank_rows")
    return (
        all_columns.join(profiles, "column_name", "left")
        .fillna(0, [*count_columns, "blank_rows"])
        .select("column_name", *count_columns, blank_rows, "max_length")
    )


def _profile_columns_of_type(df: DataFrame, data_type: DataType) -> DataFrame:
    """Profile columns of one type in a single scan without casting, pre-aggregating by value."""
    column_names = [field.name for field in df.schema if field.dataType == data_type]
    unpivoted = df.select(
        F.posexplode(F.array(*column_names)).alias("position", "value")
    )
    value_counts = unpivoted.groupBy("position", "value").count()
    text = (
        F.col("value") if data_type == schemas.TEXT else F.lit(None).cast(schemas.TEXT)
    )
    return value_counts.groupBy(
        F.get(F.lit(column_names), "position").alias("column_name")
    ).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.trim(text) == "", F.col("count"))).alias("blank_rows"),
        F.max(F.length(text)).alias("max_length"),
    )
