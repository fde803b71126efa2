"""Integrity checks for a stored star schema, since Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import IntegrityCheckError
from blotter.functions.ages import UNKNOWN_AGE, age_band_key
from blotter.functions.columns import any_null
from blotter.operators.frames import literal_dataframe, union_all
from blotter.schemas import FOREIGN_KEYS
from blotter.session import run_concurrently
from blotter.warehouse.dimensions import DIMENSIONS, Dimension
from blotter.warehouse.star import Star

MEMBER_KEY_COLUMNS = ["key_name", "key_value"]


def count_null_keys(fact: DataFrame) -> DataFrame:
    """Return one row with the null count for each of the seven foreign keys."""
    return fact.agg(*_null_key_counters())


def summarize_load(raw_row_count: int, star: Star) -> DataFrame:
    """Return one row of load metrics: row counts per table, null keys and unknown ages."""

    def count_rows(df: DataFrame, name: str) -> Column:
        return df.agg(F.count("*")).scalar().alias(f"{name}_rows")

    fact_metrics = star.fact.agg(
        F.count("*").alias("fact_rows"),
        *_null_key_counters(),
        F.count_if(F.col("age_group_key") == UNKNOWN_AGE.key).alias(
            "rows_mapped_to_unknown_age"
        ),
    )
    fact_rows, *fault_columns = fact_metrics.columns
    dim_counts = [
        count_rows(star.dimensions[dimension], dimension.name)
        for dimension in DIMENSIONS
    ]
    return fact_metrics.select(
        F.expr(f"{raw_row_count}L AS raw_rows"), fact_rows, *dim_counts, *fault_columns
    )


def summarize_key_usage(fact: DataFrame) -> DataFrame:
    """Return the fact count and min and max `dr_no` per foreign key value, including null.

    A single scan reduces the fact table to the size of its dimensions. Most other checks build on
    this summary.
    """
    keys = fact.select(
        "dr_no", F.posexplode(F.array(*FOREIGN_KEYS)).alias("position", "key_value")
    )
    usage = keys.groupBy("position", "key_value").agg(
        F.count("*").alias("facts"),
        F.min("dr_no").alias("first_dr_no"),
        F.max("dr_no").alias("last_dr_no"),
    )
    key_name = F.get(F.lit(list(FOREIGN_KEYS)), "position").alias("key_name")
    return usage.select(key_name, "key_value", "facts", "first_dr_no", "last_dr_no")


def find_orphan_keys(star: Star) -> DataFrame:
    """Return non-null foreign key values that match no dimension row, with their fact counts."""
    orphans = _usage_with_members(star).where("is_orphan")
    return orphans.selectExpr(
        "key_name", "key_value", "facts AS orphan_rows", "first_dr_no"
    )


def count_unknown_member_usage(star: Star) -> DataFrame:
    """Count the fact rows that reference each unknown member, returning 0 for unused ones."""
    usage = (
        _dimension_member_keys(star)
        .where("is_unknown")
        .join(summarize_key_usage(star.fact), MEMBER_KEY_COLUMNS, "left")
    )
    return usage.selectExpr(*MEMBER_KEY_COLUMNS, "coalesce(facts, 0) AS unknown_rows")


def validate_keys(star: Star) -> DataFrame:
    """Count null, orphan and unknown-member references for each foreign key."""
    count_conditions = {
        "fact_rows": "true",
        "null_rows": "key_value IS NULL",
        "orphan_rows": "is_orphan",
        "unknown_rows": "is_unknown",
    }
    # Placeholder rows ensure every key appears in the result even if the fact table is empty.
    key_names = literal_dataframe(
        star.fact.sparkSession,
        [(key,) for key in FOREIGN_KEYS],
        schemas.columns(key_name=schemas.TEXT),
    )
    aggregations = [
        F.expr(f"coalesce(sum(facts) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in count_conditions.items()
    ]
    totals = (
        union_all([_usage_with_members(star), key_names])
        .groupBy("key_name")
        .agg(*aggregations)
    )
    return totals.withColumn("passed", F.expr("null_rows = 0 AND orphan_rows = 0"))


def unique_key_faults(
    table_name: str, df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count duplicates and nulls for each named key of a table. Only `primary` fails on nulls."""

    def check_key(key_name: str, key_columns: Sequence[str]) -> DataFrame:
        key_counts = (
            df.groupBy(*key_columns)
            .count()
            .withColumn("has_null", any_null(*key_columns))
        )
        violations = key_counts.selectExpr(
            "count_if(NOT has_null AND count > 1) AS duplicate_keys",
            "coalesce(sum(IF(has_null, 0, count - 1)), 0) AS surplus_rows",
            "coalesce(sum(IF(has_null, count, 0)), 0) AS null_keys",
        )
        failures_expr = (
            "duplicate_keys + null_keys" if key_name == "primary" else "duplicate_keys"
        )
        return violations.select(
            F.lit(table_name).alias("table_name"),
            F.lit(key_name).alias("key_name"),
            "*",
            F.expr(f"{failures_expr} = 0").alias("passed"),
        )

    return union_all(
        check_key(key_name, key_columns) for key_name, key_columns in keys.items()
    )


def compare_age_bands(fact: DataFrame) -> DataFrame:
    """Count fact rows by stored age band and the band expected from the victim's age."""
    grouped = fact.groupBy(
        F.col("age_group_key").alias("stored_key"),
        age_band_key("vict_age").alias("expected_key"),
    )
    counts = grouped.agg(F.count("*").alias("facts"))
    return counts.withColumn("correct", F.equal_null("stored_key", "expected_key"))


def require_valid_keys(check_results: DataFrame) -> None:
    """Raise if the result of `validate_keys` shows orphan keys or nulls in a required key.

    Null date and area keys come from bad source data and are allowed. The other dimensions have
    unknown members, so a load never leaves their keys null.
    """
    nullable_keys = {
        dimension.key for dimension in DIMENSIONS if dimension.unknown is None
    }
    errors = []
    for check in check_results.collect():
        if check.orphan_rows:
            errors.append(f"{check.orphan_rows} facts with an orphan {check.key_name}")
        if check.null_rows and check.key_name not in nullable_keys:
            errors.append(f"{check.null_rows} facts without {check.key_name}")
    if errors:
        raise IntegrityCheckError("; ".join(sorted(errors)))


def require_valid_build(raw: DataFrame, star: Star) -> None:
    """Raise unless the star schema has valid foreign keys and one fact row per report in `raw`."""
    report_count, fact_count, _ = run_concurrently(
        raw.sparkSession,
        raw.select("dr_no").distinct().count,
        star.fact.count,
        lambda: require_valid_keys(validate_keys(star)),
    )
    if fact_count != report_count:
        raise IntegrityCheckError(f"{fact_count} facts for {report_count} reports")


def _null_key_counters() -> list[Column]:
    return [F.count_if(F.isnull(d.key)).alias(f"{d.name}_null") for d in DIMENSIONS]


def _dimension_member_keys(star: Star) -> DataFrame:
    def select_member_keys(dimension: Dimension) -> DataFrame:
        return star.dimensions[dimension].select(
            F.lit(dimension.key).alias("key_name"),
            F.col(dimension.key).alias("key_value"),
            (F.col(dimension.code) == F.lit(dimension.unknown)).alias("is_unknown"),
        )

    members = union_all(map(select_member_keys, DIMENSIONS)).groupBy(
        *MEMBER_KEY_COLUMNS
    )
    return members.agg(
        F.bool_or("is_unknown").alias("is_unknown"), F.lit(True).alias("is_member")
    )


def _usage_with_members(star: Star) -> DataFrame:
    usage = summarize_key_usage(star.fact).join(
        _dimension_member_keys(star), MEMBER_KEY_COLUMNS, "left"
    )
    return usage.withColumn(
        "is_orphan", F.expr("key_value IS NOT NULL AND is_member IS NULL")
    )
