"""Acceptance checks that validate a stored star schema and give one overall pass/fail result."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.errors import IntegrityCheckError
from blotter.functions.ages import age_band_key
from blotter.operators.frames import union_all
from blotter.operators.joins import coalesce_if_small
from blotter.quality.integrity import validate_keys
from blotter.sources.scratch import checkpoint
from blotter.warehouse.dimensions import REPORT_DIMENSIONS
from blotter.warehouse.star import FACT_TABLE, Star


def run_acceptance_checks(
    star: Star,
    raw: DataFrame | None = None,
    nullable_keys: Collection[str] = (),
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run all acceptance checks and return one row per `check_name` and `subject`.

    Each row has `violations`, `passed` and the overall `accepted` flag. The checks cover primary
    and natural keys, null and orphan foreign keys, age bands and, if `raw` is given, one fact row
    per report. A failed check never stops the others. Nulls in the foreign keys listed in
    `nullable_keys` are counted but pass. `table_names` overrides table names in `subject`.
    """

    def count_violations(df: DataFrame, table: str, **violations: Column) -> DataFrame:
        counts = df.agg(*(count.alias(name) for name, count in violations.items()))
        subject = F.lit((table_names or {}).get(table, table)).alias("subject")
        return counts.unpivot([subject], list(violations), "check_name", "violations")

    age_band_mismatch = ~F.equal_null(F.col("age_group_key"), age_band_key("vict_age"))
    fact_checks = {
        "primary_key": _count_primary_key_violations("dr_no"),
        "age_band": F.count_if(age_band_mismatch),
    }
    if raw is not None:
        (report_count,) = raw.agg(F.count_distinct("dr_no")).first()
        fact_checks["row_count"] = F.abs(F.count("*") - report_count)
    dimension_results = [
        count_violations(
            coalesce_if_small(star.dimensions[dimension]),
            dimension.table,
            primary_key=_count_primary_key_violations(dimension.key),
            natural_key=_count_duplicate_keys(dimension.natural_key),
        )
        for dimension in REPORT_DIMENSIONS
    ]
    fk_counts = validate_keys(star).selectExpr(
        "key_name AS subject", "null_rows AS null_key", "orphan_rows AS orphan_key"
    )
    fk_results = fk_counts.unpivot("subject", None, "check_name", "violations")

    is_allowed_null = (F.col("check_name") == "null_key") & F.col("subject").isin(
        list(nullable_keys)
    )
    passed = (F.col("violations") == 0) | is_allowed_null
    status_columns = {
        "passed": passed,
        "accepted": F.bool_and(passed).over(Window.partitionBy()),
    }
    results = union_all(
        [
            count_violations(star.fact, FACT_TABLE, **fact_checks),
            *dimension_results,
            fk_results,
        ]
    )
    return checkpoint(
        results.select("check_name", "subject", "violations").withColumns(
            status_columns
        )
    )


def require_acceptance(check_results: DataFrame) -> None:
    """Raise if any check from `run_acceptance_checks` failed, listing every failure."""
    if failed := sorted(check_results.where("NOT passed").collect()):
        errors = (
            f"{row.violations} x {row.check_name} of {row.subject}" for row in failed
        )
        raise IntegrityCheckError(f"not accepted: {'; '.join(errors)}")


def _count_primary_key_violations(key: str) -> Column:
    return F.count("*") - F.count_distinct(key)


def _count_duplicate_keys(key_columns: Collection[str]) -> Column:
    """Count rows beyond the first for each key, ignoring keys that contain a null."""
    return F.expr(f"count({', '.join(key_columns)})") - F.count_distinct(*key_columns)
