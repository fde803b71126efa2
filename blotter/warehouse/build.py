"""The full build: from the flat raw table to a stored and checked star."""

import logging
from collections.abc import Callable
from enum import Enum

from pyspark.sql import DataFrame

from blotter.errors import RefusedInputError
from blotter.functions.dates import parse_date
from blotter.quality.integrity import summarize_load
from blotter.quality.screening import (
    count_area_variants,
    count_date_variants,
    invalid_dates,
)
from blotter.session import map_concurrently, run_concurrently
from blotter.sources.scratch import checkpoint
from blotter.warehouse.dimensions import (
    AGE_GROUP,
    AREA,
    CODED_DIMENSIONS,
    DATE,
    STATUS,
    Dimension,
    build_dimension,
)
from blotter.warehouse.fact import (
    cluster_full_load,
    build_fact_versions,
    select_first_versions,
)
from blotter.warehouse.star import Warehouse

log = logging.getLogger(__name__)


class Stage(Enum):
    """The points that a build passes, in order."""

    SCREENED = "input screened"
    DIMENSIONS_WRITTEN = "dimensions written"
    FACT_WRITTEN = "fact written"


def log_stage(stage: Stage) -> None:
    """Report a build's progress to the module's logger."""
    log.info("warehouse build: %s", stage.value)


def build_warehouse(
    raw: DataFrame,
    warehouse: Warehouse,
    *,
    refuse_invalid_dates: bool = False,
    on_stage: Callable[[Stage], None] = log_stage,
) -> DataFrame:
    """Replace the eight tables from `raw` and return one row of checks on what was written.

    Dates that can't be read are listed in `audit/invalid_dates` before anything is replaced. They
    give facts without a date, unless `refuse_invalid_dates` turns the run down. A row without
    `dr_no` always does.

    `raw` is scanned seven times: a few columns for each dimension, and once for the fact. The
    counts of dates and areas also serve the screening and the layout.

    A build may stop at any point, also by an error from `on_stage`. Readers then get either the
    old star or `UnfinishedBuildError`, never a mixture, and running it again is all it takes.
    """
    spark = warehouse.spark

    def dates() -> tuple[DataFrame, int, DataFrame]:
        spellings = checkpoint(count_date_variants(raw))
        raw_rows, members = run_concurrently(
            spark,
            lambda: _validate_raw_dates(spellings, warehouse, refuse_invalid_dates),
            lambda: build_dimension(DATE, spellings),
        )
        return (
            spellings.withColumn("date_occ", parse_date("date_occ")),
            raw_rows,
            members,
        )

    def areas() -> tuple[DataFrame, DataFrame]:
        spellings = checkpoint(count_area_variants(raw))
        return spellings, build_dimension(AREA, spellings)

    def others() -> dict[Dimension, DataFrame]:
        return map_concurrently(
            spark,
            (*CODED_DIMENSIONS, STATUS, AGE_GROUP),
            lambda d: build_dimension(d, raw),
        )

    by_date, by_area, dimensions = run_concurrently(spark, dates, areas, others)
    date_usage, raw_rows, dimensions[DATE] = by_date
    area_usage, dimensions[AREA] = by_area
    on_stage(Stage.SCREENED)

    with warehouse.rebuilding():
        warehouse.replace_dimensions(dimensions)
        on_stage(Stage.DIMENSIONS_WRITTEN)

        stored = warehouse.dimensions()
        usage = {DATE: date_usage, AREA: area_usage}
        facts = select_first_versions(build_fact_versions(raw, stored))
        warehouse.replace_fact(cluster_full_load(facts, raw_rows, usage, stored))
    on_stage(Stage.FACT_WRITTEN)

    return summarize_load(raw_rows, warehouse.read())


def _validate_raw_dates(
    spellings: DataFrame, warehouse: Warehouse, refuse_invalid_dates: bool
) -> int:
    """The number of raw rows, if they can be loaded."""
    raw_rows, unloadable = (
        spellings.groupBy().sum("raw_rows", "unloadable_rows").first()
    )
    if unloadable:
        raise RefusedInputError("every raw row needs a dr_no and a load_seq")
    unreadable = warehouse.audit.write("invalid_dates", invalid_dates(spellings))
    if refuse_invalid_dates and not unreadable.isEmpty():
        raise RefusedInputError(
            f"invalid dates, listed in {warehouse.audit.path('invalid_dates')}"
        )
    return raw_rows or 0
