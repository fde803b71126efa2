"""Filter out groups that are too small to produce reliable rates."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import all_of
from blotter.operators.frames import grand_total
from blotter.operators.joins import broadcast_if_small
from blotter.operators.members import filter_not_null
from blotter.sources.scratch import checkpoint, materialize


@dataclass(frozen=True)
class Threshold:
    """The size a group must exceed: the lower of `rows` and an optional `share` of all rows."""

    rows: int
    share: float | None = None

    def is_exceeded_by(self, size: Column, total: Column) -> Column:
        """Check whether `size` is strictly greater than the threshold.

        Uses decimal arithmetic so that a group exactly at the threshold never passes.
        """
        if self.share is None:
            return size > self.rows
        return (size > self.rows) | (size > total * F.lit(Decimal(str(self.share))))


def filter_cells_by_group_size(
    counts_df: DataFrame, thresholds: Mapping[str, Threshold], count_col: str
) -> DataFrame:
    """Keep crosstab rows whose group in each `thresholds` column is non-null and above threshold.

    Group sizes are summed from `count_col` before filtering, so the order of the thresholds
    doesn't matter. The sizes are added as `<column>_<count_col>`.
    """
    counts_df = checkpoint(counts_df)
    total = grand_total(counts_df, count_col)
    with_sizes_df = counts_df.withColumns(
        {
            f"{name}_{count_col}": F.sum(count_col).over(Window.partitionBy(name))
            for name in thresholds
        }
    )
    exceeds_thresholds = all_of(
        threshold.is_exceeded_by(F.col(f"{name}_{count_col}"), total)
        for name, threshold in thresholds.items()
    )
    return filter_not_null(with_sizes_df.where(exceeds_thresholds), *thresholds)


def filter_rows_by_group_size(
    df: DataFrame, thresholds: Mapping[str, Threshold], count_col: str
) -> DataFrame:
    """Apply `filter_cells_by_group_size` to unaggregated rows.

    `df` is scanned twice but not shuffled by group.
    """
    counts_df = df.groupBy(*thresholds).agg(F.count("*").alias(count_col))
    valid_groups_df = materialize(
        filter_cells_by_group_size(counts_df, thresholds, count_col).drop(count_col)
    )
    return df.join(broadcast_if_small(valid_groups_df), list(thresholds))
