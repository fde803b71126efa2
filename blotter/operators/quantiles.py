"""Exact quantiles for low-cardinality columns, such as ages or days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_discrete_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Return each group's non-null count as `count_col`, plus a column per entry in `percentiles`.

    Each quantile is the smallest value with at least that percentage of the group at or below it.
    Only a histogram is shuffled, which is exact and smaller than a quantile sketch.
    """
    histogram_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias(count_col))
    )
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "_up_to": F.sum(count_col).over(window.orderBy(value_col)),
            "_total": F.sum(count_col).over(window),
        }
    )
    quantiles = [
        F.min(
            F.when(F.col("_up_to") * 100 >= F.col("_total") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum(count_col).alias(count_col), *quantiles
    )
