"""Iterative proportional fitting of a contingency table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.scratch import checkpoint

STEPS_PER_CHECKPOINT = 30


def fit_margins(
    cells: DataFrame, observed_col: str, margins: Sequence[Sequence[str]], sweeps: int
) -> DataFrame:
    """Add `expected`, initialized to 1 and rescaled to each margin in turn for `sweeps` iterations.

    Each step is a window aggregation over one margin. Two consecutive steps whose margins have a
    column in common share one shuffle on that column.
    """
    num_partitions = cells.sparkSession.sparkContext.defaultParallelism
    steps = list(margins) * sweeps
    fitted = cells.withColumn("expected", F.lit(1.0))
    for step, (margin, next_margin) in enumerate(zip(steps, [*steps[1:], ()])):
        if step % STEPS_PER_CHECKPOINT == 0:
            fitted = checkpoint(fitted)
        shared_cols = [name for name in margin if name in next_margin]
        if step % 2 == 0 and shared_cols:
            fitted = fitted.repartition(num_partitions, *shared_cols)
        over_clause = f"OVER (PARTITION BY {', '.join(margin)})"
        scale = f"try_divide(sum({observed_col}) {over_clause}, sum(expected) {over_clause})"
        fitted = fitted.withColumn(
            "expected", F.expr(f"coalesce(expected * {scale}, 0)")
        )
    return fitted
