"""Consecutive row numbering without shuffling all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.scratch import checkpoint


def assign_surrogate_keys(
    df: DataFrame, order_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Assign consecutive keys from 1, ordered by `order_cols` ascending with nulls last.

    Single-partition input is numbered directly. Otherwise, rows are range-partitioned and each
    partition is offset by the row count of those before it. If `order_cols` uniquely identifies
    a row, the keys are independent of the input's partitioning and order.
    """
    df = checkpoint(df)
    sort_exprs = [F.asc_nulls_last(name) for name in order_cols]
    if df.rdd.getNumPartitions() <= 1:
        row_number = F.row_number().over(Window.orderBy(*sort_exprs))
        numbered_df = df.coalesce(1).withColumn(key_col, row_number.cast("bigint"))
    else:
        sorted_df = df.orderBy(*sort_exprs).withColumn("_range", F.spark_partition_id())
        numbered_df = number_rows_by_chunk(
            checkpoint_row_order(sorted_df), ["_range"], {key_col: []}
        )
    return numbered_df.select(key_col, *df.columns)


def checkpoint_row_order(df: DataFrame) -> DataFrame:
    """Record row order within each partition, and checkpoint to keep it stable across retries."""
    return checkpoint(df.withColumn("_place", F.monotonically_increasing_id()))


def number_rows_by_chunk(
    df: DataFrame, chunk_cols: Sequence[str], counters: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Number the output of `checkpoint_row_order` from 1, ordering chunks by `chunk_cols`.

    A chunk is a contiguous block of rows read by one task: a range partition or a file split.
    `counters` maps each output column to the partition columns that reset its numbering. The
    broadcast offsets table has one row per chunk, regardless of chunk size.
    """
    sizes_df = df.groupBy(*chunk_cols).agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offset_exprs = {
        name: F.sum("_rows").over(Window.partitionBy(*reset_cols).orderBy(*chunk_cols))
        - F.col("_last")
        for name, reset_cols in counters.items()
    }
    offsets_df = sizes_df.withColumns(offset_exprs).select(*chunk_cols, *counters)
    row_numbers = {name: F.col(name) + F.col("_place") for name in counters}
    return (
        df.join(F.broadcast(offsets_df), list(chunk_cols))
        .withColumns(row_numbers)
        .drop("_place")
    )
