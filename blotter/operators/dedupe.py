"""Deduplication by key and idempotent inserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnLike
from blotter.operators.joins import split_by_keys
from blotter.operators.key_ranges import (
    RANGE_COLUMN,
    KeyDistribution,
    prune_to_delivery_keys,
)


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, numbered from 1 in `rank_col`.

    For limits up to 1,000, Spark applies the limit in every input task before the shuffle (a
    partial `WindowGroupLimit`), so even a heavily skewed key shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnLike],
    *,
    wide: bool = False,
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Keep the first row per key by `order_by`. Only columns used downstream are shuffled.

    Set `wide` for wide, materialized rows that are cheaper to rescan than to sort and shuffle.
    Keys are counted first, and nearly all rows with a unique key then bypass the shuffle.

    Rows passed on to `cluster_by_key` need a shuffle anyway. Given their key distribution in
    `spread`, they are range-partitioned up front so that both steps share one shuffle and sort.
    The result then includes `RANGE_COLUMN`.
    """
    if spread:
        reduced_df = spread.reduce_hot(
            df, lambda hot_df: first_per_key(hot_df, key, order_by)
        )
        return first_per_key(
            spread.in_ranges(reduced_df), [*key, RANGE_COLUMN], order_by
        )
    if wide:
        duplicate_keys = (
            df.groupBy(*key).agg(F.count("*").alias("_rows")).where("_rows > 1")
        )
        candidate_df, unique_df = split_by_keys(df, duplicate_keys, *key)
        return unique_df.unionByName(first_per_key(candidate_df, key, order_by))
    return top_n_per_key(df, key, order_by, 1, "_position").drop("_position")


def find_rows_to_insert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    order_by: Sequence[ColumnLike],
    delivered: int | None = None,
) -> DataFrame:
    """Return the first incoming row for each new non-null key, for an idempotent insert.

    Only the key column of `existing_df` is read and, if it is sorted, only the ranges around the
    incoming keys. Pass the incoming row count as `delivered` to avoid an extra scan.
    """
    incoming_df = incoming_df.where(F.isnotnull(key))
    existing_keys = (
        prune_to_delivery_keys(existing_df, incoming_df, key, delivered)
        .groupBy(key)
        .agg(F.lit(True).alias("_held"))
    )
    # An anti join would be pushed below the deduplication and send a hot key to a single task.
    joined_df = first_per_key(incoming_df, [key], order_by).join(
        existing_keys, key, "left"
    )
    return joined_df.where("_held IS NULL").selectExpr(*incoming_df.columns)
