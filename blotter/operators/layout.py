"""File layouts that enable data skipping through Parquet statistics."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.statistics import deterministic_uniform

# Given a bucket count, returns the bucket boundaries for each of the two keys.
BoundaryProvider = Callable[[int], Sequence[Sequence[float]]]


def tile_by_quantiles(
    df: DataFrame,
    keys: tuple[str, str],
    tie_breaker: str,
    num_files: int,
    sample_df: DataFrame,
) -> DataFrame:
    """Apply `tile_by_boundaries` using each key's quantiles in `sample_df`, a cheap sample.

    `repartitionByRange` would evaluate all of `df` an extra time to draw its own sample.
    """

    def compute_quantiles(num_buckets: int) -> list[list[float]]:
        jittered_keys = _jitter_keys(keys, tie_breaker)
        probabilities = [i / num_buckets for i in range(1, num_buckets)]
        jittered_df = sample_df.withColumns(jittered_keys)
        return jittered_df.approxQuantile(
            list(jittered_keys), probabilities, 0.02 / num_buckets
        )

    return tile_by_boundaries(df, keys, tie_breaker, num_files, compute_quantiles)


def compute_weighted_boundaries(
    dimension_df: DataFrame, key: str, count_col: str, num_buckets: int
) -> list[float]:
    """Compute boundaries for `num_buckets` equal-frequency buckets from per-key row counts."""
    running_total = F.sum(count_col).over(
        Window.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    )
    scale = num_buckets / F.sum(count_col).over(Window.partitionBy())
    intervals = dimension_df.select(
        key,
        ((running_total - F.col(count_col)) * scale).alias("low"),
        (running_total * scale).alias("high"),
    )
    splits = intervals.where("floor(high) > floor(low)").selectExpr(
        "*", "explode(sequence(floor(low) + 1, floor(high))) AS cut"
    )
    boundary = F.zeroifnull(key) + F.expr("(cut - low) / (high - low)")
    return [
        value
        for (value,) in splits.where(F.col("cut") < num_buckets)
        .select(boundary)
        .collect()
    ]


def tile_by_boundaries(
    df: DataFrame,
    keys: tuple[str, str],
    tie_breaker: str,
    num_files: int,
    get_boundaries: BoundaryProvider,
) -> DataFrame:
    """Partition `df` on two integer keys into a grid of about `num_files` tiles, one per partition.

    A filter on either key then reads about sqrt(`num_files`) files. Each key is jittered by a
    fraction derived from `tie_breaker`, so that boundaries can fall within a hot key and split it
    across tiles.
    """
    if num_files <= 1:
        return df.repartition(1).sortWithinPartitions(*keys)
    num_buckets = math.ceil(math.sqrt(num_files))
    jittered_keys = _jitter_keys(keys, tie_breaker)
    boundaries = get_boundaries(num_buckets)
    bucketizer = Bucketizer(
        splitsArray=[
            [-math.inf, *sorted(set(splits or [0.0])), math.inf]
            for splits in boundaries
        ],
        inputCols=list(jittered_keys),
        outputCols=["_strip", "_band"],
    )
    tile_id = (
        (F.col("_strip") * num_buckets + F.col("_band")).cast("int").alias("_tile")
    )
    tiled_df = bucketizer.transform(df.withColumns(jittered_keys)).select(
        *df.columns, tile_id
    )
    return (
        tiled_df.repartitionById(num_buckets * num_buckets, "_tile")
        .drop("_tile")
        .sortWithinPartitions(*keys)
    )


def _jitter_keys(keys: Sequence[str], tie_breaker: str) -> dict[str, Column]:
    return {
        f"_{key}_position": F.zeroifnull(key) + deterministic_uniform(tie_breaker, seed)
        for seed, key in enumerate(keys)
    }
