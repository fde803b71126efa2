"""Range partitioning and data skipping for lookups on an integer key.

When files are sorted by the key, their statistics let a narrow range filter skip nearly every row
group and page. Lookups are therefore rewritten as a few range predicates to avoid a full scan.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.operators.frames import union_all
from blotter.operators.joins import HOT_KEY_ROWS, is_broadcastable, prefilter_for_join
from blotter.session import get_setting_in_bytes

KeyRange = tuple[int, int]

# Longer predicates compile poorly, so additional ranges are split into separate scans.
RANGES_PER_SCAN = 32
MAX_SCANS = 16
MAX_BUCKETS = 8_192
BUCKET_BITS_STEP = 8

# Sorting this many full report rows takes about half a gigabyte of task memory.
ROWS_PER_SORT = 1_250_000
# Upper estimate of a shuffled report's size, and the minimum row count that justifies a core.
REPORT_BYTES = 250
ROWS_PER_CORE = 10_000

# Range boundaries are key quantiles, estimated by sampling this many keys per ROWS_PER_SORT rows.
SAMPLED_KEYS_PER_SORT = 5_000
QUANTILES = 2_000
MIN_QUANTILES_PER_RANGE = 8

# The range id column, and a sentinel that sorts null keys below every bigint.
RANGE_COLUMN = "_range"
NULL_KEY_SENTINEL = -(2.0**64)


@dataclass(frozen=True)
class KeyDistribution:
    """A table's key distribution: row count, lower bounds of balanced ranges, and hot keys.

    It only affects partitioning, never which rows are processed.
    """

    key: str
    rows: int
    total_weight: int | None
    starts: list[float]
    hot: list[float]

    def in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` and add `RANGE_COLUMN`, unless that column is already present.

        Grouping the result by the key and `RANGE_COLUMN` needs no further shuffle.
        """
        if RANGE_COLUMN in df.columns:
            return df
        splits = [-math.inf, *self.starts, math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_key_position", outputCol=RANGE_COLUMN
        )
        bucketed_df = bucketizer.transform(
            df.withColumn("_key_position", _key_as_double(self.key))
        )
        indexed_df = bucketed_df.select(
            *df.columns, (F.col(RANGE_COLUMN) - 1).cast("int").alias(RANGE_COLUMN)
        )
        return indexed_df.repartitionById(len(self.starts), RANGE_COLUMN)

    def reduce_hot(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `reduce_fn` to hot-key rows to prevent partition skew. Other rows are unchanged."""
        if not self.hot:
            return df
        is_hot = _key_as_double(self.key).isin(self.hot)
        return df.where(~is_hot).unionByName(reduce_fn(df.where(is_hot)))


def measure_key_distribution(
    df: DataFrame, key: str, weight: str = "1"
) -> KeyDistribution:
    """Estimate the distribution in one scan of the key column, or two for hundreds of ranges.

    The same scan sums `weight`, a column or SQL expression that does not affect the ranges.
    """
    summary = _summarize_key(df, key, weight, QUANTILES)
    num_ranges = _estimate_partition_count(df.sparkSession, summary.rows)
    if num_ranges * MIN_QUANTILES_PER_RANGE > QUANTILES:
        summary = _summarize_key(df, key, weight, num_ranges * MIN_QUANTILES_PER_RANGE)
    quantiles = summary.quantiles or [NULL_KEY_SENTINEL]
    rows_per_quantile = summary.rows / len(quantiles)
    value_counts = Counter(quantiles)
    hot_keys = [
        value
        for value, n in value_counts.items()
        if (n - 1) * rows_per_quantile >= HOT_KEY_ROWS
    ]
    # Hot keys are reduced before range partitioning, so each counts only once.
    values = sorted(value_counts)
    boundaries = (values[len(values) * i // num_ranges] for i in range(1, num_ranges))
    return KeyDistribution(
        key,
        summary.rows,
        summary.weight,
        sorted({NULL_KEY_SENTINEL, *boundaries}),
        hot_keys,
    )


def cluster_by_key(
    df: DataFrame, *key: str, spread: KeyDistribution | None = None
) -> DataFrame:
    """Range-partition and sort `df` so that written files and pages cover disjoint key ranges.

    Spark evaluates `df` an extra time to sample range boundaries, unless `spread` provides the
    key distribution of a table that the rows were selected from.
    """
    if spread:
        return spread.in_ranges(df).sortWithinPartitions(*key).drop(RANGE_COLUMN)
    return df.orderBy(*key)


def prune_to_delivery_keys(
    table: DataFrame, delivery: DataFrame, key: str, delivered: int | None = None
) -> DataFrame:
    """Prune a table written with `cluster_by_key` to the delivery's keys, with few false positives."""
    return prefilter_for_join(
        filter_by_key_ranges(table, delivery, key), delivery, key, delivered
    )


def filter_by_key_ranges(
    table: DataFrame, keys_df: DataFrame, key: str, bucket_bits: int = BUCKET_BITS_STEP
) -> DataFrame:
    """Filter `table` with pushed-down range predicates that cover all keys in `keys_df`.

    Keys that differ only in their lowest `bucket_bits` bits share a range.
    """
    max_ranges = RANGES_PER_SCAN * (1 if is_broadcastable(table) else MAX_SCANS)
    ranges = _merge_ranges(
        _collect_bucket_ranges(keys_df, key, bucket_bits), max_ranges
    )
    predicates = [f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges]
    batches = (
        predicates[i : i + RANGES_PER_SCAN]
        for i in range(0, len(predicates), RANGES_PER_SCAN)
    )
    return union_all(
        [table.where(" OR ".join(batch)) for batch in batches] or [table.limit(0)]
    )


def _key_as_double(key: str) -> Column:
    return F.coalesce(F.col(key).cast("double"), F.lit(NULL_KEY_SENTINEL))


def _summarize_key(df: DataFrame, key: str, weight: str, num_quantiles: int) -> Row:
    """Return the `rows` count, total `weight` and key `quantiles` (may be null for small inputs)."""
    sampled_key = F.when(
        F.rand(seed=0) < SAMPLED_KEYS_PER_SORT / ROWS_PER_SORT, _key_as_double(key)
    )
    probabilities = ", ".join(f"{i / num_quantiles}D" for i in range(num_quantiles))
    # With error under a quarter of a quantile step, two quantiles are equal only if one key spans them.
    quantiles_sql = f"percentile_approx(drawn, array({probabilities}), {4 * num_quantiles}) AS quantiles"
    keys_df = df.select(sampled_key.alias("drawn"), F.expr(weight).alias("weight"))
    return keys_df.selectExpr(
        "count(*) AS rows", "sum(weight) AS weight", quantiles_sql
    ).first()


def _estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Approximate the partition count AQE would choose, raised if needed to sort each in memory."""
    advisory_bytes = get_setting_in_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_CORE
    )
    target_partitions = max(
        math.ceil(row_count * REPORT_BYTES / advisory_bytes), usable_cores
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(target_partitions, shuffle_partitions), math.ceil(row_count / ROWS_PER_SORT)
    )


def _collect_bucket_ranges(
    keys_df: DataFrame, key: str, bucket_bits: int
) -> list[KeyRange]:
    """Collect each bucket's min and max key, widening buckets until at most `MAX_BUCKETS` remain."""
    non_null_keys = keys_df.where(F.isnotnull(key))
    for bits in range(bucket_bits, 64, BUCKET_BITS_STEP):
        bucket = F.shiftright(F.col(key).cast("bigint"), bits)
        buckets = (
            non_null_keys.groupBy(bucket)
            .agg(F.min(key), F.max(key))
            .take(MAX_BUCKETS + 1)
        )
        if len(buckets) <= MAX_BUCKETS:
            break
    return sorted(row[1:] for row in buckets)


def _merge_ranges(ranges: Sequence[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Merge sorted ranges into at most `max_ranges`, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = sorted({0, *indices_by_gap[: max_ranges - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_indices)
    ]
