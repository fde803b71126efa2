"""Size-based join strategies: broadcast, Bloom filtering and skew-aware shuffles."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources import filesystem
from blotter.sources.scratch import materialize

# Broadcast thresholds: Parquet bytes for a table, row count for a single key column.
BROADCAST_BYTES = 16 * 1024 * 1024
BROADCAST_KEYS = 4_000_000

# Maximum useful parallelism for a table below BROADCAST_BYTES.
MAX_SALT_BUCKETS = 16

# Bloom filter size in 64-bit words, and the key count at which false positives near one in three.
FILTER_WORDS = 2**22
FILTER_KEYS = 100_000_000

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether `table` has input files and their total size is small enough to broadcast."""
    files = table.inputFiles()
    sizes = (filesystem.file_size(table.sparkSession, unquote(uri)) for uri in files)
    return bool(files) and all(total <= BROADCAST_BYTES for total in accumulate(sizes))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table. Larger tables are left to an adaptive shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition, so that aggregating it needs no shuffle."""
    return table.coalesce(1) if is_broadcastable(table) else table


def repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    """Repartition a small table with too few file splits to parallelize expensive per-row work."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(min(cores, MAX_SALT_BUCKETS), key)
        if is_broadcastable(table)
        else table
    )


def prepare_lookup_table(
    table: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_fn` to a stored table and prepare the result for a join on skewed keys.

    If the table is too large to broadcast, the result is materialized first, because Spark splits
    a skewed join partition only if both sides come directly from their shuffles.
    """
    if is_broadcastable(table):
        return F.broadcast(reduce_fn(table.coalesce(1)))
    return broadcast_if_small(materialize(reduce_fn(table)))


def with_dimension_key(
    df: DataFrame, dimension_df: DataFrame, on: Sequence[str], key: str
) -> DataFrame:
    """Look up each row's dimension `key` by joining on the columns `on`.

    No row is dropped or duplicated: if several dimension rows match, the lowest key is used.
    Unmatched rows, including those with a null join key, get a null `key`.
    """
    lookup_df = prepare_lookup_table(
        dimension_df, lambda table: table.groupBy(*on).agg(F.min(key).alias(key))
    )
    return df.join(lookup_df, list(on), "left")


def prefilter_for_join(
    table: DataFrame, delivery: DataFrame, key: str, delivered: int | None = None
) -> DataFrame:
    """Filter a large table to a superset of the rows that will join to `delivery`.

    Each delivery key sets one bit of a fixed-size Bloom filter. The filter is broadcast and applied
    during the table scan, so few non-matching rows are shuffled. Filtering is skipped if the
    delivery is large enough to saturate the filter. Pass its row count as `delivered` to avoid
    counting it for that check.
    """
    if delivered is None:
        delivered = delivery.count()
    if delivered > FILTER_KEYS:
        return table
    return split_by_keys(table, delivery, key)[0]


def split_by_keys(
    table: DataFrame, keys_df: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `table`, without shuffling it, into rows whose key may be in `keys_df` and the rest.

    Uses a fixed-size broadcast Bloom filter. All rows with the same key, including null, end up
    in the same output, and each output scans the table.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(table.schema[name].dataType) for name in key)
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bit_get("_bits", bit_index) == 1
    )
    return (
        table.join(F.broadcast(bloom_filter), might_contain, "left_semi"),
        table.join(F.broadcast(bloom_filter), might_contain, "left_anti"),
    )


def semi_join_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `keys_df`. Small key sets are broadcast to avoid a shuffle."""
    return table.join(_broadcast_if_small(keys_df.select(key)), key, "left_semi")


def anti_join_keys(table: DataFrame, excluded_df: DataFrame, *key: str) -> DataFrame:
    """Drop rows whose key is in `excluded_df`. Small key sets are broadcast to avoid a shuffle.

    If the keys are too many to broadcast but fit a Bloom filter, only possible matches are shuffled.
    """
    keys_df = excluded_df.select(*key)
    key_count = keys_df.count()
    if key_count <= BROADCAST_KEYS:
        return table.join(F.broadcast(keys_df), list(key), "left_anti")
    if key_count > FILTER_KEYS:
        return table.join(keys_df, list(key), "left_anti")
    candidate_df, unmatched_df = split_by_keys(table, keys_df, *key)
    return candidate_df.join(keys_df, list(key), "left_anti").unionByName(unmatched_df)


def find_hot_keys(key_counts: DataFrame, min_rows: int = HOT_KEY_ROWS) -> list[Any]:
    """Return the non-null keys that are too frequent for one task, given `groupBy(key).count()`.

    The result only affects partitioning, never which rows are processed. Any key cut off by
    `MAX_HOT_KEYS` holds under 0.1% of the rows and is handled like a regular key.
    """
    hot_key_counts = key_counts.dropna().where(F.col("count") >= min_rows)
    return [
        key for key, _ in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]


def _broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    return F.broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df
