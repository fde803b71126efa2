"""Streaming deduplication that counts each report once, even with out-of-order or very late rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.dedupe import first_per_key
from blotter.operators.joins import semi_join_keys
from blotter.sources.keyed_log import KeyedLog
from blotter.sources.namespace import Namespace


def track_min_per_key(
    stream_df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return an update-mode stream that emits each new minimum row per key, by `order_cols`.

    Duplicates of previously seen rows emit nothing. `replaces` is true if the row supersedes one
    emitted by an earlier batch. State is one row per key, and partial aggregation removes
    duplicates before the shuffle. No watermark is set, because it would drop late rows.
    """
    # In a streaming query this is the batch timestamp, which stays the same when a batch is retried.
    batch_timestamp = F.current_timestamp()
    return (
        stream_df.where(F.isnotnull(key))
        .withColumn("_batch", batch_timestamp)
        .groupBy(key)
        .agg(
            F.min(F.struct(*order_cols, "_batch")).alias("lowest"),
            (F.min("_batch") != F.max("_batch")).alias("replaces"),
        )
        .where(F.col("lowest._batch") == batch_timestamp)
        .select(key, *(f"lowest.{name}" for name in order_cols), "replaces")
    )


def record_signed_changes(
    namespace: Namespace, batch_id: int, versions_df: DataFrame
) -> DataFrame:
    """Log a batch of report versions from `track_min_per_key` and return the signed changes.

    New rows have `sign` +1, and the rows they supersede are retracted with -1. The log is searched
    only in the rare case that a lower `load_seq` arrives after a higher one, and only for the
    affected reports.
    """
    version_log = KeyedLog(namespace, "counted_reports", "dr_no", versions_df.schema)
    # Range partitioning would evaluate the batch twice, which would also update stream state twice.
    logged_df = version_log.write(batch_id, versions_df, in_ranges=False)
    added_df = logged_df.withColumn("sign", F.lit(1))
    superseded_keys_df = logged_df.where("replaces").select("dr_no")
    if batch_id == 0 or superseded_keys_df.isEmpty():
        return added_df
    prior_versions_df = semi_join_keys(
        version_log.search(batch_id, superseded_keys_df), superseded_keys_df, "dr_no"
    )
    retracted_df = first_per_key(
        prior_versions_df, ["dr_no"], [F.desc("batch_id")]
    ).drop("batch_id")
    return added_df.unionByName(retracted_df.withColumn("sign", F.lit(-1)))
