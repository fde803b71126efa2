"""Helpers for reading file streams, starting streaming jobs and replaying archived data."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from blotter.sources.batches import BatchTable
from blotter.sources.namespace import Namespace

INBOX = "inbox"
BYTES_PER_BATCH = 64 * 1024**3
ROWS_PER_STATE_PARTITION = 100_000

# RocksDB lets state exceed executor memory, and changelog checkpointing uploads only the changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_query_start_lock = threading.RLock()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a backlog in size-limited micro-batches."""
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def stream_table(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    """Stream Parquet files as they arrive in `input_dir` or its subdirectories."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(input_dir, recursiveFileLookup=True)
    )


def start_job(
    stream_df: DataFrame,
    namespace: Namespace,
    process_batch: Callable[[DataFrame, int], None],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the namespace and resumes from it on restart.

    `every` is the trigger interval, such as "5 minutes". Without it, the query processes all
    available data and stops. Spark retries interrupted batches, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", namespace.path("_progress"))
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    settings = {
        name: spark.conf.get(name, default)
        for name, default in STATE_STORE_DEFAULTS.items()
    }
    with _override_settings(spark, settings):
        return writer.start()


def replay(
    archive_df: DataFrame,
    order_col: str,
    namespace: Namespace,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay an archived table through a streaming job, simulating scheduled runs.

    The archive is split at the approximate median of `order_col`, and each half is written to the
    namespace's `inbox` in turn. The job runs to completion after each write, so the second run
    resumes from the first run's checkpoint. Later replays write only the rows not yet delivered,
    whether because the first replay was interrupted or because the archive has grown.
    """
    spark = archive_df.sparkSession
    inbox = BatchTable(namespace, INBOX)
    row_count, median = archive_df.agg(
        F.count("*"), F.percentile_approx(order_col, 0.5, 100)
    ).first()
    # AQE doesn't coalesce state partitions, and each one needs its own state store.
    num_partitions = min(
        row_count // ROWS_PER_STATE_PARTITION + 2,
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
    )

    def process_delivery(delivery_df: DataFrame) -> None:
        inbox.write(inbox.finished_batches(), delivery_df)
        with _override_settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
            query = start_query(
                stream_table(spark, namespace.path(INBOX), archive_df.schema)
            )
        query.awaitTermination()

    if inbox.finished_batches():
        process_delivery(
            archive_df.exceptAll(inbox.finished(archive_df.schema).drop("batch_id"))
        )
    else:
        is_first_half = F.coalesce(F.col(order_col) <= F.lit(median), F.lit(True))
        process_delivery(archive_df.where(is_first_half))
        process_delivery(archive_df.where(~is_first_half))


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in the block keeps its own copy."""
    with _query_start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
