"""Incremental warehouse loading from a stream of reports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.streaming.runtime import start_job
from blotter.warehouse.incremental import load_delivery
from blotter.warehouse.star import Star, Warehouse


class WarehouseStream:
    """Loads new dimension members and one fact per new report, using its lowest `load_seq` row.

    Each batch is loaded as a delivery, so retries are idempotent. If a row with a lower `load_seq`
    arrives late, the stream retracts the fact it previously added for that report. Facts from
    other loads are never modified.
    """

    def __init__(self, warehouse: Warehouse, name: str = "feed") -> None:
        self._warehouse = warehouse
        self._source = f"stream-{name}"
        self._state = warehouse.namespace.child(f"streams/{name}")

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job, resuming from the checkpoint of any previous job with the same name."""
        return start_job(feed_df, self._state, self._load_batch, every=every)

    def added(self) -> Star:
        """Return the facts added by this stream, along with the warehouse's dimensions."""
        return Star(self._warehouse.facts(self._source), self._warehouse.dimensions())

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch as a table to get size statistics and column pruning for each dimension.
        delivery_df = self._state.write("current_batch", batch_df)
        load_delivery(delivery_df, self._warehouse, stream=self._source)
