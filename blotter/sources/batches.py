"""Batch-partitioned tables with idempotent writes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.functions.columns import all_of
from blotter.operators.frames import empty_dataframe
from blotter.sources import filesystem
from blotter.sources.namespace import Namespace


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by a zero-based `batch_id`."""

    namespace: Namespace
    name: str

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and read it back."""
        return self.namespace.write(self._partition(batch_id), df)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.namespace.has(self._partition(batch_id))

    def path(self, batch_id: int) -> str:
        """Return the path of the batch's partition."""
        return self.namespace.path(self._partition(batch_id))

    def read(self, batch_id: int, schema: StructType) -> DataFrame:
        """Read a single batch."""
        return self.namespace.read(self._partition(batch_id), schema)

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Read all batches before the given one, including the `batch_id` column."""
        schema = schemas.concat_schemas(
            schema, schemas.columns(batch_id=schemas.BIGINT)
        )
        if batch_id == 0:
            return empty_dataframe(self.namespace.spark, schema)
        return self.namespace.read(self.name, schema).where(
            F.col("batch_id") < batch_id
        )

    def finished(self, schema: StructType) -> DataFrame:
        """Read all committed batches, including the `batch_id` column."""
        return self.before(self.finished_batches(), schema)

    def finished_batches(self) -> int:
        """Return the ID after the last committed batch, even if earlier batches have expired."""
        table_path = self.namespace.path(self.name)
        partition_names = filesystem.list_entry_names(
            self.namespace.spark, table_path, "batch_id=*"
        )
        batch_ids = sorted(
            (int(name.removeprefix("batch_id=")) for name in partition_names),
            reverse=True,
        )
        return next((batch_id + 1 for batch_id in batch_ids if self.has(batch_id)), 0)

    def _partition(self, batch_id: int) -> str:
        return f"{self.name}/batch_id={batch_id}"


def add_to_totals(
    totals_table: BatchTable,
    batch_id: int,
    deltas_df: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add signed deltas to the previous batch's totals, then write and return the result.

    All columns not in `group_cols` are summed, and groups whose totals are all zero are dropped.
    The previous totals are not modified, so retrying a batch does not double-count it.
    """
    counter_cols = [name for name in deltas_df.columns if name not in group_cols]

    def sum_counters(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in counter_cols)
        )

    if batch_id > 0:
        deltas_df = totals_table.read(
            batch_id - 1, sum_counters(deltas_df).schema
        ).unionByName(deltas_df)
    is_all_zero = all_of(F.col(name) == 0 for name in counter_cols)
    return totals_table.write(batch_id, sum_counters(deltas_df).where(~is_all_zero))
