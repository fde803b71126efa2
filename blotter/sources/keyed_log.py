"""A batch log whose key lookups stay efficient as it grows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter import schemas
from blotter.operators.frames import empty_dataframe
from blotter.operators.key_ranges import (
    KeyDistribution,
    cluster_by_key,
    prune_to_delivery_keys,
)
from blotter.sources.batches import BatchTable
from blotter.sources.namespace import Namespace

COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class KeyedLog:
    """A log of batches sorted by `key`. Lookups return the `searched` columns and `batch_id`.

    Tiered compaction copies every eight batches into a sorted run, every eight runs into a larger
    run, and so on, so a lookup reads at most seven directories per tier. Batch 0 is never
    compacted, because it is usually an initial load that is much larger than the other batches.
    """

    namespace: Namespace
    name: str
    key: str
    searched: StructType

    @property
    def batches(self) -> BatchTable:
        """The underlying table of uncompacted batches."""
        return BatchTable(self.namespace, self.name)

    def write(
        self,
        batch_id: int,
        df: DataFrame,
        in_ranges: bool = True,
        spread: KeyDistribution | None = None,
    ) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and read it back.

        If `in_ranges` is true, rows are range-partitioned by key, and passing a precomputed key
        distribution as `spread` avoids evaluating `df` twice. Otherwise, rows are only sorted
        within partitions, which avoids a shuffle.
        """
        batch_df = df.withColumn("logged_in", F.lit(batch_id).cast("bigint"))
        if in_ranges:
            sorted_df = cluster_by_key(batch_df, self.key, spread=spread)
        else:
            sorted_df = batch_df.sortWithinPartitions(self.key)
        return self.batches.write(batch_id, sorted_df).drop("logged_in")

    def search(
        self, before_batch_id: int, keys_df: DataFrame, delivered: int | None = None
    ) -> DataFrame:
        """Look up `keys_df` in the batches before `before_batch_id`. May also return other keys."""
        if before_batch_id == 0:
            history_df = empty_dataframe(self.namespace.spark, self._stored_schema())
        else:
            history_df = prune_to_delivery_keys(
                self._read(get_sorted_runs_before(before_batch_id)),
                keys_df,
                self.key,
                delivered,
            )
        return history_df.withColumnRenamed("logged_in", "batch_id")

    def _read(self, runs: list[range]) -> DataFrame:
        reader = self.namespace.spark.read.schema(self._stored_schema())
        return reader.parquet(*map(self._folder, runs))

    def _folder(self, run: range) -> str:
        """Return the path of a sorted run, compacting it lazily on first access."""
        if len(run) == 1:
            return self.batches.path(run.start)
        run_table = f"{self.name}_runs/{run.start}-{run.stop - 1}"
        if not self.namespace.has(run_table):
            step = len(run) // COMPACTION_FAN_IN
            child_runs = [range(start, start + step) for start in run[::step]]
            self.namespace.write(
                run_table, cluster_by_key(self._read(child_runs), self.key)
            )
        return self.namespace.path(run_table)

    def _stored_schema(self) -> StructType:
        return schemas.concat_schemas(
            self.searched, schemas.columns(logged_in=schemas.BIGINT)
        )


def get_sorted_runs_before(batch_id: int) -> list[range]:
    """Return batch 0 plus the fewest sorted runs covering the other batches before `batch_id`."""
    runs = [range(1)]
    while (start := runs[-1].stop) < batch_id:
        length = 1
        while start + length * COMPACTION_FAN_IN <= batch_id:
            length *= COMPACTION_FAN_IN
        runs.append(range(start, start + length))
    return runs
