"""Delivery archive that compacts many small daily loads into a few large files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter import schemas
from blotter.errors import IntegrityCheckError
from blotter.operators.frames import empty_dataframe, union_all
from blotter.operators.key_ranges import (
    RANGE_COLUMN,
    KeyDistribution,
    cluster_by_key,
    measure_key_distribution,
)
from blotter.sources import filesystem
from blotter.sources.namespace import Namespace, conform_to_schema

ARCHIVE_SCHEMA = schemas.concat_schemas(
    schemas.FEED, schemas.columns(copies=schemas.BIGINT)
)
COMPACTION_MARKERS = "_compactions"


class DeliveryArchive:
    """Stores all delivered rows as a compacted table plus the loads appended since compaction.

    Compaction writes a new table alongside the old files and commits atomically by creating an
    empty marker file, so readers never see partial or duplicated data.
    """

    def __init__(self, namespace: Namespace) -> None:
        self._namespace = namespace

    def add(self, feed_df: DataFrame) -> None:
        """Append rows partitioned by entry date. Null dates get their own partition."""
        dated_df = conform_to_schema(feed_df, schemas.FEED).withColumn(
            "entry_day", F.to_date("entered_at")
        )
        loads_table = f"loads-{self._generation()}"
        self._namespace.append(
            loads_table, dated_df.hint("rebalance", "entry_day"), ["entry_day"]
        )

    def read(self) -> DataFrame:
        """Read the archive. `copies` is the number of delivered rows each stored row represents."""
        generation = self._generation()
        dfs = [empty_dataframe(self._namespace.spark, ARCHIVE_SCHEMA)]
        if generation:
            dfs.append(self._namespace.read(f"compacted-{generation}", ARCHIVE_SCHEMA))
        if self._has_loads(generation):
            loads_df = self._namespace.read(f"loads-{generation}", schemas.FEED)
            dfs.append(loads_df.withColumn("copies", F.lit(1)))
        return union_all(dfs)

    def compact(self, before_switch: Callable[[], None] = lambda: None) -> None:
        """Compact the archive into one table with a row per `load_seq`, if there are new loads.

        The new table is committed only if its total `copies` matches the input. A failure before
        the commit, including in `before_switch`, does not affect readers and is safe to retry.
        """
        if not self._has_loads(self._generation()):
            return
        current_df = self.read()
        generation = self._generation() + 1
        distribution = measure_key_distribution(current_df, "load_seq", weight="copies")
        merged_df = cluster_by_key(
            _merge_duplicates(current_df, distribution), "load_seq", spread=distribution
        )
        compacted_df = self._namespace.write(f"compacted-{generation}", merged_df)
        actual_count = compacted_df.agg(F.sum("copies")).first()[0]
        expected_count = distribution.total_weight
        if actual_count != expected_count:
            raise IntegrityCheckError(
                f"the compacted table stands for {actual_count} of {expected_count} rows"
            )
        before_switch()
        marker_path = self._namespace.path(
            f"{COMPACTION_MARKERS}/{generation:06}.finished"
        )
        filesystem.create_marker(self._namespace.spark, marker_path)

    def _has_loads(self, generation: int) -> bool:
        return filesystem.exists(
            self._namespace.spark, self._namespace.path(f"loads-{generation}")
        )

    def _generation(self) -> int:
        markers_dir = self._namespace.path(COMPACTION_MARKERS)
        return filesystem.count_entries(
            self._namespace.spark, markers_dir, "*.finished"
        )


def _merge_duplicates(df: DataFrame, distribution: KeyDistribution) -> DataFrame:
    """Deduplicate rows and sum their `copies`, range-partitioned according to `distribution`.

    The shuffle and sort needed for the ordered write already co-locate duplicates. A window reuses
    that ordering, whereas `groupBy` would also hold each range in hash tables.
    """

    def sum_copies(hot_keys_df: DataFrame) -> DataFrame:
        return hot_keys_df.groupBy(*schemas.FEED.names).agg(
            F.sum("copies").alias("copies")
        )

    duplicates_window = Window.partitionBy(*schemas.FEED.names, RANGE_COLUMN).orderBy(
        "copies"
    )
    unbounded_window = duplicates_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "copies": F.sum("copies").over(unbounded_window),
        "_place": F.row_number().over(duplicates_window),
    }
    # -0.0 equals 0.0, so normalize to 0.0 to store the same value whichever duplicate is kept.
    normalized_coords = {name: F.col(name) + 0.0 for name in ("lat", "lon")}
    partitioned_df = distribution.in_ranges(distribution.reduce_hot(df, sum_copies))
    return (
        partitioned_df.withColumns(window_cols | normalized_coords)
        .where("_place = 1")
        .drop("_place")
    )
