"""A directory of named Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from blotter.errors import UnsafeOverwriteError
from blotter.sources import filesystem
from blotter.sources.scratch import new_scratch_path

# Matches everything Spark writes to a table directory: data files, markers and partitions.
SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*,*=*}"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema` exactly, failing if a column is missing."""
    return df.selectExpr(*schema.names).to(schema)


@dataclass(frozen=True)
class Namespace:
    """A set of tables stored in subdirectories of `root`, which is created on the first write.

    Writes affect only the target table, so `root` may also contain unrelated files. Concurrent
    writes to the same table are not supported.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Namespace":
        """Return the namespace at `root`, or a new one in the shared scratch directory if `None`."""
        return cls(spark, root or new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.root.rstrip('/')}/{name}"

    def child(self, name: str) -> "Namespace":
        """Return a namespace rooted at the given subdirectory."""
        return Namespace(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table has been committed, based on its `_SUCCESS` marker."""
        return filesystem.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the columns in `schema` from a table."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .to(schema.toNullable())
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite a table and read it back."""
        self.replacing_writer(name, df).partitionBy(*partition_by).parquet(
            self.path(name)
        )
        return self.read(name, df.schema)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table without modifying its existing files."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))

    def replacing_writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Return an overwrite-mode writer, or raise if it would delete its input or unrelated files."""
        path = self.path(name)
        entry_count = filesystem.count_entries(self.spark, path, "*")
        if entry_count and entry_count > filesystem.count_entries(
            self.spark, path, SPARK_OUTPUT_GLOB
        ):
            raise UnsafeOverwriteError(
                f"{path} holds files that are not part of a table"
            )
        if entry_count and filesystem.contains_any_file(
            self.spark, path, df.inputFiles()
        ):
            raise UnsafeOverwriteError(
                f"{path} can't be replaced by rows that are read from it"
            )
        return (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        )
