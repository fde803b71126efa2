"""Shared helpers for corpus operators: Arrow transforms, materialization and result joins."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.llm.arrays import iter_block_slices
from blotter.sources.scratch import materialize

Columns = Mapping[str, Any]

BLOCK_BYTES = 1 << 19
SPANS_TYPE = "array<struct<start: int, end: int>>"
# `variant` distinguishes different texts with the same id. Rows matching on both are one document.
DOCUMENT_KEY = ["doc_id", "variant"]
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `variant` and sanitized `text` for rows with a non-null id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        F.hash("text").alias("variant"),
        sanitized_text().alias("text"),
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema_ddl: str,
    source: Column | None = None,
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute` to blocks of whole `source` values.

    Only `source` (the sanitized text by default) is sent to Python. No shuffle is required.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        results = (
            compute(values[block]) for block in iter_block_slices(values, block_size)
        )
        return pa.concat_arrays(
            [_to_record_batch(r, arrow_schema).to_struct_array() for r in results]
        )

    # Wrap the UDF in a generator (explode) so a downstream filter can't evaluate it twice.
    temp_col = unique_column_name(df)
    result = F.explode(
        F.array(compute_udf(sanitized_text() if source is None else source))
    )
    new_columns = {field: F.col(temp_col)[field] for field in schema.names}
    return df.withColumn(temp_col, result).withColumns(new_columns).drop(temp_col)


def map_blocks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    sized_by: str,
) -> DataFrame:
    """Apply `compute` to blocks of rows, split by the byte size of the `sized_by` column."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch[sized_by], BLOCK_BYTES):
                yield _to_record_batch(compute(batch[block]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Apply `compute` to each group. The caller must bound the group size."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = compute(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches([_to_record_batch(result, arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def join_results(
    docs: DataFrame,
    results: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` and add columns `derive` builds from each result (null if unmatched)."""
    temp_col = unique_column_name(docs)
    result = F.col(temp_col)
    # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
    struct_df = results.select(F.struct("*").alias(temp_col)).hint("shuffle_hash")
    condition = (F.col("doc_id") == result["doc_id"]) & (
        F.hash("text") == result["variant"]
    )
    return (
        docs.join(struct_df, condition, "left")
        .withColumns(dict(derive(result)))
        .drop(temp_col)
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    name = "_work"
    while name in {column.lower() for column in df.columns}:
        name += "_"
    return name


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)
